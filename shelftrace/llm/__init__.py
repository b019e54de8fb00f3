"""Operators that turn a text corpus into training data for language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as an empty string, and text of any length is processed without truncation.
* Every row is a document, even if its id is null or duplicated. Each operator documents how it orders such rows.
* Other columns are ignored regardless of name. Operators that filter or rewrite documents pass them through.
* Empty input produces empty output.

Nothing else in the library depends on this package.
"""
