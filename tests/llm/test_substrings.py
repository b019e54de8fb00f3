"""Tests that anchor-based matching finds exactly the duplicate windows at any alignment."""

import random

import pytest

from shelftrace.llm import documents as document_helpers
from shelftrace.llm.substrings import DuplicateSubstringDetector
from tests.llm.corpora import make_documents_df, generate_text, sort_rows, split_words


def deduplicate_by_brute_force(documents: list, window_size: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_doc_by_window, deduplicated = {}, []
    for doc_id, text in sorted(documents):
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(words))
            if first_doc_by_window.setdefault(window, doc_id) < doc_id
        ]
        duplicate_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduplicated.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(words)
                    if position not in duplicate_positions
                ],
            )
        )
    return sort_rows(deduplicated)


def collect_finder_words(detector: DuplicateSubstringDetector, docs_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, split_words(row.text)) for row in detector.find(docs_df).collect()
    )


def test_detects_50_word_but_not_49_word_duplicates_at_every_alignment(spark):
    documents = []
    for case in range(2 * 31 * 31):
        passage = generate_text(50 - case % 2, 10_000 + case)
        for doc_id, prefix_length in zip(
            (2 * case, 2 * case + 1), divmod(case // 2, 31)
        ):
            documents.append(
                (doc_id, f"{f'lead{doc_id} ' * prefix_length}{passage} end{doc_id}")
            )
    assert collect_finder_words(
        DuplicateSubstringDetector(), make_documents_df(spark, documents)
    ) == deduplicate_by_brute_force(documents, 50)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 25])
def test_handles_dense_partial_matches_and_duplicate_ids(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    documents = [
        (rng.randrange(100), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(200)
    ]
    detector = DuplicateSubstringDetector(window=9, period=7, cover=(0, 1, 3))
    assert collect_finder_words(
        detector, make_documents_df(spark, documents)
    ) == deduplicate_by_brute_force(documents, 9)


def test_remove_preserves_whitespace_and_drops_only_emptied_rows(spark):
    passage = generate_text(55, 1)
    documents = [
        (1, f"{passage} {passage}"),
        (2, f" é\n{passage}\nb\t c\n"),
        (3, f" {passage}"),
    ]
    documents += [(None, passage), (4, None)]
    expected = [documents[0], (2, " é\nb\t c\n"), (None, passage), (4, None)]
    assert sort_rows(
        DuplicateSubstringDetector().remove(make_documents_df(spark, documents))
    ) == sort_rows(make_documents_df(spark, expected))


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="every difference"):
        DuplicateSubstringDetector(cover=(0, 1, 2, 3, 4, 5))
