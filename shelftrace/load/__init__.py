"""Ingest crawl CSV files into the raw table: validation, quarantine, upsert and the file ledger."""
