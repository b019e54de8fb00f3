"""Test that operator results are unchanged when every task that reads the documents fails once and is retried."""

from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelftrace.llm.documents import new_scratch_location
from shelftrace.llm.near_duplicates import NearDuplicateDetector
from shelftrace.llm.packing import SequencePacker
from shelftrace.llm.queries import WORD_TOKENIZER, training_pieces
from shelftrace.llm.substrings import DuplicateSubstringDetector
from shelftrace.llm.token_files import read_token_files, write_token_files
from shelftrace.llm.tokenizing import resolve_tokenizer_path
from shelftrace.llm.warc import WarcWriter, read_archives
from shelftrace.sources.scratch import materialize
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    generate_text,
    sort_rows,
)


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(fail_at_end_of_first_attempt, df.schema)


def archived(docs_df: DataFrame) -> DataFrame:
    folder = new_scratch_location(docs_df.sparkSession, "archives")
    writer = WarcWriter(
        datetime(2026, 5, 1, tzinfo=UTC), training_bytes=1, file_bytes=1
    )
    writer.write(
        docs_df.selectExpr(
            "doc_id AS page_id", "'http://example.org' AS url", "text AS html"
        ),
        folder,
    )
    return read_archives(folder)


def range_coded(docs_df: DataFrame) -> DataFrame:
    folder = new_scratch_location(docs_df.sparkSession, "tokens")
    write_token_files(docs_df, folder, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    return read_token_files(folder)


def packed(docs_df: DataFrame) -> DataFrame:
    return SequencePacker().pack(training_pieces(docs_df))


@pytest.mark.parametrize(
    "operator",
    [
        archived,
        range_coded,
        packed,
        NearDuplicateDetector().classes,
        DuplicateSubstringDetector().find,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    documents = [
        (n, replace_random_words(generate_text(150, n % 5), n % 2, n))
        for n in range(20)
    ]
    docs_df = materialize(
        make_documents_df(spark, documents).select("doc_id", "text").coalesce(2)
    )
    assert sort_rows(operator(inject_task_failure(docs_df))) == sort_rows(
        operator(docs_df)
    )
