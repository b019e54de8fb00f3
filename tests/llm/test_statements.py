"""Tests that queries match their reference SQL statements."""

import duckdb
import pyarrow as pa
import pytest

from shelftrace.llm import queries, sql
from tests.comparison import assert_same_table


@pytest.mark.parametrize("name", ["repeated_passages", "quality_verdicts"])
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = pa.table(connection.sql(getattr(sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, corpus), expected)
