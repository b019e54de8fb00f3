"""Helpers for comparing Spark and DuckDB results regardless of row order, and for inspecting query plans."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftrace.schemas import INPUT_TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(statement))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in tables
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    actual_sorted, expected_sorted = map(_sort_table, tables)
    for name in actual_sorted.column_names:
        if not actual_sorted[name].equals(expected_sorted[name]):
            for i, pair in enumerate(
                zip(actual_sorted[name].to_pylist(), expected_sorted[name].to_pylist())
            ):
                assert _is_close(
                    *pair
                ), f"{name}: {actual_sorted.take([i]).to_pylist()} != {expected_sorted.take([i]).to_pylist()}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows, expected {len(expected_sorted)}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields_floats_last
            if not pa.types.is_nested(field.type)
        ]
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
