"""Tests for CSV export and table profiling, using synthetic edge-case values."""

import csv

import pytest
from pyspark.errors import AnalysisException

from shelftrace.inspection.tables import export_csv, profile
from shelftrace.schemas import RAW_SCHEMA
from shelftrace.sources.csv_output import read_csv
from tests.builders import list_data_files, make_df, make_snapshot, values
from tests.comparison import assert_same_table

TEXTS = ["a\r\nb", "a\rb", "\n", " padded\t", '"', 'a\\"b', "\\", "#", "NA", "null"]
TEXTS += ["\0", 'a,\0"b', '"\0\0,"\0', "\ufeffx", "é🎁", "x" * 100_000]


def test_export_round_trips_in_spark_and_python(spark, tmp_path):
    rows = [
        make_snapshot(n, n + 1e-7, title=text, price_min=0.1 + 0.2, rating=5e-324)
        for n, text in enumerate(TEXTS)
    ]
    output_dir = str(tmp_path / "export")
    assert export_csv(make_df(spark, rows), output_dir) == len(rows)
    assert_same_table(read_csv(spark, output_dir, RAW_SCHEMA), make_df(spark, rows))
    records = []
    for file in list_data_files(output_dir):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert sorted(record["title"] for record in records) == sorted(TEXTS)
    assert all(
        list(record) == RAW_SCHEMA.names and record["brand"] == "" for record in records
    )


def test_export_raises_if_path_exists(spark, tmp_path):
    assert export_csv(make_df(spark, []), str(tmp_path / "export")) == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(make_df(spark, []), str(tmp_path / "export"))


def test_profile_handles_arbitrary_columns_and_treats_signed_zeros_as_equal(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (0.0D, '', array(1)), (-0.0D, ' ', array(1)), (NULL, NULL, array()) AS t(`a.b`, at, rows)"
    )
    profile_df = profile(df)
    assert values(profile_df, *profile_df.columns) == [
        ("a.b", 1, "double", 3, 1, 1),
        ("at", 2, "string", 3, 1, 2),
        ("rows", 3, "array<int>", 3, 0, 2),
    ]
