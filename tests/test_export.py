"""Tests that large exports are split into files small enough for a single task to read."""

from shelftrace.inspection.tables import export_csv
from shelftrace.sources.csv_output import read_csv
from tests.builders import list_data_files, values


def test_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1)
    output_dir = str(tmp_path / "export")
    assert export_csv(df, output_dir) == 250_000
    lines_per_file = [
        file.read_text().splitlines() for file in list_data_files(output_dir)
    ]
    assert sorted((lines[0], len(lines) - 1) for lines in lines_per_file) == [
        ("id", 50_000),
        ("id", 100_000),
        ("id", 100_000),
    ]
    assert values(read_csv(spark, output_dir, df.schema), "id") == list(range(250_000))
