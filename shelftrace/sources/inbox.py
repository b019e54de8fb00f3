"""CSV files awaiting ingestion, exposed as numbered records.

Records have the columns ``file_path``, ``arrived_at``, ``positions``, ``record_no`` and ``record``.
``positions`` holds the 1-based index of each scraped column in the file's header, or 0 if it is missing.
Record 0 is the header. An empty file has only that record, with null text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.functions.csv_text import split_cells, split_records, unquote
from shelftrace.functions.evaluation import evaluate_once
from shelftrace.operators.skew import broadcast_if_small
from shelftrace.schemas import SCRAPED_SCHEMA
from shelftrace.sources.datasets import read_table
from shelftrace.sources.scratch import materialize

_RECORDS_PER_BLOCK = 1_000


class Inbox(Protocol):
    """A set of CSV files that can be listed without reading their contents."""

    def listing(self) -> DataFrame:
        """Return one row per file, with its ``file_path``."""

    def records(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read the records of all files, or only those in ``paths_df``, a subset of the listing."""


@dataclass(frozen=True)
class FileTable:
    """An inbox backed by a table with one row per file: ``file_path``, ``arrived_at`` and ``csv_text``."""

    files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> FileTable:
        """Read the loader's input files from the ``scrape_files`` table in ``data_dir``."""
        return cls(read_table(spark, data_dir, "scrape_files").filter(is_input_file()))

    def listing(self) -> DataFrame:
        """List the file paths without reading file contents."""
        return self.files.select("file_path")

    def records(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read the records of all files, or only those in ``paths_df``. Other files are dropped during the scan."""
        files_df = self.files
        if paths_df is not None:
            selected_df = materialize(paths_df.select("file_path"))
            files_df = files_df.join(
                broadcast_if_small(selected_df, at_most=selected_df.count()),
                "file_path",
                "left_semi",
            )
        records_df = (
            files_df.withColumn("records", evaluate_once(split_records("csv_text")))
            .withColumn(
                "header", evaluate_once(parse_header_names(F.get("records", 0)))
            )
            .withColumn("positions", evaluate_once(column_positions(F.col("header"))))
            .select(
                "file_path",
                "arrived_at",
                "positions",
                F.posexplode_outer("records").alias("at", "record"),
            )
        )
        record_no = F.coalesce("at", F.lit(0)).cast("long").alias("record_no")
        return records_df.select(
            "file_path", "arrived_at", "positions", record_no, "record"
        )


def is_input_file() -> Column:
    """Return the loader's file filter: ``file_path`` ends in ``.csv`` and is not in a subfolder."""
    return F.col("file_path").endswith(".csv") & ~F.col("file_path").contains("/")


def parse_header_names(header: Column) -> Column:
    """Parse a CSV header into an array of column names."""
    return F.transform(split_cells(header), unquote)


def column_positions(header_names: Column) -> Column:
    """Return the 1-based index of each scraped column in ``header_names``, or 0 if it is missing."""
    return F.transform(
        F.lit(SCRAPED_SCHEMA.names),
        lambda name: F.coalesce(F.array_position(header_names, name), F.lit(0)),
    )


def repartition_in_blocks(records_df: DataFrame) -> DataFrame:
    """Repartition records in blocks to distribute the parsing of large files across tasks.

    Nearly all files use the declared column order, so their ``positions`` are nulled for the shuffle and then restored.
    """
    default_positions = F.sequence(F.lit(1).cast("long"), F.lit(len(SCRAPED_SCHEMA)))
    compact_df = records_df.withColumn(
        "positions", F.when(F.col("positions") != default_positions, F.col("positions"))
    )
    repartitioned_df = compact_df.repartition(
        "file_path", F.floor(F.col("record_no") / _RECORDS_PER_BLOCK)
    )
    return repartitioned_df.withColumn(
        "positions", F.coalesce("positions", default_positions)
    )
