"""Validate input records and files, and quarantine those that fail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from shelftrace.load.cells import cells_to_columns, with_typed_columns
from shelftrace.operators.skew import broadcast_if_small
from shelftrace.schemas import SCRAPED_SCHEMA, build_schema
from shelftrace.sources.scratch import Stage
from shelftrace.sources.tables import Table
from shelftrace.sources.warehouse import Warehouse

MAX_BAD_RECORDS = 100

QUARANTINE_SCHEMA = build_schema(
    file_path=StringType(),
    record_no=LongType(),
    column_name=StringType(),
    reason=StringType(),
    cell=StringType(),
    faults=IntegerType(),
    over_budget=BooleanType(),
    record=StringType(),
    **dict.fromkeys(SCRAPED_SCHEMA.names, StringType()),
)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of bad records with their rejection reason and raw text. Rejected files appear as record 0."""
    return warehouse.table("quarantine", QUARANTINE_SCHEMA)


def validate_headers(records: DataFrame) -> DataFrame:
    """Return each file's record count and the columns missing from its header, without parsing data cells."""
    file_stats = records.groupBy("file_path").agg(
        F.max("record_no").alias("row_count"),
        F.max(_missing_columns()).alias("missing_columns"),
    )
    is_valid = (F.col("missing_columns") == "").alias("schema_valid")
    return file_stats.select("file_path", "row_count", is_valid, "missing_columns")


def validate_records(records: DataFrame) -> DataFrame:
    """Cast records to the schema and add an ``is_bad`` flag. Raw text is kept only for headers and bad records."""
    is_header = F.col("record_no") == 0
    is_bad = ~is_header & (F.size("faulty") > 0)
    return with_typed_columns(records).select(
        "file_path",
        "arrived_at",
        "record_no",
        _missing_columns().alias("missing_columns"),
        is_bad.alias("is_bad"),
        F.when(is_header | is_bad, F.col("record")).alias("record"),
        *(F.when(is_bad, F.col(name)).alias(name) for name in ("cells", "faulty")),
        *SCRAPED_SCHEMA.names,
    )


def validate_files(
    validated_records: DataFrame, max_bad_records: int = MAX_BAD_RECORDS
) -> DataFrame:
    """Return each file's loadable and failed record counts, plus the reason if the whole file is rejected."""
    file_stats = validated_records.groupBy("file_path").agg(
        F.max("record_no").alias("records"),
        F.count_if("is_bad").alias("bad"),
        F.max("missing_columns").alias("missing_columns"),
        F.max(F.when(F.col("record_no") == 0, F.col("record"))).alias("header"),
    )

    def build_rejection(reason: str, error: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), error.alias("error"))

    rejection = (
        F.when(
            F.col("header").isNull(),
            build_rejection("empty_file", F.lit("the file is empty")),
        )
        .when(
            F.col("missing_columns") != "",
            build_rejection(
                "missing_columns",
                F.format_string("the header lacks %s", "missing_columns"),
            ),
        )
        .when(
            F.col("bad") > max_bad_records,
            build_rejection(
                "over_budget",
                F.format_string(
                    f"%d bad records, where {max_bad_records} are allowed", "bad"
                ),
            ),
        )
    )
    rows_failed = F.when(F.col("refusal").isNull(), F.col("bad")).otherwise(
        F.col("records")
    )
    return file_stats.withColumn("refusal", rejection).select(
        "file_path",
        "header",
        "refusal.*",
        (F.col("records") - rows_failed).alias("rows_inserted"),
        rows_failed.alias("rows_failed"),
    )


@dataclass(frozen=True)
class ValidationResult:
    """Record-level (``checked``) and file-level (``verdicts``) validation results from a single parse of the files."""

    checked: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, stage: Stage, max_bad_records: int = MAX_BAD_RECORDS
    ) -> ValidationResult:
        """Validate records and materialize the results so downstream steps see a consistent snapshot of the files."""
        validated_records = stage(validate_records(records))
        return cls(
            validated_records, stage(validate_files(validated_records, max_bad_records))
        )

    def accepted(self) -> DataFrame:
        """Return the valid records from files that were not rejected."""
        valid_records = self.checked.filter((F.col("record_no") > 0) & ~F.col("is_bad"))
        loadable = valid_records.join(self._refused, "file_path", "left_anti")
        return loadable.select(
            "file_path", "arrived_at", "record_no", *SCRAPED_SCHEMA.names
        )

    def rejects(self) -> DataFrame:
        """Return quarantine rows for rejected files and bad records.

        Each bad record is reported with its first error. Records from files with missing columns are omitted.
        """
        first_error_index = F.get("faulty", 0)
        cell = F.get("cells", first_error_index)
        over_budget = F.col("reason").eqNullSafe("over_budget").alias("over_budget")
        bad_records = self.checked.filter("is_bad").join(
            self._refused, "file_path", "left"
        )
        rejected_records = bad_records.filter(
            ~F.col("reason").eqNullSafe("missing_columns")
        ).select(
            "file_path",
            "record_no",
            F.get(F.lit(SCRAPED_SCHEMA.names), first_error_index).alias("column_name"),
            F.when(cell.isNull(), "required").otherwise("bad_value").alias("reason"),
            cell.alias("cell"),
            F.size("faulty").alias("faults"),
            over_budget,
            "record",
            *cells_to_columns(),
        )
        rejected_files = self._refused.select(
            "file_path",
            F.lit(0).alias("record_no"),
            "reason",
            over_budget,
            F.col("header").alias("record"),
        )
        return rejected_records.unionByName(
            rejected_files.fillna({"record": ""}), allowMissingColumns=True
        )

    def quarantine(self, warehouse: Warehouse) -> None:
        """Append new rejects to the quarantine table.

        Retrying an unchanged file is idempotent. Only existing entries for these files are checked for duplicates.
        """
        table = quarantine_table(warehouse)
        join_keys = ["file_path", "record_no", "record_hash"]
        file_paths = broadcast_if_small(
            self.verdicts.select("file_path"), at_most=self.verdicts.count()
        )
        rejects, existing = (
            df.withColumn("record_hash", F.xxhash64("record"))
            for df in (
                self.rejects(),
                table.read().join(file_paths, "file_path", "left_semi"),
            )
        )
        table.add(rejects.join(existing, join_keys, "left_anti"))

    @property
    def _refused(self) -> DataFrame:
        return self.verdicts.filter(F.col("reason").isNotNull())


def _missing_columns() -> Column:
    """Return a header's missing schema columns as a sorted, comma-separated string, or null for data records."""
    missing = F.filter(
        F.lit(SCRAPED_SCHEMA.names), lambda name, index: F.get("positions", index) == 0
    )
    return F.when(F.col("record_no") == 0, F.array_join(F.sort_array(missing), ","))
