"""Load jobs and reports that run against the tables in a data directory.

The data directory is read-only. Jobs that modify tables operate on copies in a scratch warehouse.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.load import cells, ledger, raw, validation
from shelftrace.load.loader import Loader, dry_run
from shelftrace.load.seed import copy_to_scratch
from shelftrace.sources.datasets import read_snapshots, read_table
from shelftrace.sources.inbox import FileTable
from shelftrace.sources.scratch import staging_area
from shelftrace.sources.warehouse import Warehouse

RUN_TIME = datetime(2026, 5, 4, tzinfo=UTC)


def load_csv_folder(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert unmerged CSV files into the raw table and return the updated table."""
    warehouse = copy_to_scratch(spark, data_dir)
    Loader(warehouse, run_time).load(FileTable.read(spark, data_dir))
    return raw.raw_table(warehouse).read()


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count and missing columns of each pending file without loading it."""
    return dry_run(
        FileTable.read(spark, data_dir),
        read_table(spark, data_dir, "load_ledger"),
        "prod",
    )


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a load interrupted between the merge and the ledger update, rerun it, and return the final ledger."""
    warehouse = copy_to_scratch(spark, data_dir)
    inbox = FileTable.read(spark, data_dir)
    Loader(warehouse, run_time).merge(inbox)
    metrics = Loader(warehouse, run_time).load(inbox)
    attempted_files = metrics.filter(F.col("outcome").isin("merged", "failed")).select(
        F.col("file_path").alias("source_file"),
        F.lit(warehouse.target).alias("load_target"),
        F.lit(True).alias("attempted"),
    )
    entries = (
        ledger.ledger_table(warehouse)
        .read()
        .join(attempted_files, ["source_file", "load_target"], "left")
    )
    return entries.fillna({"attempted": False}).select(
        "source_file",
        "load_target",
        "load_status",
        "rows_inserted",
        "rows_failed",
        "attempted",
    )


def load_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending files and their load status for each target."""
    listing = FileTable.read(spark, data_dir).listing()
    return ledger.list_pending_files(
        listing, read_table(spark, data_dir, "load_ledger")
    )


def load_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the processed, inserted, skipped and failed rows of a load, per file and in total."""
    inbox = FileTable.read(spark, data_dir)
    entries = read_table(spark, data_dir, "load_ledger")
    records = inbox.records(
        ledger.find_unmerged_files(inbox.listing(), entries, "prod")
    )
    file_results = validation.validate_files(validation.validate_records(records))
    return ledger.compute_run_metrics(inbox.listing(), entries, "prod", file_results)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the raw table to find missing rows and unrecorded merges."""
    return ledger.reconcile_row_counts(
        read_table(spark, data_dir, "load_ledger"),
        read_snapshots(spark, data_dir),
        "prod",
    )


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input files as string columns, matched by header name and returned in schema order."""
    return cells.parse_cells_by_header(FileTable.read(spark, data_dir).records())


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with a rejection reason and flag files that exceed the bad record limit."""
    warehouse = Warehouse.scratch(spark)
    with staging_area(spark) as stage:
        validation.ValidationResult.of(
            FileTable.read(spark, data_dir).records(), stage
        ).quarantine(warehouse)
    records = (
        validation.quarantine_table(warehouse).read().filter(F.col("record_no") > 0)
    )
    return records.select(
        "file_path",
        "record_no",
        "column_name",
        "reason",
        "cell",
        "faults",
        "over_budget",
    )


def csv_integer_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair IDs and counts written as floats (e.g. 7.0) and report values that cannot be converted."""
    return cells.find_integer_repairs(FileTable.read(spark, data_dir).records())


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the raw table by product and scrape time, and return the updated table."""
    table = raw.raw_table(Warehouse.scratch(spark))
    table.add(read_snapshots(spark, data_dir))
    raw.merge_staged(table, read_table(spark, data_dir, "staged_products"))
    return table.read()


def raw_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts and updates that merging the staged rows would produce, per scrape date."""
    return raw.count_merge_actions(
        read_snapshots(spark, data_dir), read_table(spark, data_dir, "staged_products")
    )


def raw_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that merging the staged rows would update, with their changed columns."""
    return raw.preview_merge_changes(
        read_snapshots(spark, data_dir), read_table(spark, data_dir, "staged_products")
    )


def raw_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table partitioned by scrape date, clustered by category and product, and summarize each date."""
    table = raw.raw_table(Warehouse.scratch(spark))
    table.add(read_snapshots(spark, data_dir))
    return raw.summarize_partitions(table)
