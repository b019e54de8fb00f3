"""The load ledger, which tracks the load status of each file per target."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.merge import upsert
from shelftrace.operators.sequences import SequenceWindow, before
from shelftrace.operators.totals import aggregate_with_grand_total
from shelftrace.schemas import LEDGER_SCHEMA
from shelftrace.sources.datasets import TARGETS
from shelftrace.sources.tables import Table
from shelftrace.sources.warehouse import Warehouse

_METRICS = [
    "files",
    "files_failed",
    "rows_processed",
    "rows_inserted",
    "rows_skipped",
    "rows_failed",
]


def ledger_table(warehouse: Warehouse) -> Table:
    """Return the ledger table, which has one entry per file and target."""
    return warehouse.table("load_ledger", LEDGER_SCHEMA)


def find_unmerged_files(
    listing: DataFrame, ledger: DataFrame, target: str
) -> DataFrame:
    """Return the files not yet merged into ``target``: new, pending, in progress or failed."""
    return listing.join(_merged(ledger, target), "file_path", "left_anti")


def record_file_results(
    warehouse: Warehouse, file_results: DataFrame, run_time: datetime
) -> None:
    """Upsert files into the ledger as merged or failed. Call this only after their rows are in the raw table."""
    entries = file_results.select(
        F.col("file_path").alias("source_file"),
        F.lit(warehouse.target).alias("load_target"),
        F.when(F.col("error").isNull(), "merged")
        .otherwise("failed")
        .alias("load_status"),
        F.array().cast("array<int>").alias("chunks_completed"),
        F.lit(None).cast("string").alias("staging_table"),
        "rows_inserted",
        "rows_failed",
        F.lit(run_time).alias("updated_at"),
        F.col("error").alias("last_error"),
    )
    upsert(ledger_table(warehouse), entries, ["source_file", "load_target"])


def list_pending_files(
    listing: DataFrame, ledger: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """List the files still to be loaded per target, with their status and load order by file path."""
    file_targets = listing.withColumn("load_target", F.explode(F.lit(list(targets))))
    pending = (
        file_targets.join(
            ledger.withColumnRenamed("source_file", "file_path"),
            ["load_target", "file_path"],
            "left",
        )
        .withColumn("chunks_done", F.array_size("chunks_completed"))
        .fillna({"load_status": "pending", "chunks_done": 0})
        .filter(F.col("load_status") != "merged")
        .select("load_target", "file_path", "load_status", "last_error", "chunks_done")
    )
    ranked = SequenceWindow.fit(file_targets, ["load_target"], ["file_path"]).scan(
        pending, ahead=before(F.sum, F.lit(1))
    )
    return ranked.select(
        *pending.columns, (F.coalesce("ahead", F.lit(0)) + 1).alias("load_order")
    )


def compute_run_metrics(
    listing: DataFrame, ledger: DataFrame, target: str, file_results: DataFrame
) -> DataFrame:
    """Return processed, inserted, skipped and failed row counts per file, plus a grand total row.

    ``ledger`` is the state before the load, and ``file_results`` holds the validation result of each processed file.
    """
    skipped = listing.join(_merged(ledger, target), "file_path").select(
        "file_path",
        F.lit("skipped").alias("outcome"),
        F.col("rows_inserted").alias("rows_skipped"),
    )
    processed = file_results.select(
        "file_path",
        F.when(F.col("error").isNull(), "merged").otherwise("failed").alias("outcome"),
        F.col("error").isNotNull().cast("long").alias("files_failed"),
        (F.col("rows_inserted") + F.col("rows_failed")).alias("rows_processed"),
        "rows_inserted",
        "rows_failed",
    )
    files = processed.unionByName(skipped, allowMissingColumns=True).withColumn(
        "files", F.lit(1)
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _METRICS]
    return (
        aggregate_with_grand_total(files, [["file_path", "outcome"]], *sums)
        .drop("grain")
        .fillna({"outcome": "total"})
    )


def reconcile_row_counts(ledger: DataFrame, raw: DataFrame, target: str) -> DataFrame:
    """Compare ledger and raw table row counts per source file to detect lost and unrecorded loads."""
    ledger_counts = ledger.filter(F.col("load_target") == target).select(
        "source_file", "load_status", F.col("rows_inserted").alias("ledger_rows")
    )
    table_counts = raw.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("table_rows")
    )
    row_diff = F.col("table_rows") - F.col("ledger_rows")
    merged_status = (
        F.when(row_diff == 0, "ok")
        .when(row_diff < 0, "rows_missing")
        .otherwise("rows_extra")
    )
    status = (
        F.when(F.col("load_status").isNull(), "no_entry")
        .when(F.col("load_status") == "merged", merged_status)
        .when(F.col("table_rows") > 0, "unrecorded_merge")
        .otherwise("not_loaded")
    )
    return (
        ledger_counts.join(table_counts, "source_file", "full")
        .fillna({"table_rows": 0})
        .withColumn("verdict", status)
    )


def _merged(ledger: DataFrame, target: str) -> DataFrame:
    merged = ledger.filter(
        (F.col("load_target") == target) & (F.col("load_status") == "merged")
    )
    return merged.select(F.col("source_file").alias("file_path"), "rows_inserted")
