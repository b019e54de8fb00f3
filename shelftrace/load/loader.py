"""The load job, which reads CSV files and writes the raw table, quarantine and ledger."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.load.ledger import (
    ledger_table,
    record_file_results,
    compute_run_metrics,
    find_unmerged_files,
)
from shelftrace.load.raw import raw_table
from shelftrace.load.validation import (
    MAX_BAD_RECORDS,
    ValidationResult,
    validate_headers,
)
from shelftrace.operators.merge import upsert
from shelftrace.operators.picks import get_last_per_group
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.session import run_concurrently
from shelftrace.sources.inbox import Inbox
from shelftrace.sources.scratch import materialize, staging_area
from shelftrace.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Loader:
    """Loads all pending files in an inbox as one batch.

    Files are validated before any row is merged, so each file's load is all-or-nothing and a rejected file does not
    block the others. The ledger is written last: an interrupted job is safe to retry because the merge is idempotent.
    Rows are deduplicated by snapshot key, keeping the last record of the file with the highest ``precedence``.
    """

    warehouse: Warehouse
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    budget: int = MAX_BAD_RECORDS
    precedence: Column | str = "file_path"

    def load(self, inbox: Inbox) -> DataFrame:
        """Merge the pending files, record them in the ledger, and return the run's metrics."""
        file_results = self.merge(inbox)
        ledger = ledger_table(self.warehouse).read()
        metrics = materialize(
            compute_run_metrics(
                inbox.listing(), ledger, self.warehouse.target, file_results
            )
        )
        record_file_results(self.warehouse, file_results, self.run_time)
        return metrics

    def merge(self, inbox: Inbox) -> DataFrame:
        """Run the first phase of ``load``: write the raw table and quarantine, and return per-file results."""
        ledger = ledger_table(self.warehouse)
        ledger.recover()
        pending_files = find_unmerged_files(
            inbox.listing(), ledger.read(), self.warehouse.target
        )
        with staging_area(self.warehouse.spark) as stage:
            validation = ValidationResult.of(
                inbox.records(pending_files), stage, self.budget
            )
            updates = get_last_per_group(
                validation.accepted(), SNAPSHOT_KEY, self.precedence, "record_no"
            ).withColumns(
                {"_source_file": F.col("file_path"), "_loaded_at": F.lit(self.run_time)}
            )
            run_concurrently(
                self.warehouse.spark,
                lambda: upsert(raw_table(self.warehouse), updates, SNAPSHOT_KEY),
                lambda: validation.quarantine(self.warehouse),
            )
            return materialize(validation.verdicts)

    def dry_run(self, inbox: Inbox) -> DataFrame:
        """Validate the headers and count the records of the pending files without modifying anything."""
        return dry_run(
            inbox, ledger_table(self.warehouse).read(), self.warehouse.target
        )


def dry_run(inbox: Inbox, ledger: DataFrame, target: str) -> DataFrame:
    """Return the record count and missing columns of each file not marked as merged in the ledger."""
    return validate_headers(
        inbox.records(find_unmerged_files(inbox.listing(), ledger, target))
    )


def any_file_failed(metrics: DataFrame) -> bool:
    """Return whether the run metrics report any failed file."""
    return not metrics.filter(F.col("files_failed") > 0).isEmpty()
