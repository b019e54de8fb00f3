"""Date-partitioned Parquet tables with crash recovery.

New rows are written once, in their final layout, to a staging directory that readers don't see. Only a successful
write is committed, so a failed one leaves the table unchanged. The commit is not atomic across directories; if a job
crashes partway, the next writer completes it from the intent file. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shelftrace.functions.times import utc_day
from shelftrace.schemas import build_schema
from shelftrace.session import lowered
from shelftrace.sources.locations import Location, OwnedFolder, new_attempt_options

log = logging.getLogger(__name__)

_ROWS = "rows"
_INTENT = "intent.json"
_SETTLED = "settled"
_SUCCESS = "_SUCCESS"
# Tables rely on Spark's _SUCCESS markers, so writes enable them regardless of the session config.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Each write task sorts its rows, which take about 10x their on-disk size in memory. Larger tasks would spill.
_BYTES_PER_WRITER = 32 * 2**20
_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class Partitioning:
    """The name of a table's date partition column and the expression that derives it."""

    name: str
    value: Callable[[], Column]


BY_SCRAPE_DATE = Partitioning("scrape_date", utc_day)


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a declared schema. Reads return an empty DataFrame until the first write."""

    location: Location
    schema: StructType
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the table."""
        return self.location.spark

    def is_built(self) -> bool:
        """Return whether a full write of the table has completed."""
        return (self.location / _SUCCESS).exists()

    def partitions(self, since: date = date.min) -> list[date]:
        """Return the sorted dates of the existing partitions on or after ``since``."""
        partition_dirs = self.location.glob(f"{self.partitioning.name}=*")
        days = (
            date.fromisoformat(partition_dir.name.partition("=")[2])
            for partition_dir in partition_dirs
        )
        return sorted(day for day in days if day >= since)

    def partitions_of(self, df: DataFrame) -> dict[date, int]:
        """Count the rows of ``df`` per target partition. The result has at most one entry per calendar day."""
        return dict(df.groupBy(self.partitioning.value()).count().collect())

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read the declared columns from the whole table, or from the given partitions without listing the others."""
        return self.scan(partitions).to(self.schema)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``df`` would be written to."""
        return self.read(self.partitions_of(df) if self.partitioning else None)

    def scan(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Like ``read``, but include the partition column so that the caller's filters can prune partitions."""
        schema = self.schema
        if self.partitioning and self.partitioning.name not in schema.names:
            schema = build_schema(*schema, **{self.partitioning.name: DateType()})
        if partitions is None:
            input_dirs = [self.location] if self.location.exists() else []
        else:
            input_dirs = [
                self._folder(day)
                for day in sorted(set(partitions) & set(self.partitions()))
            ]
        if not input_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*(input_dir.pattern for input_dir in input_dirs))

    def overwrite(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the whole table with rows that are not derived from it.

        Set ``grouped`` to skip the shuffle when ``df`` is already grouped by partition, such as when it was read
        from a table with the same partitioning.
        """
        self.recover()
        if not self.location.exists():
            self._write(df, "append", grouped=grouped)
            return
        self.replace(df, self.partitions() if self.partitioning else (), grouped)
        if not self.is_built():
            (self.location / _SUCCESS).write_marker()

    def add(self, df: DataFrame) -> None:
        """Append rows without staging. A crash may leave a partial write, so the caller must be idempotent."""
        self._write(df, "append")

    def copy_in(self, source_df: DataFrame) -> None:
        """Like ``add``, but shuffle only if needed to avoid small files. The source should be cheap to read twice."""
        self._write(
            source_df,
            "append",
            grouped=self.partitioning is not None and self._is_grouped(source_df),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows through staging, so that the write is all-or-nothing once ``recover`` has run."""
        self._change({"action": "append"}, df)

    def replace(
        self, df: DataFrame, clear: Iterable[date] = (), grouped: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate those in ``clear`` that receive no rows.

        ``df`` may be derived from this table. An unpartitioned table is fully overwritten from a staged copy.
        """
        if self.partitioning is None:
            self._change({"action": "copy"}, df)
            return
        clear = [day.isoformat() for day in clear]
        intent = {
            "action": "swap",
            "clear": clear,
            "before": self._a_file_per_partition() if clear else {},
        }
        change_dir = OwnedFolder(self._changes, "change")
        (change_dir.location / _INTENT).write_marker(json.dumps(intent))
        self._write(df, "overwrite", grouped=grouped)
        self._clear(intent)
        change_dir.remove(first=_INTENT)

    def compact(self, since: date = date.min) -> None:
        """Compact the small files of partitions on or after ``since`` into a few sorted files."""
        self.recover()
        self.replace(self.read(self.partitions(since) if self.partitioning else None))

    def recover(self) -> None:
        """Complete any interrupted commit. Writers call this before reading the table."""
        for change_dir in self._unfinished_changes():
            self._finish(change_dir, json.loads((change_dir / _INTENT).read_marker()))
            (change_dir / _SETTLED).write_marker()
            log.warning(
                "settled an interrupted write; %s is no longer needed", change_dir.path
            )

    def _change(self, intent: dict, df: DataFrame) -> None:
        change_dir = OwnedFolder(self._changes, "change")
        try:
            self._at(change_dir.location / _ROWS).add(df)
        except Exception:
            change_dir.remove()
            raise
        (change_dir.location / _INTENT).write_marker(json.dumps(intent))
        self._finish(change_dir.location, intent)
        change_dir.remove(first=_INTENT)

    def _finish(self, change_dir: Location, intent: dict) -> None:
        """Commit a change, resuming from any point after its intent file was written."""
        if intent["action"] == "append":
            for file in (change_dir / _ROWS).glob(
                "*/part-*" if self.partitioning else "part-*"
            ):
                file.move_to(self.location / file.path.rpartition(f"/{_ROWS}/")[2])
        elif intent["action"] == "copy":
            self._write(self._at(change_dir / _ROWS).read(), "overwrite")
        else:
            # Spark stages dynamic partition overwrites here, and adds _SUCCESS once all partitions are written.
            for staging_dir in self.location.glob(".spark-staging-*"):
                if (staging_dir / _SUCCESS).exists() and not (
                    staging_dir / _SETTLED
                ).exists():
                    staged_table = self._at(staging_dir)
                    self._write(
                        staged_table.read(staged_table.partitions()),
                        "overwrite",
                        grouped=True,
                    )
                    (staging_dir / _SETTLED).write_marker()
            if self._a_file_per_partition() != intent["before"]:
                self._clear(intent)

    def _clear(self, intent: dict) -> None:
        """Truncate the partitions in the intent's ``clear`` list that have not been overwritten."""
        if not intent["clear"]:
            return
        previous_files = intent["before"]
        current_files = self._a_file_per_partition()
        empty_df = self.read([]).drop(self.partitioning.name)
        for day in intent["clear"]:
            if day in previous_files and current_files.get(day) in (
                previous_files[day],
                None,
            ):
                empty_df.write.mode("overwrite").parquet(
                    self._folder(date.fromisoformat(day)).path
                )

    def _a_file_per_partition(self) -> dict[str, str]:
        """Map each partition to one of its file names. Names are unique per write, so one can detect an overwrite."""
        files = self.location.glob(f"{self.partitioning.name}=*/[^_.]*")
        return dict(
            file.path.rpartition(f"/{self.partitioning.name}=")[2].split("/")
            for file in files
        )

    def _write(self, df: DataFrame, mode: str, grouped: bool = False) -> None:
        writer = self._arranged(df.to(self.schema), grouped).write.mode(mode)
        writer = writer.options(
            partitionOverwriteMode="dynamic",
            compression="zstd",
            **_SUCCESS_MARKER_OPTIONS,
            **new_attempt_options(),
        )
        if self.partitioning:
            writer = writer.partitionBy(self.partitioning.name)
        with (
            lowered(self.spark, "spark.sql.files.maxPartitionBytes", _BYTES_PER_WRITER),
            lowered(
                self.spark,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                _BYTES_PER_WRITER,
            ),
        ):
            writer.parquet(self.location.path)

    def _is_grouped(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would average at least ``_MIN_ROWS_PER_FILE`` per file."""
        rows_per_file_df = df.groupBy(
            F.spark_partition_id(), self.partitioning.value()
        ).count()
        with lowered(
            self.spark, "spark.sql.files.maxPartitionBytes", _BYTES_PER_WRITER
        ):
            return (
                rows_per_file_df.agg(F.avg("count")).first()[0] or 0
            ) >= _MIN_ROWS_PER_FILE

    def _arranged(self, df: DataFrame, grouped: bool) -> DataFrame:
        """Repartition and sort rows to write a few evenly sized files. Large partitions are split across tasks."""
        if self.partitioning is None:
            return df.hint("rebalance")
        partition_col = self.partitioning.name
        output_df = df.withColumn(partition_col, self.partitioning.value())
        if self.cluster_by and not grouped:
            # The partition ID acts as a salt, so rows with identical keys can still be split across tasks.
            output_df = output_df.repartitionByRange(
                partition_col, *self.cluster_by, F.spark_partition_id()
            )
        elif not grouped:
            output_df = output_df.hint("rebalance", partition_col)
        return output_df.sortWithinPartitions(partition_col, *self.cluster_by)

    def _folder(self, day: date) -> Location:
        return self.location / f"{self.partitioning.name}={day.isoformat()}"

    @property
    def _changes(self) -> Location:
        return Location(self.spark, f"{self.location.path.rstrip('/')}.changes")

    def _unfinished_changes(self) -> list[Location]:
        changes = self._changes.glob("change-*")
        return [
            change
            for change in changes
            if (change / _INTENT).exists() and not (change / _SETTLED).exists()
        ]

    def _at(self, location: Location) -> Table:
        return Table(location, self.schema, self.partitioning, self.cluster_by)
