"""An inbox backed by a CSV file or a folder of CSV files."""

from __future__ import annotations

import math
import os
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.operators.sequences import SequenceWindow, before
from shelftrace.operators.skew import broadcast_if_small, skew_aware_lookup
from shelftrace.sources.inbox import (
    FileTable,
    column_positions,
    parse_header_names,
    is_input_file,
)
from shelftrace.sources.locations import Location, listing_in_bulk
from shelftrace.sources.scratch import materialize, new_folder

# Maximum number of files in the scan's IN filter. Larger selections are pruned by modification time, then by a join.
_MAX_EXPLICIT_PATHS = 100_000
_BYTES_PER_TASK = 32 * 2**20
# A directory level with more folders than this is listed on the executors.
_MAX_DRIVER_LISTED_FOLDERS = 16


@dataclass(frozen=True)
class CsvFolder:
    """An inbox for one CSV file or the ``*.csv`` files in a folder. Paths are relative to the folder.

    A ``recursive`` inbox includes subfolders; ``within`` restricts the listing to the named ones. Subfolders whose
    names start with ``_`` or ``.`` hold in-progress writes and are skipped; files with such names are included.

    Files of up to ``whole_file_bytes`` are read whole. Larger files are split across tasks, which
    Spark's CSV reader cannot do when fields may contain line breaks.
    """

    location: Location
    recursive: bool = False
    within: Sequence[str] = ()
    whole_file_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if not self.location.exists():
            raise FileNotFoundError(f"no such file or folder: {self.location.path}")

    def listing(self) -> DataFrame:
        """List the file paths without reading file contents."""
        return self._listing.select("file_path")

    def records(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read the records of all files, or only those in ``paths_df``. No other file is opened."""
        selected_df = materialize(
            self._listing
            if paths_df is None
            else self._listing.join(paths_df, "file_path", "semi")
        )
        records_df = self._visible_records(selected_df.filter(~F.col("is_hidden")))
        if self._hidden_paths and (
            hidden_files := selected_df.filter("is_hidden").collect()
        ):
            records_df = records_df.unionByName(
                self._hidden_records([row.file_path for row in hidden_files])
            )
        return records_df

    def _visible_records(self, selected_df: DataFrame) -> DataFrame:
        file_count, total_bytes, max_bytes, min_mtime_micros = selected_df.agg(
            F.count("*"),
            F.sum("bytes"),
            F.max("bytes"),
            F.unix_micros(F.min("arrived_at")),
        ).first()
        # Spark applies file metadata filters at planning time, so pruned files are never opened.
        if file_count == self._file_count:
            file_filter = F.lit(True)
        elif file_count <= _MAX_EXPLICIT_PATHS:
            hashes = selected_df.agg(
                F.concat_ws(
                    ",", F.lit("0"), F.collect_list(F.col("uri_hash").cast("string"))
                )
            ).first()
            file_filter = F.expr(f"xxhash64(_metadata.file_path) IN ({hashes[0]})")
        else:
            file_filter = (
                F.unix_micros("_metadata.file_modification_time") >= min_mtime_micros
            )
        is_small_file = F.col("_metadata.file_size") <= self.whole_file_bytes
        paths_df = broadcast_if_small(
            selected_df.select("file_path"), at_most=file_count
        )

        empty_files_df = selected_df.filter(F.col("bytes").isNull()).select(
            "file_path", "arrived_at", F.lit("").alias("csv_text")
        )
        csv_text = F.col("content").cast("string").alias("csv_text")
        small_files_df = _resize_scan_partitions(
            self._files.filter(file_filter & is_small_file).select(
                *self._identity(), csv_text
            ),
            total_bytes or 0,
        )
        records_df = FileTable(
            small_files_df.join(paths_df, "file_path", "semi").unionByName(
                empty_files_df
            )
        ).records()
        if (max_bytes or 0) <= self.whole_file_bytes:
            return records_df
        lines_df = (
            self._read("text", lineSep="\n")
            .filter(file_filter & ~is_small_file)
            .select(
                *self._identity(),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("line_id"),
                F.col("value").alias("line"),
            )
        )
        return records_df.unionByName(
            _assemble_records(materialize(lines_df.join(paths_df, "file_path", "semi")))
        )

    def _hidden_records(self, paths: list[str]) -> DataFrame:
        """Read hidden files from temporary copies, because Spark ignores names that start with ``_`` or ``.``."""
        spark = self.location.spark
        temp_folder = Location(spark, new_folder(spark, "csv-copies"))
        source_files = []
        for index, path in enumerate(paths):
            file = self._root / path
            file.copy_to(temp_folder / f"{index}.csv")
            source_files.append(
                {
                    "copy": f"{index}.csv",
                    "file_path": path,
                    "arrived_at": file.modified_at(),
                }
            )
        records_df = CsvFolder(
            temp_folder, whole_file_bytes=self.whole_file_bytes
        ).records()
        lookup_df = broadcast_if_small(
            spark.createDataFrame(pa.Table.from_pylist(source_files)),
            at_most=len(source_files),
        )
        return (
            records_df.withColumnRenamed("file_path", "copy")
            .drop("arrived_at")
            .join(lookup_df, "copy")
            .drop("copy")
        )

    @cached_property
    def _root(self) -> Location:
        """The base folder for relative paths."""
        parent = Location(
            self.location.spark, posixpath.dirname(self.location.path) or "."
        )
        return self.location if self.location.is_folder() else parent

    @cached_property
    def _tops(self) -> list[Location]:
        return [self.location / name for name in self.within] or [self.location]

    @cached_property
    def _hidden_paths(self) -> list[str]:
        if not self.location.is_folder():
            return (
                [self.location.name]
                if self.location.name.startswith(("_", "."))
                else []
            )
        if self.location.is_mounted():
            absolute_paths = _list_hidden_files_on_mount(
                self.location.spark,
                [root.absolute_path() for root in self._tops],
                self.recursive,
            )
        else:
            absolute_paths = self._hidden_in_store()
        prefix_length = len(self._root.absolute_path().rstrip("/")) + 1
        return [path[prefix_length:] for path in absolute_paths]

    def _hidden_in_store(self) -> list[str]:
        """List hidden CSV files in remote storage, globbing only if a bulk count shows that Spark skipped files."""
        if sum(root.count_files() for root in self._tops) == self._file_count:
            return []
        matches = []
        for root in self._tops:
            glob_prefix = ""
            while (
                glob_prefix == ""
                or self.recursive
                and root.has_match(f"{glob_prefix}*")
            ):
                matches += root.glob(f"{glob_prefix}{{[_.]*,}}.csv")
                glob_prefix += "[^_.]*/"
        return [file.absolute_path() for file in matches if not file.is_folder()]

    @cached_property
    def _files(self) -> DataFrame:
        return self._read("binaryFile")

    @cached_property
    def _file_count(self) -> int:
        """The number of files listed by Spark, including empty files."""
        return len(self._files._jdf.inputFiles())

    @cached_property
    def _listing(self) -> DataFrame:
        """One row per file. Only files that Spark can scan have ``arrived_at``, ``bytes`` and ``uri_hash``."""
        spark = self.location.spark
        metadata = F.col("_metadata.file_size").alias("bytes"), F.xxhash64(
            "_metadata.file_path"
        ).alias("uri_hash")
        files_df = materialize(
            _resize_scan_partitions(self._files.select(*self._identity(), *metadata))
        )
        # Scans skip empty files, so recover any missing paths from Spark's file index.
        if files_df.count() < self._file_count:
            uris_df = spark.createDataFrame(
                pa.table({"uri": pa.array(self._files.inputFiles(), pa.string())})
            )
            files_df = materialize(
                uris_df.select(self._relative_path(F.col("uri"))).join(
                    files_df, "file_path", "left"
                )
            )
        if self.location.is_folder() and not self.recursive:
            files_df = files_df.filter(is_input_file())
        files_df = files_df.withColumn("is_hidden", F.lit(False))
        if self._hidden_paths:
            hidden_df = spark.createDataFrame(
                pa.table({"file_path": self._hidden_paths})
            )
            files_df = files_df.unionByName(
                hidden_df.withColumn("is_hidden", F.lit(True)), allowMissingColumns=True
            )
        return files_df

    def _read(self, file_format: str, **options: str) -> DataFrame:
        reader = self.location.spark.read.format(file_format).options(**options)
        if self.location.is_folder():
            # Without recursive lookup, a subfolder named like a partition would make Spark ignore all other files.
            reader = reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        with listing_in_bulk(self.location.spark):
            return reader.load([root.pattern for root in self._tops])

    def _identity(self) -> list[Column]:
        arrived_at = F.col("_metadata.file_modification_time").alias("arrived_at")
        return [self._relative_path(F.col("_metadata.file_path")), arrived_at]

    def _relative_path(self, uri: Column) -> Column:
        path = F.url_decode(
            F.replace(F.parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        return F.substr(
            path, F.lit(len(self._root.absolute_path().rstrip("/")) + 2)
        ).alias("file_path")


def _list_hidden_files_on_mount(
    spark: SparkSession, root_paths: list[str], recursive: bool
) -> list[str]:
    """List CSV files in mounted folders whose names start with ``_`` or ``.``. Only matching paths are collected."""

    def scan_folders(
        pending_folders: list[str], max_folders: float = math.inf
    ) -> tuple[list[str], list[str]]:
        """Scan breadth-first until a level exceeds ``max_folders``. Return hidden files and unscanned folders."""
        files = []
        while 0 < len(pending_folders) <= max_folders:
            folders, pending_folders = pending_folders, []
            for entry in (entry for folder in folders for entry in os.scandir(folder)):
                if entry.name.startswith(("_", ".")):
                    if entry.name.endswith(".csv") and entry.is_file():
                        files.append(entry.path)
                elif recursive and entry.is_dir():
                    pending_folders.append(entry.path)
        return files, pending_folders

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "path": pa.array(
                        scan_folders(batch["path"].to_pylist())[0], pa.string()
                    )
                }
            )

    hidden_paths, remaining_folders = scan_folders(
        root_paths, _MAX_DRIVER_LISTED_FOLDERS
    )
    if remaining_folders:
        paths_df = spark.createDataFrame(
            pa.table({"path": remaining_folders})
        ).mapInArrow(scan_partition, "path string")
        hidden_paths += [row.path for row in paths_df.collect()]
    return hidden_paths


def _resize_scan_partitions(files_df: DataFrame, bytes_read: int = 0) -> DataFrame:
    """Coalesce scan partitions by bytes read. Spark adds a 4 MB open cost per file, regardless of its size."""
    return files_df.coalesce(
        max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            bytes_read // _BYTES_PER_TASK,
        )
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into CSV records. A line starts a record if an even number of quotes precede it."""
    file_window = SequenceWindow.fit(lines_df, ["file_path"], ["block", "line_id"])
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    flagged_df = (
        file_window.scan(lines_df, quotes_before=before(F.sum, quote_count))
        .withColumn("starts", 1 - F.coalesce("quotes_before", F.lit(0)) % 2)
        .filter((F.col("starts") == 0) | ~F.col("line").isin("", "\r"))
    )
    record_no = F.coalesce("starts_before", F.lit(0)) + F.col("starts") - 1
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line_id", "line")))["line"], "\n"
    )
    records_df = materialize(
        file_window.scan(flagged_df, starts_before=before(F.sum, "starts"))
        .groupBy("file_path", "arrived_at", record_no.alias("record_no"))
        .agg(F.regexp_replace(record_text, r"\r\z", "").alias("record"))
    )
    headers_df = (
        records_df.filter(F.col("record_no") == 0)
        .withColumn("header", evaluate_once(parse_header_names(F.col("record"))))
        .select("file_path", column_positions(F.col("header")).alias("positions"))
    )
    joined_df = skew_aware_lookup(
        records_df, headers_df, "file_path", heavy=file_window.heavy
    )
    return joined_df.select(
        "file_path", "arrived_at", "positions", "record_no", "record"
    )
