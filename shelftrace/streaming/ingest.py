"""Streaming ingestion into the raw table. Older loads never overwrite newer ones, so arrival order doesn't matter.

A batch rewrites every date partition that contains one of its keys, so processing a backlog in small, fixed-size
batches takes quadratic time. Unless ``files_per_batch`` is set, the CSV batch size therefore grows with the stream:
up to about half the number of files seen so far, capped at 50,000.
"""

import math
import time
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelftrace.extract.job import crawl_id_from_path, list_day_folders_since
from shelftrace.load.raw import LOAD_ORDER, merge_staged, raw_table
from shelftrace.load.validation import ValidationResult
from shelftrace.operators.merge import upsert
from shelftrace.operators.picks import get_last_per_group
from shelftrace.operators.skew import broadcast_if_small
from shelftrace.schemas import RAW_SCHEMA, SNAPSHOT_KEY, build_schema
from shelftrace.sources.csv_folder import CsvFolder
from shelftrace.sources.inbox import FileTable, is_input_file
from shelftrace.sources.locations import Location, new_attempt_options
from shelftrace.sources.scratch import materialize, staging_area
from shelftrace.sources.tables import Table
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.runner import StreamJob, parquet_stream

EXTRACTED_CRAWLS = "extracted_crawls"

_NAMES = build_schema(file_path=StringType())
_FILES_PER_CHUNK = 200
_MAX_CHUNKS_PER_BATCH = 250


def ingest_table(
    warehouse: Warehouse, files: DataFrame, files_per_batch: int | None = None
) -> None:
    """Ingest CSV files from a file table in bounded batches, skipping those the warehouse has already seen."""
    CSV_INGEST.run(
        warehouse,
        _enqueue_and_stream(
            warehouse, CSV_INGEST, files.filter(is_input_file()), files_per_batch
        ),
    )


def ingest_folder(
    warehouse: Warehouse,
    folder: Location,
    recursive: bool = False,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> None:
    """Ingest new CSV files from a directory in bounded batches, polling at the ``follow`` interval if given.

    Only the file paths are streamed. Each micro-batch reads its files the same way as a batch load, so file sizes
    and names make no difference.
    """
    for _ in _poll(warehouse.spark, follow):
        _ingest_inbox(
            warehouse, "csv_folder", CsvFolder(folder, recursive), files_per_batch
        )


def ingest_extracted(
    warehouse: Warehouse,
    output: Location,
    since: date = date.min,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> None:
    """Like ``ingest_folder``, for the extract job's output directory. Crawl dates before ``since`` are not listed.

    If two crawls scraped a product at the same timestamp, the higher crawl ID is kept, regardless of arrival order.
    """
    for _ in _poll(warehouse.spark, follow):
        if day_dirs := list_day_folders_since(since, output):
            source = CsvFolder(output, recursive=True, within=day_dirs)
            _ingest_inbox(
                warehouse,
                EXTRACTED_CRAWLS,
                source,
                files_per_batch,
                crawl_id_from_path("_source_file"),
            )


def _poll(spark: SparkSession, follow: str | None) -> Iterator[None]:
    """Yield immediately. If ``follow`` is set, keep yielding, sleeping for that interval each time."""
    interval = (
        spark.range(1).select(F.expr(f"INTERVAL '{follow}'")).first()[0]
        if follow
        else None
    )
    yield
    while interval is not None:
        time.sleep(interval.total_seconds())
        yield


def _ingest_inbox(
    warehouse: Warehouse,
    name: str,
    source: CsvFolder,
    files_per_batch: int | None,
    *precedence: Column,
) -> None:
    job = StreamJob(
        name,
        lambda df: df,
        lambda target, paths_df: _ingest(target, source.records(paths_df), *precedence),
    )
    job.run(
        warehouse,
        _enqueue_and_stream(warehouse, job, source.listing(), files_per_batch),
    )


def _enqueue_and_stream(
    warehouse: Warehouse, job: StreamJob, files: DataFrame, files_per_batch: int | None
) -> DataFrame:
    """Append rows for new files to the job's persistent queue, one Parquet file per chunk, and stream the queue."""
    queue_dir = warehouse.folder / "progress" / f"{job.name}_queue"
    new_paths_df = materialize(
        files.select("file_path").join(
            Table(queue_dir, _NAMES).read(), "file_path", "left_anti"
        )
    )
    if (new_count := new_paths_df.count()) or not queue_dir.exists():
        new_files_df = files.join(
            broadcast_if_small(new_paths_df, at_most=new_count),
            "file_path",
            "left_semi",
        ).hint("rebalance")
        chunk_size = files_per_batch or _FILES_PER_CHUNK
        new_files_df.write.mode("append").options(
            maxRecordsPerFile=chunk_size, **new_attempt_options()
        ).parquet(queue_dir.path)
    chunks_per_batch = (
        1
        if files_per_batch
        else min(
            math.ceil(queue_dir.count_matches("part-*") / 2), _MAX_CHUNKS_PER_BATCH
        )
    )
    return parquet_stream(
        warehouse.spark,
        queue_dir.path,
        files.schema,
        files_per_batch=max(chunks_per_batch, 1),
    )


def _ingest(warehouse: Warehouse, records: DataFrame, *precedence: Column) -> None:
    """Upsert the valid records from a batch of CSV files, and quarantine invalid records and rejected files.

    New and existing rows are deduplicated by snapshot key, keeping the highest ``precedence``, then the latest load.
    """
    order_by = [*precedence, *LOAD_ORDER]
    with staging_area(warehouse.spark) as stage:
        validation = ValidationResult.of(records, stage)
        valid_df = validation.accepted().withColumnsRenamed(
            {"file_path": "_source_file", "arrived_at": "_loaded_at"}
        )
        deduplicated_df = get_last_per_group(
            valid_df, SNAPSHOT_KEY, *order_by, "record_no"
        )
        upsert(raw_table(warehouse), deduplicated_df, SNAPSHOT_KEY, newest_by=order_by)
        validation.quarantine(warehouse)


def _ingest_csv_texts(warehouse: Warehouse, files: DataFrame) -> None:
    _ingest(warehouse, FileTable(files).records())


def _merge_rows(warehouse: Warehouse, staged: DataFrame) -> None:
    merge_staged(raw_table(warehouse), staged, keep_newer=True)


CSV_INGEST = StreamJob("csv_ingest", lambda files: files, _ingest_csv_texts)
RAW_UPSERT = StreamJob(
    "raw_upsert", lambda staged: staged.select(*RAW_SCHEMA.names), _merge_rows
)
