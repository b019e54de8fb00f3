"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import time
from dataclasses import replace
from functools import partial
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftrace.extract.job import extract_to_csv
from shelftrace.load.raw import raw_table
from shelftrace.load.validation import quarantine_table
from shelftrace.models.dimension import (
    get_dimension_table,
    product_dimension,
    read_dimension,
)
from shelftrace.schemas import (
    FILES_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    PAGES_SCHEMA,
    RAW_SCHEMA,
    SCRAPED_SCHEMA,
)
from shelftrace.sources.datasets import read_snapshots
from shelftrace.sources.inbox import FileTable
from shelftrace.sources.locations import Location
from shelftrace.streaming import ingest, sql
from shelftrace.streaming.history import (
    DIMENSION_UPDATES,
    PRICE_DROP_ALERTS,
    alerts_table,
)
from shelftrace.streaming.ingest import RAW_UPSERT
from shelftrace.streaming.monitors import (
    CATEGORY_WINDOWS,
    LATEST_STATE,
    latest_state_table,
    windows_table,
)
from shelftrace.streaming.pages import PAGE_EXTRACT, sightings_table
from shelftrace.streaming.queries import stream_csv_ingest, stream_extracted_crawls
from shelftrace.streaming.runner import parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    at,
    body,
    csv_text,
    list_data_files,
    make_df,
    item,
    page,
    make_snapshot,
    values,
    write_data_folder,
    write_files,
)
from tests.comparison import assert_same_table, run_sql

CASES = [
    (
        PAGE_EXTRACT,
        "crawl_pages",
        lambda warehouse: sightings_table(warehouse).read(),
        sql.STREAM_PAGE_EXTRACT,
    ),
    (
        RAW_UPSERT,
        "staged_products",
        lambda warehouse: raw_table(warehouse).read(),
        sql.STREAM_RAW_UPSERT,
    ),
    (DIMENSION_UPDATES, "raw_products", read_dimension, sql.STREAM_DIM_PRODUCTS),
    (
        LATEST_STATE,
        "raw_products",
        lambda warehouse: latest_state_table(warehouse).read(),
        sql.STREAM_LATEST_STATE,
    ),
    (
        PRICE_DROP_ALERTS,
        "raw_products",
        lambda warehouse: alerts_table(warehouse).read(),
        sql.STREAM_PRICE_DROP_ALERTS,
    ),
    (
        CATEGORY_WINDOWS,
        "raw_products",
        lambda warehouse: windows_table(warehouse).read(),
        sql.STREAM_CATEGORY_WINDOWS,
    ),
]


@pytest.fixture
def landing(tmp_path):
    return write_files(tmp_path / "landing", {})


def write_landing_file(landing, rows, schema=RAW_SCHEMA):
    pq.write_table(
        make_arrow_table(rows, schema),
        landing / f"{len(list(landing.iterdir()))}.parquet",
    )


def run_with_crash_and_restart(job, warehouse, stream_df):
    """Crash after writing the second batch but before its checkpoint commit, restart, then check a rerun is a no-op."""
    batches = []

    def apply_batch(warehouse, batch_df):
        job.apply(warehouse, batch_df)
        batches.append(batch_df)
        if len(batches) == 2:
            raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, apply=apply_batch).run(warehouse, stream_df)
    replace(job, apply=apply_batch).run(warehouse, stream_df)
    files_before = list_data_files(warehouse.root)
    replace(job, apply=apply_batch).run(warehouse, stream_df)
    assert len(batches) == 4 and list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    ("job", "source", "result", "statement"),
    CASES,
    ids=[case[0].name for case in CASES],
)
def test_handles_out_of_order_batches_and_replay(
    spark, warehouse, landing, awkward_dir, job, source, result, statement
):
    rows = generate_edge_case_tables()[source]
    Random(2).shuffle(rows)
    for part in range(3):
        write_landing_file(
            landing, rows[part::3] + rows[:10], INPUT_TABLE_SCHEMAS[source]
        )
    if job is RAW_UPSERT:
        raw_table(warehouse).add(read_snapshots(spark, awkward_dir))
    run_with_crash_and_restart(
        job,
        warehouse,
        parquet_stream(
            spark, str(landing), INPUT_TABLE_SCHEMAS[source], files_per_batch=1
        ),
    )
    assert_same_table(result(warehouse), run_sql(statement, awkward_dir))


@pytest.fixture
def csv_batches(monkeypatch):
    """Record the files in each ingested batch, and crash after writing a batch whose 1-based number is in ``fatal``."""
    batches = SimpleNamespace(files=[], fatal=())
    original_ingest = ingest._ingest

    def ingest_spy(warehouse, records_df, *precedence):
        original_ingest(warehouse, records_df, *precedence)
        batches.files.append(
            values(records_df.select("file_path").distinct(), "file_path")
        )
        if len(batches.files) in batches.fatal:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(ingest, "_ingest", ingest_spy)
    return batches


def test_csv_ingest_limits_files_per_batch(spark, sample_dir, csv_batches):
    result_df = stream_csv_ingest(spark, sample_dir, files_per_batch=20)
    batch_sizes = list(map(len, csv_batches.files))
    assert (
        len(batch_sizes) > 2
        and max(batch_sizes) == 20
        and sum(batch_sizes) == FileTable.read(spark, sample_dir).listing().count()
    )
    assert_same_table(result_df, run_sql(sql.STREAM_CSV_INGEST, sample_dir))


def make_csv_backlog(num_files):
    texts = (
        csv_text([make_snapshot(product_id, 0)]) for product_id in range(num_files)
    )
    return [
        {"file_path": f"{n}.csv", "arrived_at": at(1), "csv_text": text}
        for n, text in enumerate(texts)
    ]


def test_backlog_is_ingested_in_few_batches(spark, tmp_path, csv_batches):
    result_df = stream_csv_ingest(
        spark, write_data_folder(tmp_path, scrape_files=make_csv_backlog(1_200))
    )
    assert list(map(len, csv_batches.files)) == [600, 600]
    assert values(result_df, "product_id") == list(range(1_200))


def test_backlog_batch_size_is_capped_and_stable_across_restarts(
    spark, warehouse, csv_batches, monkeypatch
):
    monkeypatch.setattr(ingest, "_MAX_CHUNKS_PER_BATCH", 2)
    run_ingest, csv_batches.fatal = partial(
        ingest.ingest_table,
        warehouse,
        make_df(spark, make_csv_backlog(1_200), FILES_SCHEMA),
    ), [1]
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_ingest()
    run_ingest()
    assert list(map(len, csv_batches.files)) == [400] * 4
    assert values(raw_table(warehouse).read(), "product_id") == list(range(1_200))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_streamed_crawls_load_into_raw_table_unchanged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loaded_df = stream_extracted_crawls(spark, data_dir).dropna(
        subset=["_source_file", "_loaded_at"]
    )
    assert_same_table(
        loaded_df.select(*SCRAPED_SCHEMA.names),
        run_sql(sql.EXTRACTED_SNAPSHOTS, data_dir),
    )


def test_loads_each_extracted_file_once_and_keeps_highest_crawl_id(
    spark, warehouse, landing, csv_batches
):
    def extract_crawls(*crawl_ids):
        pages = [
            page(
                crawl_id,
                1,
                body([item(1, prices=[crawl_id]), item(crawl_id, prices=[crawl_id])]),
            )
            for crawl_id in crawl_ids
        ]
        extract_to_csv(make_df(spark, pages, PAGES_SCHEMA), str(landing))

    run_ingest = partial(
        ingest.ingest_extracted,
        warehouse,
        Location(spark, str(landing)),
        files_per_batch=1,
    )
    extract_crawls(10)
    run_ingest()
    extract_crawls(8, 9, 10)
    csv_batches.fatal = [2]
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_ingest()
    run_ingest()
    first_batch, failed_batch, replayed_batch, last_batch = csv_batches.files
    assert (
        failed_batch == replayed_batch
        and len({*first_batch, *failed_batch, *last_batch}) == 3
    )
    assert values(raw_table(warehouse).read(), "product_id", "price_min") == [
        (1, 10),
        (8, 8),
        (9, 9),
        (10, 10),
    ]


def test_follow_mode_ingests_hidden_nested_and_new_files(
    spark, warehouse, landing, monkeypatch
):
    def add_file_or_interrupt(seconds):
        if (landing / ".x.csv").exists():
            raise KeyboardInterrupt(seconds)
        write_files(landing, {".x.csv": csv_text([make_snapshot(3, 0)])})

    write_files(
        landing,
        {
            "_x.csv": csv_text([make_snapshot(1, 0)]),
            "day=1/a.csv": csv_text([make_snapshot(2, 0)]),
        },
    )
    monkeypatch.setattr(ingest, "time", SimpleNamespace(sleep=add_file_or_interrupt))
    with pytest.raises(KeyboardInterrupt, match="120"):
        ingest.ingest_folder(
            warehouse, Location(spark, str(landing)), recursive=True, follow="2 minutes"
        )
    assert values(raw_table(warehouse).read(), "_source_file") == [
        ".x.csv",
        "_x.csv",
        "day=1/a.csv",
    ]


def test_latest_state_rewrites_only_affected_week_partitions(spark, warehouse):
    def apply_and_list_files(*rows):
        LATEST_STATE.apply(warehouse, LATEST_STATE.prepare(make_df(spark, rows)))
        return list_data_files(warehouse.root)

    files_before = apply_and_list_files(make_snapshot(1, 0), make_snapshot(2, 7))
    files_after = apply_and_list_files(make_snapshot(2, 14))
    assert {file.parent.name for file in files_before & files_after} == {
        f"last_week={at(0).date()}"
    }
    seen_ranges = values(
        latest_state_table(warehouse).read(), "first_seen_at", "last_seen_at"
    )
    assert seen_ranges == [(at(0), at(0)), (at(7), at(14))]


def test_csv_files_are_ingested_exactly_once(
    spark, warehouse, landing, awkward_dir, csv_batches
):
    for file in generate_edge_case_tables()["scrape_files"]:
        write_files(landing, {file["file_path"]: file["csv_text"]})
        os.utime(landing / file["file_path"], (file["arrived_at"].timestamp(),) * 2)
    run_ingest, csv_batches.fatal = partial(
        ingest.ingest_folder, warehouse, Location(spark, str(landing)), False, 5
    ), [2]
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_ingest()
    run_ingest()
    files_before = list_data_files(raw_table(warehouse).location.path)
    run_ingest()
    assert (
        len(csv_batches.files) == 4
        and list_data_files(raw_table(warehouse).location.path) == files_before
    )
    assert_same_table(
        raw_table(warehouse).read(), run_sql(sql.STREAM_CSV_INGEST, awkward_dir)
    )
    quarantined = values(quarantine_table(warehouse).read(), "file_path", "record_no")
    assert len(quarantined) == len(set(quarantined))
    assert {("lacking.csv", 0), ("over budget.csv", 0), ("at budget.csv", 2)} <= set(
        quarantined
    )


def test_late_snapshot_updates_or_retracts_alert(spark, warehouse, landing):
    def ingest_and_get_alerts(*prices):
        write_landing_file(
            landing, [make_snapshot(1, day, price_min=price) for day, price in prices]
        )
        PRICE_DROP_ALERTS.run(
            warehouse, parquet_stream(spark, str(landing), RAW_SCHEMA)
        )
        return values(
            alerts_table(warehouse).read(),
            "scraped_at",
            "previous_at",
            "previous_price",
        )

    assert ingest_and_get_alerts((0, 100.0), (20, 90.0)) == [(at(20), at(0), 100.0)]
    assert ingest_and_get_alerts((1, 101.0)) == [(at(20), at(1), 101.0)]
    assert ingest_and_get_alerts((2, 95.0)) == []


def test_products_are_emitted_only_after_preceding_pages_arrive(
    spark, warehouse, landing
):
    def ingest_and_get_products(page_no, page_body):
        write_landing_file(landing, [page(1, page_no, page_body)], PAGES_SCHEMA)
        PAGE_EXTRACT.run(warehouse, parquet_stream(spark, str(landing), PAGES_SCHEMA))
        return values(sightings_table(warehouse).read(), "product_id", "page_no")

    assert ingest_and_get_products(3, body([item(20), item(30)])) == []
    assert ingest_and_get_products(1, body([item(10)], "a")) == [(10, 1)]
    assert ingest_and_get_products(2, body([item(20)], "b")) == [
        (10, 1),
        (20, 2),
        (30, 3),
    ]


def test_new_file_with_old_modification_time_is_not_skipped(spark, warehouse, landing):
    for product_id, age_seconds in enumerate([0, 30 * 86_400]):
        write_landing_file(landing, [make_snapshot(product_id, 0)])
        os.utime(landing / f"{product_id}.parquet", (time.time() - age_seconds,) * 2)
        LATEST_STATE.run(warehouse, parquet_stream(spark, str(landing), RAW_SCHEMA))
    assert values(latest_state_table(warehouse).read(), "product_id") == [0, 1]


def test_dimension_stream_rejects_existing_dimension_without_history(spark, warehouse):
    get_dimension_table(warehouse).overwrite(
        product_dimension(make_df(spark, [make_snapshot(1, 5)]))
    )
    with pytest.raises(ValueError, match="warehouse of its own"):
        DIMENSION_UPDATES.apply(warehouse, make_df(spark, [make_snapshot(1, 0)]))
