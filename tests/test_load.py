"""Tests for loading CSV files from disk, using synthetic valid and deliberately invalid records."""

from pathlib import Path

import pytest

from shelftrace.load.cells import parse_cells_by_header
from shelftrace.load.ledger import ledger_table, find_unmerged_files
from shelftrace.load.loader import Loader, any_file_failed
from shelftrace.load.raw import raw_table
from shelftrace.load.validation import validate_headers, quarantine_table
from shelftrace.schemas import RAW_SCHEMA, SCRAPED_SCHEMA
from shelftrace.sources.csv_folder import CsvFolder
from shelftrace.sources.datasets import read_table
from shelftrace.sources.inbox import FileTable
from shelftrace.sources.locations import Location
from shelftrace.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    csv_text,
    list_data_files,
    make_snapshot,
    values,
    write_files,
)
from tests.comparison import assert_same_table, get_final_plan

FILES = {
    "a.csv": csv_text(
        [
            make_snapshot(1, 0, price_min=1),
            make_snapshot(2, 0, tsin="7.0"),
            make_snapshot(3, 0, in_stock="maybe"),
        ]
    ),
    "b+ (1) 100%.csv": csv_text(
        [make_snapshot(1, 0, price_min=price) for price in (2, 3)],
        SCRAPED_SCHEMA.names[::-1],
    ),
    "empty.csv": "",
    "junk.csv": csv_text(
        [make_snapshot(4, 0), {"title": "no key"}, {"title": "no key"}]
    ),
    "narrow.csv": csv_text(
        [make_snapshot(5, 0)], SCRAPED_SCHEMA.names[:-2] + ["scraped_at"]
    ),
    "old/nested.csv": csv_text([make_snapshot(6, 0)]),
    "year=2025/like a partition.csv": csv_text([make_snapshot(6, 0)]),
    "upper.CSV": csv_text([make_snapshot(7, 0)]),
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "in box", FILES)


@pytest.fixture
def loader(warehouse):
    return Loader(warehouse, at(9), budget=1)


def make_inbox(spark, path, **options):
    return CsvFolder(Location(spark, str(path)), **options)


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 2_000, 0], ids=["whole", "mixed", "by lines"]
)
def test_csv_folder_and_file_table_return_same_records(
    spark, tmp_path, awkward_dir, configure, small_groups_are_heavy, whole_file_bytes
):
    write_files(
        tmp_path,
        {
            file["file_path"]: file["csv_text"]
            for file in generate_edge_case_tables()["scrape_files"]
        },
    )
    expected_df = FileTable.read(spark, awkward_dir).records()
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    actual_df = make_inbox(spark, tmp_path, whole_file_bytes=whole_file_bytes).records()
    assert_same_table(
        parse_cells_by_header(actual_df), parse_cells_by_header(expected_df)
    )
    assert_same_table(validate_headers(actual_df), validate_headers(expected_df))


def test_valid_files_load_when_others_are_rejected(spark, folder, loader, warehouse):
    metrics_df = loader.load(make_inbox(spark, folder))
    assert any_file_failed(metrics_df)
    assert values(
        raw_table(warehouse).read(),
        "product_id",
        "tsin",
        "price_min",
        "_source_file",
        "_loaded_at",
    ) == [
        (1, 101, 3.0, "b+ (1) 100%.csv", at(9)),
        (2, 7, 10.0, "a.csv", at(9)),
    ]
    assert values(
        ledger_table(warehouse).read(),
        "source_file",
        "rows_inserted",
        "rows_failed",
        "last_error",
    ) == [
        ("a.csv", 2, 1, None),
        ("b+ (1) 100%.csv", 2, 0, None),
        ("empty.csv", 0, 0, "the file is empty"),
        ("junk.csv", 0, 3, "2 bad records, where 1 are allowed"),
        ("narrow.csv", 0, 1, "the header lacks rating_5_star"),
    ]
    assert values(
        quarantine_table(warehouse).read(),
        "file_path",
        "record_no",
        "reason",
        "cell",
        "title",
    ) == [
        ("a.csv", 3, "bad_value", "maybe", "Mug"),
        ("empty.csv", 0, "empty_file", None, None),
        ("junk.csv", 0, "over_budget", None, None),
        ("junk.csv", 2, "required", None, "no key"),
        ("junk.csv", 3, "required", None, "no key"),
        ("narrow.csv", 0, "missing_columns", None, None),
    ]


def test_second_load_skips_merged_files_and_retries_failed_files(
    spark, folder, loader, warehouse
):
    loader.load(make_inbox(spark, folder))
    existing_files = list_data_files(raw_table(warehouse).location.path)
    write_files(
        folder,
        {
            "a.csv": csv_text([make_snapshot(8, 0)]),
            "narrow.csv": csv_text([make_snapshot(5, 0)]),
        },
    )
    outcomes = dict(
        values(loader.load(make_inbox(spark, folder)), "file_path", "outcome")
    )
    assert [outcomes[name] for name in ("a.csv", "junk.csv", "narrow.csv")] == [
        "skipped",
        "failed",
        "merged",
    ]
    assert values(raw_table(warehouse).read(), "product_id") == [1, 2, 5]
    assert list_data_files(raw_table(warehouse).location.path) > existing_files
    assert quarantine_table(warehouse).read().count() == 6


def test_retry_after_interruption_before_ledger_write_matches_clean_load(
    spark, folder, loader, warehouse, tmp_path
):
    loader.merge(make_inbox(spark, folder))
    assert ledger_table(warehouse).read().isEmpty()
    reference_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    for target in (warehouse, reference_warehouse):
        Loader(target, at(9), budget=1).load(make_inbox(spark, folder))
    for get_table in (raw_table, ledger_table, quarantine_table):
        assert_same_table(
            get_table(warehouse).read(), get_table(reference_warehouse).read()
        )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("staging-*"))
    assert not list(Path(warehouse.root).rglob("change-*"))


def test_dry_run_writes_nothing(spark, folder, loader, warehouse):
    report_df = loader.dry_run(make_inbox(spark, folder / "narrow.csv"))
    assert report_df.collect() == [("narrow.csv", 1, False, "rating_5_star")]
    assert not Path(warehouse.root).exists()


def test_empty_folder_loads_and_missing_folder_raises(
    spark, tmp_path, loader, warehouse
):
    metrics_df = loader.load(make_inbox(spark, write_files(tmp_path / "nothing", {})))
    assert metrics_df.collect() == [(None, "total", 0, 0, 0, 0, 0, 0)]
    assert (
        raw_table(warehouse).location.exists()
        and raw_table(warehouse).read().schema == RAW_SCHEMA
    )
    with pytest.raises(FileNotFoundError):
        make_inbox(spark, tmp_path / "missing")


def test_loads_files_that_spark_treats_as_hidden(spark, tmp_path, loader, warehouse):
    names = [
        "a.csv",
        "_20260429_070509.csv",
        ".b [1].csv",
        ".csv",
        "x/y/_deep.csv",
        "_temporary/_unfinished.csv",
    ]
    folder = write_files(
        tmp_path / "in",
        {name: csv_text([make_snapshot(n, 0)]) for n, name in enumerate(names)},
    )
    assert values(
        loader.dry_run(make_inbox(spark, folder)), "file_path", "row_count"
    ) == [(n, 1) for n in sorted(names[:4])]
    assert values(
        loader.dry_run(make_inbox(spark, folder / names[1])), "file_path", "row_count"
    ) == [(names[1], 1)]
    write_files(folder, {"_empty.csv": ""})
    assert any_file_failed(loader.load(make_inbox(spark, folder, recursive=True)))
    assert values(raw_table(warehouse).read(), "product_id", "_source_file") == list(
        enumerate(names[:5])
    )


def test_only_pending_files_are_opened(spark, folder):
    inbox = make_inbox(spark, folder)
    pending_df = inbox.listing().filter("file_path = 'a.csv'")
    (folder / "junk.csv").unlink()
    assert values(inbox.records(pending_df), "record_no") == [0, 1, 2, 3]


def test_merged_file_contents_are_filtered_out_before_any_shuffle(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inbox = FileTable.read(spark, sample_dir)
    pending_df = find_unmerged_files(
        inbox.listing(), read_table(spark, sample_dir, "load_ledger"), "prod"
    )
    assert "Exchange hashpartitioning" not in get_final_plan(inbox.records(pending_df))


def test_new_files_do_not_rewrite_the_ledger(spark, tmp_path, loader, warehouse):
    ledger_files = set()
    for name in ("a.csv", "b.csv"):
        loader.load(
            make_inbox(
                spark,
                write_files(tmp_path / "in", {name: csv_text([make_snapshot(1, 0)])}),
            )
        )
        assert ledger_files < (
            ledger_files := list_data_files(ledger_table(warehouse).location.path)
        )
    assert values(ledger_table(warehouse).read(), "source_file") == ["a.csv", "b.csv"]
