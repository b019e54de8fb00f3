"""Tests for table storage: partition layout, upserts, and recovery from interrupted writes."""

import logging
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelftrace.load.raw import merge_staged, raw_table
from shelftrace.operators.merge import insert_missing
from shelftrace.schemas import RAW_SCHEMA, SNAPSHOT_KEY
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import shared_folder, staging_area
from shelftrace.sources.tables import Table
from shelftrace.sources.warehouse import Warehouse
from tests.builders import (
    make_arrow_table,
    at,
    list_data_files,
    make_df,
    make_snapshot,
    values,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def table(spark, warehouse):
    table = raw_table(warehouse)
    table.add(
        make_df(
            spark,
            [
                make_snapshot(product_id, day)
                for product_id in (1, 1, 2)
                for day in range(3)
            ],
        )
    )
    return table


def list_partition_files(table, day):
    return list_data_files(Path(table.location.path) / f"scrape_date={at(day).date()}")


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = raw_table(warehouse).read()
    assert df.schema == RAW_SCHEMA and df.isEmpty()


def test_rows_are_partitioned_by_date_and_sorted_within_files(spark, warehouse):
    table = raw_table(warehouse)
    table.add(
        make_df(
            spark,
            [
                make_snapshot(n * 37 % 101, n % 2, category_slug="abc"[n % 3])
                for n in range(100)
            ],
        )
    )
    for file in list_data_files(table.location.path):
        keys = [
            (row["category_slug"], row["product_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)
    input_files = {Path(uri).name for uri in table.read([at(1).date()]).inputFiles()}
    assert input_files == {file.name for file in list_partition_files(table, 1)}


def test_merge_rewrites_only_partitions_with_matching_keys(spark, table):
    files_before = [list_partition_files(table, day) for day in range(3)]
    batch_df = make_df(
        spark, [make_snapshot(1, 0, price_min=None), make_snapshot(3, 1)]
    )
    merge_staged(table, batch_df)
    assert not list_partition_files(table, 0) & files_before[0]
    assert list_partition_files(table, 1) > files_before[1]
    assert list_partition_files(table, 2) == files_before[2]
    first_merge_rows = values(table.read(), *RAW_SCHEMA.names)
    assert values(table.read([at(0).date()]), "product_id", "price_min") == [
        (1, None),
        (2, 10.0),
    ]
    merge_staged(table, batch_df)
    assert (
        values(table.read(), *RAW_SCHEMA.names) == first_merge_rows
        and len(first_merge_rows) == 9
    )


def test_merge_recovers_without_data_loss_after_partition_swap_failure(
    spark, table, monkeypatch
):
    original_write = Table._write

    def fail_during_second_swap(self, rows, mode, grouped):
        """Simulate a partial Spark commit: day 0 swapped, day 1 deleted but staged, day 2 unchanged and staged."""
        staging_table = self._at(self.location / ".spark-staging-1")
        original_write(staging_table, rows, "append")
        for file in list_partition_files(table, 0) | list_partition_files(table, 1):
            file.unlink()
        for file in list_partition_files(staging_table, 0):
            file.rename(Path(table.location.path) / file.parent.name / file.name)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "_write", fail_during_second_swap)
        merge_staged(
            table,
            make_df(spark, [make_snapshot(1, day, price_min=5.0) for day in range(3)]),
        )
    table.recover()
    assert (
        values(table.read(), "product_id", "price_min")
        == [(1, 5.0)] * 3 + [(2, 10.0)] * 3
    )

    merge_staged(table, make_df(spark, [make_snapshot(2, 1, price_min=6.0)]))
    table.recover()
    assert values(table.read([at(1).date()]), "product_id", "price_min") == [
        (1, 5.0),
        (2, 6.0),
    ]


def test_merge_writes_matched_partition_once(spark, table, monkeypatch):
    row_counts, original_write = [], Table._write

    def count_and_write(self, rows, *args, **kwargs):
        row_counts.append(rows.count())
        original_write(self, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", count_and_write)
    monkeypatch.setattr(Table, "_change", None)
    merge_staged(table, make_df(spark, [make_snapshot(2, 0, price_min=5.0)]))
    assert sum(row_counts) == table.read([at(0).date()]).count() == 3


def test_recovery_clears_stale_partitions_when_overwrite_fails_after_swap(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Table, "_clear", Mock(side_effect=SimulatedJobFailure))
        table.overwrite(make_df(spark, [make_snapshot(7, 0)]))
    table.recover()
    assert values(table.read(), "product_id") == [7]


def test_recovery_completes_partial_append_without_duplicating_rows(
    spark, table, monkeypatch
):
    original_move_to = Location.move_to

    def fail_on_second_partition(self, target):
        if f"={at(6).date()}" in target.path:
            raise SimulatedJobFailure
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Location, "move_to", fail_on_second_partition)
        table.append(make_df(spark, [make_snapshot(9, day) for day in (5, 5, 6)]))
    table.recover()
    assert values(table.read().filter("product_id = 9"), "scraped_at") == [
        at(5),
        at(5),
        at(6),
    ]


def test_orphaned_task_output_is_not_committed_by_later_write(spark, table):
    orphan_dir = (
        Path(table.location.path)
        / "_temporary/0/task_1_0001_m_000000"
        / f"scrape_date={at(0).date()}"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table([make_snapshot(66, 0)]), orphan_dir / "part-0.parquet"
    )
    table.add(make_df(spark, [make_snapshot(3, 0)]))
    assert values(table.read().select("product_id").distinct(), "product_id") == [
        1,
        2,
        3,
    ]


def test_replace_can_clear_partition(spark, table):
    table.replace(
        make_df(spark, [make_snapshot(7, 0)]), clear=[at(0).date(), at(1).date()]
    )
    assert values(table.read(), "scraped_at", "product_id") == [
        (at(0), 7),
        (at(2), 1),
        (at(2), 1),
        (at(2), 2),
    ]


def test_compaction_merges_files_and_preserves_rows(spark, table):
    for product_id in (8, 7):
        table.add(
            make_df(spark, [make_snapshot(product_id, 0), make_snapshot(product_id, 2)])
        )
    rows_before = values(table.read(), *RAW_SCHEMA.names)
    table.compact(since=at(1).date())
    assert [len(list_partition_files(table, day)) for day in range(3)] == [3, 1, 1]
    assert values(table.read(), *RAW_SCHEMA.names) == rows_before


def test_insert_missing_adds_each_new_key_once(spark, table):
    for _ in range(2):
        insert_missing(
            table,
            make_df(
                spark, [make_snapshot(2, 0), make_snapshot(3, 0), make_snapshot(3, 0)]
            ),
            SNAPSHOT_KEY,
        )
    assert values(table.read([at(0).date()]), "product_id") == [1, 1, 2, 3]


def test_merge_into_unpartitioned_raw_table_succeeds_with_warning(
    spark, warehouse, caplog
):
    make_df(spark, [make_snapshot(1, 0), make_snapshot(2, 1)]).write.parquet(
        raw_table(warehouse).location.path
    )
    with caplog.at_level(logging.WARNING):
        table = raw_table(warehouse)
    merge_staged(table, make_df(spark, [make_snapshot(1, 0, price_min=5.0)]))
    assert "not partitioned" in caplog.text
    assert values(table.read(), "product_id", "price_min") == [(1, 5.0), (2, 10.0)]


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    table = raw_table(Warehouse(spark, str(tmp_path / "shop [2026] {a,b}")))
    for price in (1.0, 2.0):
        merge_staged(table, make_df(spark, [make_snapshot(1, 0, price_min=price)]))
    assert values(table.read(), "price_min") == [2.0]


def test_staging_area_uses_checkpoint_dir_and_cleans_up_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(SimulatedJobFailure), staging_area(spark) as stage:
        assert stage(spark.range(3)).count() == 3 and list(
            checkpoint_dir.glob("staging-*")
        )
        raise SimulatedJobFailure
    assert not list(checkpoint_dir.glob("staging-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
