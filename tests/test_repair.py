"""Tests for raw table repair. The invalid snapshots are synthetic."""

import pytest

from shelftrace.load.raw import raw_table
from shelftrace.quality.repair import get_quarantine_table, repair_raw_table
from shelftrace.sources.tables import Table
from tests.builders import at, list_data_files, make_df, make_snapshot, values
from tests.comparison import assert_same_table

VALID_ROWS = [
    make_snapshot(1, 0, title="", rating=5.0, discount_pct=100.0, price_min=0.0),
    make_snapshot(2, 0, rating_1_star=None, rating_5_star=9),
    make_snapshot(1, 1),
    make_snapshot(2, 1),
]
INVALID_ROWS = [
    make_snapshot(3, 1, price_min=-1e-10, tsin=None),
    make_snapshot(4, 2, rating_5_star=1),
]
HISTORY = [*VALID_ROWS, VALID_ROWS[2], VALID_ROWS[2], *INVALID_ROWS, INVALID_ROWS[1]]


def assert_repaired(warehouse):
    quarantined_df = get_quarantine_table(warehouse).read()
    assert_same_table(raw_table(warehouse).read(), make_df(warehouse.spark, VALID_ROWS))
    assert_same_table(
        quarantined_df.drop("reasons"), make_df(warehouse.spark, INVALID_ROWS)
    )
    assert values(quarantined_df, "reasons") == [
        ["reviews:star_sum"],
        ["tsin:not_null", "price_min:range"],
    ]


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    raw_table(warehouse).add(make_df(spark, HISTORY))
    files_before = list_data_files(warehouse.root)
    summary_df = repair_raw_table(warehouse)
    expected = [(2, 0, 0, 2), (5, 2, 1, 2), (2, 1, 1, 0)]
    assert values(summary_df, *summary_df.columns) == [
        (at(day).date(), *counts) for day, counts in enumerate(expected)
    ]
    assert_repaired(warehouse)
    files_after = list_data_files(warehouse.root)
    assert {file.parent.name for file in files_before & files_after} == {
        f"scrape_date={at(0).date()}"
    }

    assert values(repair_raw_table(warehouse), "rows_before", "rows_kept") == [
        (2, 2),
        (2, 2),
    ]
    assert list_data_files(warehouse.root) == files_after


@pytest.mark.parametrize("step", ["replace", "_clear"])
def test_interrupted_repair_recovers_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch, step
):
    def simulate_crash(*args, **kwargs):
        raise RuntimeError("stopped on purpose")

    raw_table(warehouse).add(make_df(spark, HISTORY))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Table, step, simulate_crash)
        repair_raw_table(warehouse)
    repair_raw_table(warehouse)
    assert_repaired(warehouse)


def test_repairs_unpartitioned_table(spark, warehouse):
    make_df(spark, HISTORY).write.parquet(raw_table(warehouse).location.path)
    repair_raw_table(warehouse)
    assert_repaired(warehouse)
