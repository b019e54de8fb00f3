"""Tests that updates with too many keys to broadcast avoid shuffling unaffected rows."""

import pytest

from shelftrace.load.raw import merge_staged, raw_table
from shelftrace.operators import key_sets, skew
from shelftrace.operators.merge import replace_rows
from shelftrace.quality.repair import repair_raw_table
from shelftrace.schemas import SNAPSHOT_KEY
from tests.builders import make_df, make_incompressible_text, make_snapshot, values
from tests.costs import measure_shuffle_bytes

ROWS = [make_snapshot(n, 0, title=make_incompressible_text(n)) for n in range(500)]


@pytest.fixture
def table(spark, warehouse, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (key_sets, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 1)
    raw_table(warehouse).add(make_df(spark, ROWS))
    return raw_table(warehouse)


@pytest.mark.parametrize("keep_newer", [False, True])
def test_merge_avoids_shuffling_unaffected_rows(spark, table, keep_newer):
    batch_df = make_df(spark, [make_snapshot(n, 0) for n in (1, 2, 500)])
    assert (
        measure_shuffle_bytes(spark, lambda: merge_staged(table, batch_df, keep_newer))
        < 100_000
    )
    assert values(table.read(), "product_id") == list(range(501))
    assert values(table.read().filter("title = 'Mug'"), "product_id") == [1, 2, 500]


def test_merge_preserves_bloom_filter_false_positives(spark, table, monkeypatch):
    monkeypatch.setattr(key_sets, "_WORDS", 1)
    merge_staged(table, make_df(spark, [make_snapshot(n, 0) for n in range(30)]))
    assert values(table.read(), "product_id", "title") == [
        (n, "Mug" if n < 30 else make_incompressible_text(n)) for n in range(500)
    ]


def test_repair_avoids_shuffling_unaffected_rows(spark, warehouse, table):
    table.add(make_df(spark, [*ROWS[:2], make_snapshot(500, 0, title=None)]))
    assert measure_shuffle_bytes(spark, lambda: repair_raw_table(warehouse)) < 100_000
    assert values(table.read(), "product_id") == list(range(500))


def test_replace_rows_avoids_shuffling_unaffected_rows(spark, table):
    old_df = make_df(spark, ROWS[:2])
    new_df = make_df(spark, [make_snapshot(500, 0)])
    assert (
        measure_shuffle_bytes(
            spark, lambda: replace_rows(table, old_df, new_df, SNAPSHOT_KEY)
        )
        < 100_000
    )
    assert values(table.read(), "product_id") == list(range(2, 501))
