"""Tests for the SCD Type 2 product dimension, fact tables and data mart."""

from random import Random

import pytest

from shelftrace.load.raw import merge_staged, raw_table
from shelftrace.models import facts
from shelftrace.models.dimension import (
    IDENTITY_COLUMNS,
    get_dimension_table,
    product_dimension,
    refresh_dimension,
)
from shelftrace.models.mart import join_current_version, join_point_in_time_version
from shelftrace.models.staging import build_staging_model
from tests.builders import at, list_data_files, make_df, make_snapshot, values
from tests.comparison import assert_same_table


def make_title_snapshots(product_id, titles, start=0):
    return [
        make_snapshot(product_id, day, title=title)
        for day, title in enumerate(titles, start)
    ]


def test_reverting_to_previous_value_creates_new_version(spark, either_way):
    dimension_df = product_dimension(
        make_df(spark, make_title_snapshots(1, ["A", "A", None, None, "", "A"]) * 2)
    )
    assert values(dimension_df, "valid_from", "valid_to", "title", "is_current") == [
        (at(0), at(2), "A", False),
        (at(2), at(4), None, False),
        (at(4), at(5), "", False),
        (at(5), None, "A", True),
    ]


def test_untracked_attributes_use_min_or_last_value(spark):
    snapshots_df = make_df(
        spark,
        [
            make_snapshot(1, 0, offer_id=5),
            make_snapshot(1, 1, offer_id=3),
            make_snapshot(1, 2, offer_id=None, category_slug="tea"),
        ],
    )
    assert values(product_dimension(snapshots_df), "category_slug", "offer_id") == [
        ("cups", 3),
        ("tea", None),
    ]
    assert values(
        product_dimension(snapshots_df, IDENTITY_COLUMNS, "last"),
        "category_slug",
        "offer_id",
    ) == [("tea", None)]
    with pytest.raises(ValueError, match="tracked columns"):
        product_dimension(snapshots_df, ["price_min"])


def test_prices_join_to_current_or_point_in_time_version(spark):
    staging_df = build_staging_model(make_df(spark, make_title_snapshots(1, "AB")))
    prices_df = staging_df.to(facts.FACT_SCHEMAS[facts.PRICE_FACT])
    dimension_df = product_dimension(staging_df)
    current_df = dimension_df.filter("is_current")
    assert values(
        join_current_version(prices_df, current_df), "scraped_at", "title"
    ) == [(at(0), "B"), (at(1), "B")]
    assert values(
        join_point_in_time_version(prices_df, dimension_df), "scraped_at", "title"
    ) == [(at(0), "A"), (at(1), "B")]


def apply_batch(spark, warehouse, rows):
    merge_staged(raw_table(warehouse), make_df(spark, rows))
    refresh_dimension(warehouse, raw_table(warehouse), make_df(spark, rows))


@pytest.mark.parametrize("broadcast_limit", [1_000, 2], ids=["broadcast", "shuffled"])
def test_incremental_refresh_matches_full_rebuild(
    spark, warehouse, monkeypatch, broadcast_limit
):
    for module in ("operators.skew", "models.versions"):
        monkeypatch.setattr(f"shelftrace.{module}.MAX_BROADCAST_KEYS", broadcast_limit)
    rng = Random(1)
    for size in (60, 12, 12, 3):
        keys = {(rng.randrange(6), rng.randrange(40)) for _ in range(size)}
        batch = [
            make_snapshot(
                *key, title=rng.choice("AAB"), offer_id=rng.choice([None, 1, 2, 3])
            )
            for key in keys
        ]
        apply_batch(spark, warehouse, batch)
        assert_same_table(
            get_dimension_table(warehouse).read(),
            product_dimension(raw_table(warehouse).read()),
        )
    apply_batch(spark, warehouse, batch)
    assert_same_table(
        get_dimension_table(warehouse).read(),
        product_dimension(raw_table(warehouse).read()),
    )


def test_correction_merges_versions_and_clears_their_week_partition(spark, warehouse):
    apply_batch(spark, warehouse, make_title_snapshots(1, "ABA"))
    apply_batch(spark, warehouse, make_title_snapshots(1, "A", start=1))
    assert values(get_dimension_table(warehouse).read(), "valid_from", "valid_to") == [
        (at(0), None)
    ]


def test_new_crawls_do_not_read_old_snapshots_or_rewrite_closed_versions(
    spark, warehouse
):
    apply_batch(
        spark, warehouse, make_title_snapshots(1, "AB") + make_title_snapshots(2, "CC")
    )
    closed_version_files = {
        file
        for file in list_data_files(get_dimension_table(warehouse).location.path)
        if "=2026" in str(file)
    }
    for file in list_data_files(raw_table(warehouse).location.path):
        file.write_bytes(b"unreadable on purpose")
    apply_batch(spark, warehouse, make_title_snapshots(1, "BD", start=20))
    assert closed_version_files and closed_version_files < list_data_files(
        get_dimension_table(warehouse).location.path
    )
    assert values(
        get_dimension_table(warehouse).read(), "title", "valid_from", "valid_to"
    ) == [
        ("A", at(0), at(1)),
        ("B", at(1), at(21)),
        ("C", at(0), None),
        ("D", at(21), None),
    ]


def test_fact_table_appends_only_rows_after_high_watermark(spark, warehouse):
    fact_table = facts.get_fact_table(warehouse, facts.STOCK_FACT)
    facts.append_newer(fact_table, make_df(spark, [make_snapshot(1, 1.5)]))
    first_load_files = list_data_files(fact_table.location.path)
    batch_df = make_df(
        spark,
        [
            make_snapshot(2, 0),
            make_snapshot(3, 1.5),
            make_snapshot(4, 1.6),
            make_snapshot(4, 1.6),
        ],
    )
    facts.append_newer(fact_table, batch_df)
    second_load_files = list_data_files(fact_table.location.path)
    facts.append_newer(fact_table, batch_df)
    assert values(fact_table.read(), "product_id") == [1, 4, 4]
    assert (
        first_load_files
        < second_load_files
        == list_data_files(fact_table.location.path)
    )


def test_fact_table_created_empty_is_populated_by_merge_but_not_append(
    spark, warehouse
):
    empty_df = make_df(spark, [])
    batch_df = make_df(spark, [make_snapshot(1, 0)])
    append_table = facts.get_fact_table(warehouse, facts.STOCK_FACT)
    keyed_table = facts.get_keyed_fact_table(warehouse, facts.STOCK_FACT)
    for staging_df in (empty_df, batch_df):
        facts.append_newer(append_table, staging_df)
        facts.merge_by_key(keyed_table, staging_df)
    assert append_table.read().isEmpty()
    assert values(keyed_table.read(), "arrival") == ["new"]


def test_late_arriving_row_rewrites_only_affected_week_partitions(spark, warehouse):
    history_table = raw_table(warehouse)
    dimension_table = get_dimension_table(warehouse)
    history_table.add(
        make_df(
            spark,
            [
                make_snapshot(n, day, title=f"week {day // 7}")
                for n in (1, 2)
                for day in range(0, 35, 7)
            ],
        )
    )
    refresh_dimension(warehouse, history_table, history_table.read())
    files_before = list_data_files(dimension_table.location.path)
    late_df = make_df(spark, [make_snapshot(1, 8, title="late")])
    history_table.add(late_df)
    refresh_dimension(warehouse, history_table, late_df)
    rewritten_partitions = {
        file.parent.name
        for file in files_before ^ list_data_files(dimension_table.location.path)
    }
    assert rewritten_partitions == {f"closing_week={at(day).date()}" for day in (7, 14)}
    assert_same_table(dimension_table.read(), product_dimension(history_table.read()))
