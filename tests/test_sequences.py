"""Tests that order-dependent operators match plain Python, with and without splitting skewed groups into slices."""

from itertools import groupby
from random import Random
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelftrace.operators.quantiles import distribution, median_of
from shelftrace.operators.sequences import (
    SequenceWindow,
    aggregate_following,
    before,
    next_row,
    aggregate_sequence,
    previous,
    build_product_timeline,
)
from shelftrace.operators.temporal import as_of_join, with_rolling_min_max
from tests.builders import at, make_df, make_snapshot, values


@pytest.fixture
def groups():
    """Return ordered values by key. One large group has a null key, and another has a constant value."""
    rng = Random(3)
    sizes = {"hot": 400, None: 200, "pair": 2, "single": 1}
    values_by_key = {key: [] for key in sizes}
    for key, size in sizes.items():
        while len(values_by_key[key]) < size:
            values_by_key[key] += [rng.choice([None, 1, 2, 5])] * rng.choice(
                [1, 1, 2, 30] if size > 2 else [1]
            )
    return values_by_key | {"steady": [7] * 200}


@pytest.fixture
def rows(spark, groups):
    records = [
        {"key": key, "at": index, "value": value}
        for key in groups
        for index, value in enumerate(groups[key])
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records + records[::7]))


def aggregate_non_null(agg_func, numbers):
    non_null = [number for number in numbers if number is not None]
    return agg_func(non_null) if non_null else None


def test_scan_computes_window_values_over_full_sequence(either_way, groups, rows):
    window = SequenceWindow.fit(rows, ["key"], ["at"])
    scanned_rows = window.scan(
        window.distinct(rows),
        last=previous("value"),
        next=next_row("value"),
        total_before=before(F.sum, "value"),
        low_after=aggregate_following(F.min, "value"),
        total=aggregate_sequence(F.sum, "value"),
    ).collect()
    assert len(scanned_rows) == sum(map(len, groups.values()))
    for row in scanned_rows:
        preceding = groups[row.key][: row.at]
        following = groups[row.key][row.at + 1 :]
        assert row.last == ((preceding[-1],) if preceding else None)
        assert row.next == ((following[0],) if following else None)
        assert (row.total_before, row.low_after) == (
            aggregate_non_null(sum, preceding),
            aggregate_non_null(min, following),
        )
        assert row.total == aggregate_non_null(sum, groups[row.key])


def test_runs_merge_across_slice_boundaries(either_way, groups, rows):
    expected = set()
    for key, sequence in groups.items():
        start = 0
        for value, run in groupby(sequence):
            end = start + len(list(run))
            next_run = (end, sequence[end]) if end < len(sequence) else (None, None)
            expected.add((key, start, value, end - start, *next_run))
            start = end
    window = SequenceWindow.fit(rows, ["key"], ["at"])
    input_df = window.distinct(rows).withColumn("length", F.lit(1))
    runs_df = window.runs(
        input_df, ["value"], {"length": F.sum}, with_next=["at", "value"]
    )
    actual = values(runs_df, "key", "at", "value", "length", "next_at", "next_value")
    assert len(actual) == len(expected) and set(actual) == expected


@pytest.mark.parametrize(
    "heavy_position", ["id", "0"], ids=["long history", "pile of copies"]
)
def test_skewed_key_does_not_overload_single_task(spark, configure, heavy_position):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 30) AS key",
        f"IF(id % 3 = 0, {heavy_position}, id) AS at",
    )
    window = SequenceWindow.fit(df, ["key"], ["at"])
    assert window.has_pile == (heavy_position == "0")
    scanned_df = window.scan(window.distinct(df), last=previous("at"))
    partition_counts_df = scanned_df.groupBy(F.spark_partition_id()).agg(
        F.count("last").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 300_000 / 8


def test_medians_are_exact(spark, either_way):
    rng = Random(4)
    sizes = {"even": 300, "odd": 101, None: 2, "one": 1}
    prices = {
        key: [float(rng.randrange(150)) for _ in range(size)]
        for key, size in sizes.items()
    }
    records = [
        {"key": key, "price": price} for key in prices for price in [*prices[key], None]
    ]
    df = spark.createDataFrame(pa.Table.from_pylist([*records, {"key": "unpriced"}]))
    medians_df = (
        distribution(df, ["key"], "price").groupBy("key").agg(median_of("price"))
    )
    assert dict(medians_df.collect()) == {
        key: median(prices[key]) for key in prices
    } | {"unpriced": None}


def test_rolling_window_includes_start_and_excludes_end(spark, either_way):
    rng = Random(5)
    keys = [
        (product_id, hour)
        for product_id in (1, 2)
        for hour in rng.sample(range(200), 90)
    ]
    prices = {key: float(rng.randrange(99)) for key in keys}
    df = make_df(
        spark,
        [
            make_snapshot(product_id, hour / 24, price_min=prices[product_id, hour])
            for product_id, hour in keys
        ]
        * 2,
    )
    expected = []
    for product_id, hour in sorted(prices):
        window_prices = [
            prices.get((product_id, prior_hour)) for prior_hour in range(hour - 7, hour)
        ]
        expected.append(
            (
                product_id,
                at(hour / 24),
                aggregate_non_null(min, window_prices),
                aggregate_non_null(max, window_prices),
            )
        )
    result_df = with_rolling_min_max(
        df, "product_id", "scraped_at", "price_min", hours=7
    )
    assert values(result_df, "product_id", "scraped_at", "low", "high") == expected


def test_as_of_join_matches_latest_version_at_or_before_event(spark, either_way):
    events_df = make_df(
        spark, [make_snapshot(1, day) for day in range(40)] + [make_snapshot(2, 5)]
    ).select("product_id", "scraped_at")
    versions_df = make_df(
        spark,
        [
            make_snapshot(1, 2, title="a"),
            make_snapshot(1, 30.5, title="b"),
            make_snapshot(3, 0),
        ],
    ).select("product_id", F.col("scraped_at").alias("since"), "title")
    joined_df = as_of_join(
        build_product_timeline(events_df), events_df, versions_df, "since"
    )
    titles = [
        title for *_, title in values(joined_df, "product_id", "scraped_at", "title")
    ]
    assert titles == [None] * 2 + ["a"] * 29 + ["b"] * 9 + [None]
