"""Tests for skew detection and skew-aware joins."""

import pytest
from pyspark.sql import functions as F

from shelftrace.operators.skew import (
    SkewedGroups,
    skew_aware_lookup,
    deduplicate_for_join,
    tiled_join,
)
from tests.builders import values
from tests.comparison import assert_same_table, get_final_plan

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_only_groups_exceeding_per_task_threshold_are_skewed(spark):
    df = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE 10 + id % 8 END AS key"
    )
    assert set(SkewedGroups.find(df, ["key"]).values) == {7, None}
    assert not SkewedGroups.find(df.limit(10_000), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_plain_join_and_broadcasts_only_skewed_keys(
    spark, configure, small_groups_are_heavy, how
):
    configure(NO_AUTOMATIC_BROADCAST)
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "id * 10 AS label")
    joined_df = skew_aware_lookup(df, lookup_df, "key", how)
    assert_same_table(joined_df, df.join(lookup_df, "key", how))
    assert get_final_plan(joined_df).count("BroadcastHashJoin") == 1


def test_tiled_join_matches_plain_join_and_spreads_skewed_key_across_partitions(
    spark, configure
):
    configure(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    left_df, right_df = (
        spark.range(300).selectExpr("IF(id < 200, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert_same_table(joined_df, left_df.join(right_df, "key"))
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 200 * 200 / 3
    )


def test_aqe_splits_skewed_join_against_deduplicated_keys(spark, configure):
    configure(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    keys_df = deduplicate_for_join(
        spark.range(1_000).selectExpr("id % 500 AS key"), ["key"]
    )
    assert "skew=true" in get_final_plan(df.join(keys_df, "key", "left_semi"))
