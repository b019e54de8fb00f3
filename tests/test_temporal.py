"""Tests for rolling min/max on large inputs."""

from pyspark.sql import functions as F

from shelftrace.operators.temporal import with_rolling_min_max


def test_rolling_min_max_is_correct_and_spreads_large_input_across_partitions(spark):
    day = F.col("id") % 10
    prices_df = spark.range(1_000_000).select(
        F.expr("id DIV 10").alias("product"),
        F.timestamp_seconds(day * 86_400).alias("at"),
        day.alias("price"),
    )
    result_df = with_rolling_min_max(prices_df, "product", "at", "price", hours=48)
    is_correct = F.expr(
        "IF(price = 0, low IS NULL, low = greatest(price - 2, 0) AND high = price - 1)"
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(is_correct).alias("rows"))
        .collect()
    )
    assert (
        sum(p.rows for p in partition_counts) == 1_000_000
        and max(p.rows for p in partition_counts) < 150_000
    )
