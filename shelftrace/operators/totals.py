"""Aggregation at multiple grains that always includes a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_grand_total(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each grouping set and overall in one pass. ``grain`` is a row's number of grouping columns.

    Spark's grouping sets return no grand total for empty input. A placeholder row of nulls is added to force
    one, so the aggregates must ignore nulls: count a column, not ``*``.
    """
    group_cols = list(
        dict.fromkeys(name for grouping_set in grouping_sets for name in grouping_set)
    )
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_is_real")
    )
    padded = df.withColumn("_is_real", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    grain = (len(group_cols) - F.bit_count(F.grouping_id())).alias("grain")
    grouped = padded.groupingSets([*map(list, grouping_sets), []], *group_cols)
    totals = grouped.agg(*aggregates, grain, F.max("_is_real").alias("_is_real"))
    return totals.filter(F.col("_is_real") | (F.col("grain") == 0)).drop("_is_real")
