"""Exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.sequences import SequenceWindow, before, aggregate_sequence
from shelftrace.sources.scratch import materialize


def distribution(
    df: DataFrame, key_cols: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Return a frequency table with one row per group and distinct value, plus any aggregates in ``measures``.

    ``occurrences`` counts the group's rows with that value, ``below`` those with a lower value and ``total``
    those with any non-null value. Null gets its own row but is excluded from all three counts.
    """
    counts_df = df.groupBy(*key_cols, value_col).agg(
        F.count(value_col).alias("occurrences"), *measures
    )
    counts_df = materialize(
        counts_df.withColumn("_position", F.coalesce(value_col, F.lit(float("-inf"))))
    )
    ranked_df = SequenceWindow.fit(counts_df, key_cols, ["_position"]).scan(
        counts_df,
        below=before(F.sum, "occurrences"),
        total=aggregate_sequence(F.sum, "occurrences"),
    )
    return ranked_df.select(
        *counts_df.columns[:-1], F.coalesce("below", F.lit(0)).alias("below"), "total"
    )


def median_of(value_col: str) -> Column:
    """Return the median as an aggregate over a ``distribution``, averaging the middle two values for even counts."""
    count_above = F.col("total") - F.col("below") - F.col("occurrences")
    return F.avg(
        F.when(2 * F.greatest("below", count_above) <= F.col("total"), F.col(value_col))
    )
