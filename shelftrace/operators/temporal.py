"""Time-based joins and aggregations that scale linearly with the length of the history."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import MICROS_PER_HOUR
from shelftrace.operators.sequences import SequenceWindow, aggregate_following, before


def as_of_join(
    timeline: SequenceWindow,
    events: DataFrame,
    versions: DataFrame,
    valid_from_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key that starts at or before it. Unmatched events get nulls.

    ``timeline`` must be fitted to the events, which are deduplicated by key and time. Both sides are unioned
    and sorted to avoid a range join, which would compare each event with every version of its key.
    """
    (time_col,) = timeline.order
    attribute_cols = [
        name
        for name in versions.columns
        if name not in (*timeline.keys, valid_from_col)
    ]
    version_starts = versions.select(
        *timeline.keys,
        F.col(valid_from_col).alias(time_col),
        F.struct(valid_from_col, *attribute_cols).alias("_version"),
    )
    combined = events.unionByName(version_starts, allowMissingColumns=True)
    combined = combined.withColumn("_is_event", F.col("_version").isNull())
    window = replace(timeline, order=[time_col, "_is_event"])
    scanned = window.scan(
        window.distinct(combined), _in_force=before(F.max, "_version")
    )
    return scanned.filter("_is_event").select(*events.columns, "_in_force.*")


def with_rolling_min_max(
    df: DataFrame, key_col: str, time_col: str, value_col: str, hours: int
) -> DataFrame:
    """Add ``low`` and ``high``: the rolling minimum and maximum per key over the preceding ``hours``.

    The window includes its start and excludes the current row. Rows are deduplicated by key and time.
    Time is split into blocks of the window's length, so each window is a suffix of one block plus a prefix
    of the next (van Herk 1992). Two running aggregates can then replace a sliding frame, which Spark would
    recompute for every row.
    """
    window_micros = hours * MICROS_PER_HOUR
    micros = F.unix_micros(time_col)
    offset = F.pmod(F.unix_micros(time_col), window_micros)
    # Each row appears in its own block and as a replica (_is_echo) at the same offset in the next block.
    replicated = df.withColumn("_is_echo", F.explode(F.lit([False, True]))).withColumns(
        {
            "_block": micros - offset + F.col("_is_echo").cast("long") * window_micros,
            "_offset": offset,
        }
    )
    original_value = F.when(~F.col("_is_echo"), F.col(value_col))
    replica_value = F.when(F.col("_is_echo"), F.col(value_col))
    block_window = SequenceWindow.fit(
        replicated, [key_col, "_block"], ["_offset", "_is_echo"]
    )
    scanned = block_window.scan(
        block_window.distinct(replicated),
        _own_low=before(F.min, original_value),
        _own_high=before(F.max, original_value),
        _echoed_low=aggregate_following(F.min, replica_value),
        _echoed_high=aggregate_following(F.max, replica_value),
    )
    return scanned.filter(~F.col("_is_echo")).select(
        *df.columns,
        F.least("_own_low", "_echoed_low").alias("low"),
        F.greatest("_own_high", "_echoed_high").alias("high"),
    )
