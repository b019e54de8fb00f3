"""SCD Type 2 product versions: maximal runs of consecutive snapshots with unchanged tracked columns."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelftrace.functions.times import utc_day, utc_week
from shelftrace.operators.merge import replace_rows
from shelftrace.operators.sequences import (
    AggregateFn,
    SequenceWindow,
    build_product_timeline,
)
from shelftrace.operators.skew import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    skew_aware_lookup,
)
from shelftrace.schemas import build_schema
from shelftrace.sources.scratch import Stage, staging_area
from shelftrace.sources.tables import Partitioning, Table

# Timestamp of a version's last snapshot. It lets a refresh extend the version without reading its history.
LAST_SEEN = "_last_seen_at"

VALIDITY_SCHEMA = build_schema(valid_from=TimestampType(), valid_to=TimestampType())

# Versions are partitioned by the week in which they ended, so new snapshots don't rewrite old partitions.
OPEN_END_DATE = date(9999, 12, 31)
BY_CLOSING_WEEK = Partitioning(
    "closing_week", lambda: F.coalesce(utc_week("valid_to"), F.lit(OPEN_END_DATE))
)


def versions(
    snapshots_df: DataFrame,
    tracked_cols: Sequence[str],
    aggregations: Mapping[str, AggregateFn],
    with_next: Sequence[str] = (),
    timeline: SequenceWindow | None = None,
) -> DataFrame:
    """One row per version, with its validity, its tracked columns and the columns of ``folds`` folded.

    Validity is half open, and ``valid_to`` is null in the last version. Each tracked column in ``with_next``
    also comes as ``next_<name>``, from the following version. An input row with ``LAST_SEEN`` stands for all
    snapshots from its ``scraped_at`` to that time. Pass the snapshots' ``timeline`` if it is fitted already.
    """
    timeline = timeline or build_product_timeline(snapshots_df)
    if LAST_SEEN not in snapshots_df.columns:
        snapshots_df = snapshots_df.withColumn(LAST_SEEN, F.col("scraped_at"))
    runs_df = timeline.runs(
        timeline.thinned(snapshots_df),
        tracked_cols,
        {**aggregations, LAST_SEEN: F.max},
        ["scraped_at", *with_next],
    )
    return runs_df.withColumnsRenamed(
        {"scraped_at": "valid_from", "next_scraped_at": "valid_to"}
    )


def refresh_versions(
    table: Table,
    history: Table,
    batch_df: DataFrame,
    build_versions: Callable[[DataFrame], DataFrame],
) -> date | None:
    """Incrementally refresh stored versions for a batch of snapshots already written to ``history``.

    The refresh is idempotent and equivalent to running ``build_versions`` on the full history. Only versions that
    are open or end at or after their product's first batch row are rebuilt. A batch of new crawls therefore reads
    no earlier history partitions, while a late-arriving row rebuilds the version it falls in and all later ones.
    Only weekly partitions with a changed version are rewritten.

    Returns the first closing week that may have changed, or None if nothing did.
    """
    table.recover()
    if not table.is_built():
        table.overwrite(build_versions(history.read()))
        return date.min
    with staging_area(table.spark) as stage:
        changes_df = stage(
            batch_df.groupBy("product_id").agg(F.min("scraped_at").alias("changed_at"))
        )
        first_week = changes_df.agg(F.min(utc_week("changed_at"))).first()[0]
        if first_week is None:
            return None
        recent_df = table.read(table.partitions(since=first_week))
        existing_df = recent_df.join(
            broadcast_if_small(changes_df, at_most=changes_df.count()), "product_id"
        )
        affected_df = stage(
            existing_df.filter("valid_to IS NULL OR valid_to >= changed_at")
        )
        rebuilt_df = build_versions(
            stage(_get_source_snapshots(affected_df, changes_df, history, stage))
        )
        replace_rows(table, affected_df, rebuilt_df, ["product_id", "valid_from"])
    return first_week


def _get_source_snapshots(
    affected_df: DataFrame, changes_df: DataFrame, history: Table, stage: Stage
) -> DataFrame:
    """Return the snapshots needed to rebuild the affected versions.

    A version last seen before the change is reused as a single row instead of rereading its snapshots.
    """
    is_intact = F.col(LAST_SEEN) < F.col("changed_at")
    reopened_df = affected_df.filter(~is_intact).select("product_id", "valid_from")
    start_times_df = stage(
        changes_df.union(reopened_df)
        .groupBy("product_id")
        .agg(F.min("changed_at").alias("scraped_at"))
    )
    common_cols = [name for name in history.schema.names if name in affected_df.columns]
    snapshots_df = _read_history_since(start_times_df, history).select(
        *common_cols, "scraped_at", F.col("scraped_at").alias(LAST_SEEN)
    )
    return snapshots_df.union(
        affected_df.filter(is_intact).select(*common_cols, "valid_from", LAST_SEEN)
    )


def _read_history_since(start_times_df: DataFrame, history: Table) -> DataFrame:
    """Read each product's snapshots at or after its ``scraped_at`` in ``start_times_df``.

    Few products need old partitions. Their start times are broadcast while they fit the broadcast limit, so a
    single late-arriving row doesn't trigger a shuffle of the full history.
    """
    products_by_start_day = history.partitions_of(start_times_df)
    days = history.partitions(since=min(products_by_start_day))
    broadcast_days = [
        day
        for day in days
        if sum(
            products_by_start_day[start]
            for start in products_by_start_day
            if start <= day
        )
        <= MAX_BROADCAST_KEYS
    ]
    bounds_df = start_times_df.withColumnRenamed("scraped_at", "start")
    broadcast_bounds_df = F.broadcast(
        bounds_df.filter(utc_day("start").isin(broadcast_days))
    )
    earlier_df = history.read(broadcast_days).join(broadcast_bounds_df, "product_id")
    later_df = skew_aware_lookup(
        history.read(days[len(broadcast_days) :]), bounds_df, "product_id"
    )
    return earlier_df.union(later_df).filter(F.col("scraped_at") >= F.col("start"))
