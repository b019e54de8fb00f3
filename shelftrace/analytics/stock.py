"""Stock analytics: stockout periods, stock status transitions and category availability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import daily_listings
from shelftrace.functions.text import folded
from shelftrace.functions.times import hours_between
from shelftrace.operators.sequences import (
    SequenceWindow,
    next_row,
    aggregate_sequence,
    previous,
    build_product_timeline,
)
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.sources.scratch import materialize


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock snapshots, ignoring preorders and unknown stock."""
    has_known_stock = F.col("in_stock").isNotNull() & ~F.col("is_preorder").eqNullSafe(
        True
    )
    stock_df = snapshots.filter(has_known_stock).select(*SNAPSHOT_KEY, "in_stock")
    timeline = build_product_timeline(stock_df)
    runs = timeline.runs(
        timeline.distinct(stock_df).withColumn("snapshots", F.lit(1)),
        ["in_stock"],
        {"snapshots": F.sum},
    )
    runs_with_neighbors = timeline.scan(
        runs, last=previous("scraped_at"), next=next_row("scraped_at")
    )
    return runs_with_neighbors.filter(~F.col("in_stock")).select(
        "product_id",
        F.col("scraped_at").alias("started_at"),
        F.col("next.scraped_at").alias("restocked_at"),
        "snapshots",
        hours_between("scraped_at", "next.scraped_at").alias("hours_out"),
        F.col("last").isNotNull().alias("start_known"),
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Count stock status transitions per department, with each one's share of transitions from its source state."""
    timeline = build_product_timeline(snapshots)
    state = F.coalesce(folded("stock_status"), F.lit("unknown")).alias("to_state")
    states = timeline.distinct(
        snapshots.select(*SNAPSHOT_KEY, "department_slug", state)
    )
    counts = materialize(
        timeline.scan(states, last=previous("to_state"))
        .filter(F.col("last").isNotNull())
        .groupBy(
            "department_slug", F.col("last.to_state").alias("from_state"), "to_state"
        )
        .agg(F.count("*").alias("transitions"))
    )
    # The status is free text, so one source state can still have many rows after aggregation.
    window = SequenceWindow.fit(counts, ["department_slug", "from_state"], ["to_state"])
    share = (F.col("transitions") / F.col("departures")).alias("share")
    return window.scan(
        counts, departures=aggregate_sequence(F.sum, "transitions")
    ).select(*counts.columns, share)


def availability(snapshots: DataFrame) -> DataFrame:
    """Return product counts by stock status per category and day, with daily and rolling 7-day in-stock rates."""
    daily_counts = (
        daily_listings(snapshots, "in_stock", "is_preorder")
        .groupBy("category_slug", "scrape_date")
        .agg(
            F.count("*").alias("products"),
            F.count_if("in_stock").alias("in_stock"),
            F.count_if(~F.col("in_stock")).alias("out_of_stock"),
            F.count_if("is_preorder").alias("preorders"),
        )
    )
    window_7d = (
        Window.partitionBy("category_slug")
        .orderBy(F.unix_date("scrape_date"))
        .rangeBetween(-6, 0)
    )
    known_count = F.col("in_stock") + F.col("out_of_stock")
    return daily_counts.withColumns(
        {
            "availability": F.try_divide("in_stock", known_count),
            "availability_7d": F.try_divide(
                F.sum("in_stock").over(window_7d), F.sum(known_count).over(window_7d)
            ),
        }
    )
