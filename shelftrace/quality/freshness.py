"""Freshness and volume checks for crawl data."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.times import hours_between, utc_day
from shelftrace.schemas import CATEGORY_KEY

WARN_AFTER_HOURS = 26
ERROR_AFTER_HOURS = 50
_BASELINE_DAYS = 7


def check_table_freshness(
    tables: Mapping[str, DataFrame], check_times: Sequence[datetime]
) -> DataFrame:
    """Return the age of the latest crawl and its status (pass, warn or error) per table and check time."""
    latest_crawls = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
        for name, table in tables.items()
    ]
    checks = reduce(DataFrame.union, latest_crawls).select(
        "table_name",
        F.explode(F.lit(list(check_times))).alias("checked_at"),
        "last_scraped_at",
    )
    return _with_freshness_status(checks, F.col("checked_at"))


def check_category_freshness(
    snapshots: DataFrame, categories: DataFrame, checked_at: datetime
) -> DataFrame:
    """Return the age of the latest crawl per configured or crawled category, with error status if it has none."""
    crawled = snapshots.dropna(subset=CATEGORY_KEY).select(*CATEGORY_KEY, "scraped_at")
    configured = categories.select(*CATEGORY_KEY, F.lit(True).alias("is_listed"))
    latest_crawls = (
        crawled.unionByName(configured, allowMissingColumns=True)
        .groupBy(*CATEGORY_KEY)
        .agg(
            (F.count("is_listed") > 0).alias("configured"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )
    return _with_freshness_status(latest_crawls, F.lit(checked_at))


def detect_volume_drops(snapshots: DataFrame) -> DataFrame:
    """Count products per category and day, zero-filling gaps, and flag counts below half the prior week's median."""
    categorized = snapshots.filter(F.col("category_slug").isNotNull())
    daily_counts = categorized.groupBy("category_slug", utc_day().alias("day")).agg(
        F.count_distinct("product_id").alias("seen")
    )
    # Each category now has one row per day, so window partition size is bounded by the number of days.
    day_before_next = F.date_sub(
        F.lead("day").over(Window.partitionBy("category_slug").orderBy("day")), 1
    )
    last_day = categorized.agg(utc_day(F.max("scraped_at"))).scalar()
    filled_counts = (
        daily_counts.withColumn("until", day_before_next)
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("scrape_date", F.explode(F.sequence("day", "until")))
        .withColumn(
            "products",
            F.when(F.col("scrape_date") == F.col("day"), F.col("seen")).otherwise(0),
        )
    )
    baseline_window = (
        Window.partitionBy("category_slug")
        .orderBy("scrape_date")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    baseline_counts = F.sort_array(F.collect_list("products").over(baseline_window))
    baseline_median = F.when(
        F.size(baseline_counts) == _BASELINE_DAYS,
        F.get(baseline_counts, _BASELINE_DAYS // 2),
    )
    return filled_counts.select(
        "category_slug", "scrape_date", "products", baseline_median.alias("usual")
    ).withColumn(
        "is_drop", F.coalesce(2 * F.col("products") < F.col("usual"), F.lit(False))
    )


def _with_freshness_status(df: DataFrame, checked_at: Column) -> DataFrame:
    age = hours_between("last_scraped_at", checked_at)
    status = (
        F.when(age <= WARN_AFTER_HOURS, "pass")
        .when(age <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return df.withColumns({"age_hours": age, "status": status})
