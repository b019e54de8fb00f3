"""Product-level price history reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import filter_valid_prices
from shelftrace.functions.times import utc_day
from shelftrace.operators.picks import get_last_per_group
from shelftrace.operators.quantiles import distribution, median_of
from shelftrace.operators.sequences import next_row, previous, build_product_timeline
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.schemas import SNAPSHOT_KEY


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per product price change, with the percentage change and the old price's start time."""
    prices = filter_valid_prices(snapshots)
    timeline = build_product_timeline(prices)
    price_runs = timeline.runs(
        timeline.thinned(prices),
        ["price_min"],
        {},
        with_next=["scraped_at", "price_min"],
    )
    return price_runs.filter(F.col("next_scraped_at").isNotNull()).select(
        "product_id",
        F.col("next_scraped_at").alias("scraped_at"),
        F.col("scraped_at").alias("old_since"),
        F.col("price_min").alias("old_price"),
        F.col("next_price_min").alias("new_price"),
        ((F.col("next_price_min") / F.col("price_min") - 1) * 100).alias("change_pct"),
    )


def price_summary(snapshots: DataFrame) -> DataFrame:
    """Return each product's first, latest, lowest, highest and time-weighted average price."""
    prices = filter_valid_prices(snapshots).select(*SNAPSHOT_KEY, "price_min")
    timeline = build_product_timeline(prices)
    duration_micros = (
        F.unix_micros("next.scraped_at") - F.unix_micros("scraped_at")
    ).cast("double")
    weighted_price = F.sum(F.col("price_min") * duration_micros) / F.sum(
        duration_micros
    )
    return (
        timeline.scan(timeline.distinct(prices), next=next_row("scraped_at"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by("price_min", "scraped_at").alias("first_price"),
            F.max_by("price_min", "scraped_at").alias("latest_price"),
            F.min("price_min").alias("low_price"),
            F.max("price_min").alias("high_price"),
            F.min(F.struct("price_min", "scraped_at"))["scraped_at"].alias("low_at"),
            F.coalesce(weighted_price, F.min("price_min")).alias("weighted_price"),
        )
    )


def find_price_outliers(
    snapshots: DataFrame, factor: float = 5, min_snapshots: int = 5
) -> DataFrame:
    """Return snapshots priced at least ``factor`` times above or below their product's exact median price."""
    prices = filter_valid_prices(snapshots).select(
        *SNAPSHOT_KEY, "price_min", "_source_file"
    )
    price = F.col("price_min")
    median = F.col("median_price")
    price_stats = (
        distribution(
            prices.select(*SNAPSHOT_KEY, "price_min").distinct(),
            ["product_id"],
            "price_min",
        )
        .filter(F.col("total") >= min_snapshots)
        .groupBy("product_id")
        .agg(
            median_of("price_min").alias("median_price"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
    )
    # Few products have an outlier, so only those are joined back to their snapshots.
    outlier_products = price_stats.filter(
        (F.col("high") >= factor * median) | (factor * F.col("low") <= median)
    )
    outliers = skew_aware_lookup(prices, outlier_products, "product_id").filter(
        (price >= factor * median) | (factor * price <= median)
    )
    return outliers.select(
        *SNAPSHOT_KEY, price, median, (price / median).alias("ratio"), "_source_file"
    ).distinct()


def daily_panel(snapshots: DataFrame) -> DataFrame:
    """Return each product's daily price from its first snapshot to its last, forward-filling missing days."""
    prices = filter_valid_prices(snapshots).select(
        *SNAPSHOT_KEY, "price_min", utc_day().alias("day")
    )
    closing_prices = get_last_per_group(prices, ["product_id", "day"], "scraped_at")
    # Each product now has at most one row per day, which bounds the window partition size.
    next_day = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    return (
        closing_prices.withColumn(
            "days_held", F.coalesce(F.datediff(next_day, "day"), F.lit(1))
        )
        .withColumn(
            "days_stale", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1))
        )
        .select(
            "product_id",
            F.date_add("day", "days_stale").alias("price_date"),
            F.col("price_min").alias("price"),
            F.col("scraped_at").alias("observed_at"),
            "days_stale",
        )
    )


def offer_switches(snapshots: DataFrame) -> DataFrame:
    """Count winning offer changes and undercuts per product, and identify its most frequent winning offer."""
    winning_offers = snapshots.filter(F.col("offer_id").isNotNull()).select(
        *SNAPSHOT_KEY, "offer_id", "price_min"
    )
    timeline = build_product_timeline(winning_offers)
    is_switch = F.col("last.offer_id") != F.col("offer_id")
    is_cheaper = (F.col("price_min") > 0) & (
        F.col("price_min") < F.col("last.price_min")
    )
    offer_stats = (
        timeline.scan(
            timeline.distinct(winning_offers), last=previous("offer_id", "price_min")
        )
        .groupBy("product_id", "offer_id")
        .agg(
            F.count("*").alias("wins"),
            F.count_if(is_switch).alias("switches"),
            F.count_if(is_switch & is_cheaper).alias("undercuts"),
        )
    )
    return offer_stats.groupBy("product_id").agg(
        F.sum("wins").alias("snapshots"),
        F.count("*").alias("offers"),
        F.sum("switches").alias("switches"),
        F.sum("undercuts").alias("undercuts"),
        F.min(F.struct(-F.col("wins"), "offer_id"))["offer_id"].alias("top_offer_id"),
        (F.max("wins") / F.sum("wins")).alias("top_share"),
    )
