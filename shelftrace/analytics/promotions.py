"""Promotion reports: top discounts, inflated 'was' prices, promotion periods and demand lift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import daily_listings, filter_valid_prices
from shelftrace.functions.times import hours_between
from shelftrace.operators.sequences import next_row, previous, build_product_timeline
from shelftrace.operators.temporal import with_rolling_min_max
from shelftrace.schemas import SNAPSHOT_KEY


def rank_top_discounts(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest valid discounts on in-stock products per category and day.

    Spark applies the limit within each task before the shuffle, so no task receives all rows of a large category.
    """
    output_columns = ["title", "price_min", "listing_price", "discount_pct"]
    offers = filter_valid_prices(
        daily_listings(snapshots, "in_stock", *output_columns)
    ).filter(
        F.col("in_stock") & (F.col("discount_pct") > 0) & (F.col("discount_pct") <= 100)
    )
    rank_window = Window.partitionBy("category_slug", "scrape_date").orderBy(
        F.desc("discount_pct"), "product_id"
    )
    ranked = offers.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select(
        "category_slug", "scrape_date", "place", "product_id", *output_columns
    )


def find_inflated_was_prices(
    snapshots: DataFrame, lookback_hours: int = 720
) -> DataFrame:
    """Return snapshots whose 'was' price exceeds the product's current price and its maximum in the lookback window."""
    prices = filter_valid_prices(snapshots).select(
        *SNAPSHOT_KEY, "price_min", "listing_price"
    )
    with_prior_range = with_rolling_min_max(
        prices, "product_id", "scraped_at", "price_min", lookback_hours
    )
    was_price = F.col("listing_price")
    return with_prior_range.filter(
        (was_price > F.col("price_min")) & (was_price > F.col("high"))
    ).select(
        *prices.columns,
        F.col("low").alias("prior_low"),
        F.col("high").alias("prior_high"),
        (F.col("price_min") >= F.col("low")).alias("no_saving"),
    )


def find_promotion_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive discounted snapshots, with its max discount and prices before and after."""
    timeline = build_product_timeline(snapshots)
    timestamped_price = F.struct("scraped_at", "price_min")
    flagged = timeline.distinct(
        snapshots.select(*SNAPSHOT_KEY, "price_min", "discount_pct")
    ).withColumns(
        {
            "is_discounted": F.coalesce(F.col("discount_pct") > 0, F.lit(False)),
            "snapshots": F.lit(1),
            "opening": timestamped_price,
            "closing": timestamped_price,
        }
    )
    aggregations = {
        "snapshots": F.sum,
        "discount_pct": F.max,
        "opening": F.min,
        "closing": F.max,
    }
    runs = timeline.runs(flagged, ["is_discounted"], aggregations)
    with_adjacent_runs = timeline.scan(
        runs, last=previous("closing"), next=next_row("opening")
    )
    return with_adjacent_runs.filter("is_discounted").select(
        "product_id",
        F.col("scraped_at").alias("started_at"),
        F.col("next.opening.scraped_at").alias("ended_at"),
        "snapshots",
        F.col("discount_pct").alias("max_discount_pct"),
        F.col("last.closing.price_min").alias("price_before"),
        F.col("next.opening.price_min").alias("price_after"),
    )


def demand_lift(snapshots: DataFrame) -> DataFrame:
    """Estimate the ratio of review growth rates at discounted versus regular prices, per category.

    Each interval between a product's consecutive snapshots takes the earlier snapshot's category and discount. It is
    excluded if the product was not in stock, or if the review count is null, negative or decreasing. ``lift`` is the
    Mantel-Haenszel rate ratio over products observed in both states. Stratifying by product avoids a spurious effect
    from discounting best sellers. ``lift`` is null if no reviews were gained at regular prices.
    """
    timeline = build_product_timeline(snapshots)
    deduplicated = timeline.distinct(
        snapshots.select(
            *SNAPSHOT_KEY, "category_slug", "in_stock", "reviews", "discount_pct"
        )
    )
    intervals = timeline.scan(
        deduplicated, next=next_row("scraped_at", "reviews")
    ).filter(F.col("in_stock") & F.col("reviews").between(0, F.col("next.reviews")))
    is_promo = F.coalesce(F.col("discount_pct") > 0, F.lit(False))
    review_delta = F.col("next.reviews") - F.col("reviews")
    days = hours_between("scraped_at", "next.scraped_at") / 24
    sum_exprs = {
        f"{prefix}_{name}": F.sum(F.when(condition, measure))
        for prefix, condition in (("promo", is_promo), ("regular", ~is_promo))
        for name, measure in (("gain", review_delta), ("days", days))
    }
    product_totals = intervals.groupBy("category_slug", "product_id").agg(
        *(sum_exprs[name].alias(name) for name in sum_exprs)
    )
    observed_days = F.col("promo_days") + F.col("regular_days")
    lift = F.try_divide(
        F.sum(F.col("promo_gain") * F.col("regular_days") / observed_days),
        F.sum(F.col("regular_gain") * F.col("promo_days") / observed_days),
    )
    return (
        product_totals.filter(observed_days.isNotNull())
        .groupBy("category_slug")
        .agg(
            F.count("*").alias("products"),
            *(F.sum(name).alias(name) for name in sum_exprs),
            lift.alias("lift"),
        )
    )
