"""Price statistics by category and brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import (
    filter_categorised,
    latest_per_product,
    filter_valid_prices,
)
from shelftrace.functions.numbers import positive_or_null
from shelftrace.functions.text import folded
from shelftrace.functions.times import utc_day, utc_week
from shelftrace.operators.quantiles import distribution, median_of
from shelftrace.operators.sequences import (
    aggregate_sequence,
    previous,
    build_product_timeline,
)
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.operators.totals import aggregate_with_grand_total
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.sources.scratch import materialize

_PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1_000


def daily_prices(snapshots: DataFrame) -> DataFrame:
    """Compute daily counts, exact price statistics and mean discount per category, as assigned in the price mart."""
    timeline = build_product_timeline(snapshots)
    projected = snapshots.select(
        *SNAPSHOT_KEY, "category_slug", "price_min", "discount_pct", "is_multi_offer"
    )
    labelled = timeline.scan(
        timeline.distinct(projected),
        last=previous("scraped_at"),
        current=aggregate_sequence(F.max, F.struct("scraped_at", "category_slug")),
    ).select(
        "current.category_slug",
        utc_day().alias("scrape_date"),
        (~utc_day("last.scraped_at").eqNullSafe(utc_day())).alias("opens_day"),
        positive_or_null("price_min").alias("price"),
        positive_or_null("discount_pct").alias("discount"),
        "is_multi_offer",
    )
    count_exprs = {
        "snapshots": F.count("*"),
        "products": F.count_if("opens_day"),
        "multi_offer": F.count_if("is_multi_offer"),
        "discounted": F.count("discount"),
    }
    group_keys = ["category_slug", "scrape_date"]
    measures = [expr.alias(name) for name, expr in count_exprs.items()]
    return (
        distribution(
            labelled,
            group_keys,
            "price",
            *measures,
            F.sum("discount").alias("discounts"),
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.min("price").alias("min_price"),
            median_of("price").alias("median_price"),
            F.try_divide(
                F.sum(F.col("price") * F.col("occurrences")), F.sum("occurrences")
            ).alias("mean_price"),
            F.max("price").alias("max_price"),
            F.try_divide(F.sum("discounts"), F.sum("discounted")).alias(
                "mean_discount_pct"
            ),
        )
    )


def assortment_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up the current assortment by department, category and brand. ``grain`` identifies the subtotal level."""
    levels = ["department_slug", "category_slug", "brand"]
    price = positive_or_null("price_min")
    totals = aggregate_with_grand_total(
        latest_per_product(snapshots, *levels, "in_stock", "discount_pct", "price_min"),
        [levels, levels[:2], levels[:1]],
        F.count("product_id").alias("products"),
        F.count_if("in_stock").alias("in_stock"),
        F.count_if(F.col("discount_pct") > 0).alias("discounted"),
        F.min(price).alias("min_price"),
        F.avg(price).alias("mean_price"),
        F.max(price).alias("max_price"),
    )
    grain = F.get(F.lit(["total", "department", "category", "brand"]), F.col("grain"))
    return totals.select(grain.alias("grain"), *totals.drop("grain").columns)


def brand_positions(snapshots: DataFrame) -> DataFrame:
    """Compute each brand's share of a category's products and its median price relative to the category median."""
    latest = latest_per_product(
        filter_categorised(filter_valid_prices(snapshots)),
        "category_slug",
        "brand",
        "price_min",
    )
    # Emit each product once for its brand and once for its category to compute both medians in a single pass.
    exploded = latest.withColumn("is_brand", F.explode(F.lit([True, False])))
    exploded = exploded.withColumn(
        "brand_key", F.when(F.col("is_brand"), folded("brand"))
    )
    group_keys = ["category_slug", "is_brand", "brand_key"]
    medians = materialize(
        distribution(exploded, group_keys, "price_min")
        .groupBy(*group_keys)
        .agg(
            F.sum("occurrences").alias("products"),
            median_of("price_min").alias("median_price"),
        )
    )
    category_stats = medians.filter(~F.col("is_brand")).select(
        "category_slug", F.struct("products", "median_price").alias("all")
    )
    return skew_aware_lookup(
        medians.filter("is_brand"), category_stats, "category_slug"
    ).select(
        "category_slug",
        "brand_key",
        "products",
        (F.col("products") / F.col("all.products")).alias("share"),
        "median_price",
        (F.col("median_price") / F.col("all.median_price")).alias("price_ratio"),
    )


def weekly_price_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate price quantiles per category and week using mergeable sketches, with at most 0.1% rank error."""
    prices = (
        filter_valid_prices(snapshots)
        .select(*SNAPSHOT_KEY, "category_slug", "price_min")
        .distinct()
    )
    quantiles = F.percentile_approx(
        "price_min", list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return prices.groupBy("category_slug", utc_week().alias("week_start")).agg(
        F.count("*").alias("snapshots"),
        *(quantiles[i].alias(name) for i, name in enumerate(_PRICE_QUANTILES)),
    )
