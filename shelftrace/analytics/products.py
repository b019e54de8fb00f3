"""Product-level demand metrics and scorecards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.times import utc_day, utc_week
from shelftrace.operators.picks import get_last_per_group
from shelftrace.operators.quantiles import distribution
from shelftrace.operators.sequences import previous, build_product_timeline
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.schemas import SNAPSHOT_KEY, STAR_COLUMNS
from shelftrace.sources.scratch import materialize


def weekly_reviews(snapshots: DataFrame) -> DataFrame:
    """Return the count and mean rating of new reviews per product and week, since its previous observed week."""
    review_counts = snapshots.filter(F.col("reviews") >= 0).select(
        *SNAPSHOT_KEY,
        utc_week().alias("week_start"),
        "reviews",
        "rating",
        *STAR_COLUMNS,
    )
    # The window sees at most one row per product and week, which bounds its partition size.
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    weekly_deltas = get_last_per_group(
        review_counts, ["product_id", "week_start"], "scraped_at"
    ).withColumns(
        {
            f"{name}_gained": F.col(name) - F.lag(name).over(product_window)
            for name in ["reviews", *STAR_COLUMNS]
        }
    )
    star_deltas = [F.col(f"{name}_gained") for name in STAR_COLUMNS]
    mean_stars = F.try_divide(
        sum(stars * delta for stars, delta in enumerate(star_deltas, start=1)),
        sum(star_deltas),
    )
    new_rating = F.when(F.least(*star_deltas) >= 0, mean_stars).alias("new_rating")
    return weekly_deltas.select(
        "product_id", "week_start", "reviews", "rating", "reviews_gained", new_rating
    )


def scorecards(snapshots: DataFrame) -> DataFrame:
    """Return each product's attributes, latest price and rating, availability, review growth and price percentile."""
    summaries = materialize(_summarise_products(snapshots))
    is_rankable = F.col("category_slug").isNotNull() & F.col("latest_price").isNotNull()
    join_key = F.when(
        is_rankable, F.concat_ws(" ", "latest_price", "category_slug")
    ).alias("price_point")
    price_ranks = distribution(
        summaries.filter(is_rankable), ["category_slug"], "latest_price"
    ).select(join_key, (F.col("below") / F.col("total")).alias("cheaper_share"))
    return skew_aware_lookup(
        summaries.select("*", join_key), price_ranks, "price_point", "left"
    ).drop("price_point")


def _summarise_products(snapshots: DataFrame) -> DataFrame:
    def scraped_at_if(condition: Column) -> Column:
        return F.when(condition, F.col("scraped_at"))

    timeline = build_product_timeline(snapshots)
    attributes = F.struct("title", "brand", "category_slug")
    reviews_observed_at = scraped_at_if(F.col("reviews") >= 0)
    summaries = (
        timeline.scan(timeline.distinct(snapshots), last=previous("scraped_at"))
        .groupBy("product_id")
        .agg(
            F.max_by(attributes, "scraped_at").alias("labels"),
            F.count_if(~utc_day("last.scraped_at").eqNullSafe(utc_day())).alias(
                "days_seen"
            ),
            F.max_by("price_min", scraped_at_if(F.col("price_min") > 0)).alias(
                "latest_price"
            ),
            F.max_by("rating", scraped_at_if(F.col("rating").between(0, 5))).alias(
                "latest_rating"
            ),
            F.avg(F.col("in_stock").cast("int")).alias("availability"),
            (
                F.max_by("reviews", reviews_observed_at)
                - F.min_by("reviews", reviews_observed_at)
            ).alias("reviews_gained"),
        )
    )
    return summaries.select("product_id", "labels.*", *summaries.columns[2:])
