"""Category assortment reports: churn, overlap and distinct counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import filter_categorised
from shelftrace.functions.times import utc_week
from shelftrace.operators.totals import aggregate_with_grand_total
from shelftrace.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_LG_K = 14


def weekly_churn(snapshots: DataFrame) -> DataFrame:
    """Count added, retained, returned and dropped products per category and week.

    Both windows have at most one row per week in each partition: one covers a product's weeks, the other weekly counts.
    """
    listings = (
        filter_categorised(snapshots)
        .select("category_slug", "product_id", utc_week().alias("week_start"))
        .distinct()
    )
    last_listed = F.lag("week_start").over(
        Window.partitionBy("category_slug", "product_id").orderBy("week_start")
    )
    weekly_counts = (
        listings.withColumn("last_listed", last_listed)
        .groupBy("category_slug", "week_start", "last_listed")
        .agg(F.count("*").alias("products"))
        .groupBy("category_slug", "week_start")
        .agg(
            F.sum("products").alias("listed"),
            F.sum(
                F.when(F.col("last_listed").isNull(), F.col("products")).otherwise(0)
            ).alias("added"),
            F.max(F.struct("last_listed", "products")).alias("most_recent"),
        )
    )
    category_window = Window.partitionBy("category_slug").orderBy("week_start")
    listed_previous_week = F.col("most_recent.last_listed") == F.lag("week_start").over(
        category_window
    )
    retained = F.when(listed_previous_week, F.col("most_recent.products")).otherwise(0)
    return weekly_counts.select(
        "category_slug",
        "week_start",
        "listed",
        "added",
        retained.alias("retained"),
        (F.col("listed") - F.col("added") - retained).alias("returned"),
        (F.lag("listed", default=0).over(category_window) - retained).alias("dropped"),
    )


def compute_category_overlap(snapshots: DataFrame) -> DataFrame:
    """Return the sizes, shared product count and Jaccard index for each pair of overlapping categories.

    Products are first counted by the set of categories that list them. Pairs are generated from those few sets, so
    the work after the initial aggregations scales with the number of categories rather than products.
    """
    category_sets = materialize(
        filter_categorised(snapshots)
        .select("product_id", "category_slug")
        .distinct()
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list("category_slug")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("products"))
    )
    exploded = category_sets.select(
        "*", F.posexplode("categories").alias("at", "category")
    )
    category_sizes = exploded.groupBy("category").agg(
        F.sum("products").alias("products")
    )
    pairs = (
        exploded.withColumn(
            "category_a", F.explode(F.slice("categories", 1, F.col("at")))
        )
        .groupBy("category_a", F.col("category").alias("category_b"))
        .agg(F.sum("products").alias("shared"))
    )
    for side in "ab":
        pairs = pairs.join(
            category_sizes.toDF(f"category_{side}", f"products_{side}"),
            f"category_{side}",
        )
    jaccard = F.col("shared") / (
        F.col("products_a") + F.col("products_b") - F.col("shared")
    )
    return pairs.select(
        "category_a",
        "category_b",
        "products_a",
        "products_b",
        "shared",
        jaccard.alias("jaccard"),
    )


def estimate_distinct_counts(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct products and offers per category and week, per category, per week and overall.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    id_columns = {"products": "product_id", "offers": "offer_id"}
    sketches = (
        filter_categorised(snapshots)
        .groupBy("category_slug", utc_week().alias("week_start"))
        .agg(
            *(
                F.hll_sketch_agg(column, _SKETCH_LG_K).alias(name)
                for name, column in id_columns.items()
            )
        )
    )
    grouping_sets = [["category_slug", "week_start"], ["category_slug"], ["week_start"]]
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
        for name in id_columns
    )
    return aggregate_with_grand_total(sketches, grouping_sets, *estimates).drop("grain")
