"""Product segmentation by pricing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import filter_valid_prices
from shelftrace.operators.sequences import previous, build_product_timeline
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.sources.scratch import materialize

FEATURE_COLUMNS = ["log_price", "promo_share", "change_share"]


def build_pricing_features(
    snapshots_df: DataFrame, min_snapshots: int = 5
) -> DataFrame:
    """Compute mean log price, promotion share and price change rate for each product with enough valid prices."""
    prices_df = filter_valid_prices(snapshots_df).select(
        *SNAPSHOT_KEY, "price_min", "discount_pct"
    )
    timeline = build_product_timeline(prices_df)
    return (
        timeline.scan(timeline.distinct(prices_df), last=previous("price_min"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.avg(F.log("price_min")).alias("log_price"),
            (F.count_if(F.col("discount_pct") > 0) / F.count("*")).alias("promo_share"),
            F.avg((F.col("last.price_min") != F.col("price_min")).cast("int")).alias(
                "change_share"
            ),
        )
        .filter(F.col("snapshots") >= min_snapshots)
        .drop("snapshots")
    )


def segment_products(snapshots_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each product's pricing features and ``segment``, assigned by k-means on the standardised features."""
    features_df = materialize(
        build_pricing_features(snapshots_df).sortWithinPartitions("product_id")
    )
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    # Round first, or scaling would amplify floating-point noise in an effectively constant feature.
    vectors_df = features_df.withColumn(
        "values",
        array_to_vector(F.array(*(F.round(name, 9) for name in FEATURE_COLUMNS))),
    )
    scaled_df = (
        StandardScaler(inputCol="values", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        maxIter=40,
        tol=0.01,
        seed=1,
    )
    return (
        kmeans.fit(scaled_df)
        .transform(scaled_df)
        .select(*features_df.columns, "segment")
    )
