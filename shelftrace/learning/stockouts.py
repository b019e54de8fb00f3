"""Stockout risk model: the probability that an in-stock product is sold out at its next crawl."""

import json
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.text import folded
from shelftrace.operators.sequences import before, next_row, build_product_timeline
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.sources.scratch import materialize

_FEATURE_COLUMNS = ["status", "share_sold_out", "length_of_clean_record"]


def predict_stockouts(snapshots_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the next-crawl stockout risk and actual outcome for each in-stock snapshot at or after the cutoff.

    Fits a logistic regression on examples whose label was known before the cutoff. The features are few and
    categorical, so it trains on distinct examples weighted by count and never iterates over the full history.
    """
    examples_df = materialize(_build_examples(snapshots_df))
    weighted_df = (
        examples_df.filter(F.col("next_at") < cutoff)
        .groupBy(*_FEATURE_COLUMNS, F.col("sold_out_next").cast("long").alias("label"))
        .agg(F.count("*").alias("cases"))
    )
    # One pseudo-observation per class keeps the model well defined when the history has only one class, or none.
    prior_df = snapshots_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("cases")
    )
    train_df = materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True).orderBy(
            *_FEATURE_COLUMNS, "label"
        )
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=2**12,
    )
    regression = LogisticRegression(
        weightCol="cases", regParam=1e-4, standardization=False, maxIter=25
    )
    risk = _predict_probability(
        regression.fit(hasher.transform(train_df)), "features"
    ).alias("risk")
    return hasher.transform(examples_df.filter(F.col("scraped_at") >= cutoff)).select(
        *SNAPSHOT_KEY, "sold_out_next", risk
    )


def _predict_probability(model: LogisticRegressionModel, features_col: str) -> Column:
    """Compute the positive-class probability for a sparse vector column as a native Spark expression.

    ``model.transform`` would serialise the model with its training summary and therefore the session, which
    fails in Spark 4.1 once the session has used an ``Observation``.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt(features_col)
    terms = F.zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: F.get(weights, index) * value,
    )
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), lambda acc, x: acc + x))
    )


def _build_examples(snapshots_df: DataFrame) -> DataFrame:
    """Return in-stock snapshots with their labels and point-in-time features that use no future data."""
    stock_df = snapshots_df.filter(F.col("in_stock").isNotNull()).select(
        *SNAPSHOT_KEY, "in_stock", "stock_status"
    )
    timeline = build_product_timeline(stock_df)
    history_df = timeline.scan(
        timeline.distinct(stock_df),
        next=next_row("scraped_at", "in_stock"),
        seen=before(F.sum, F.lit(1)),
        sold_out=before(F.sum, (~F.col("in_stock")).cast("int")),
    ).fillna(0, ["seen", "sold_out"])
    return history_df.filter("in_stock").select(
        *SNAPSHOT_KEY,
        F.col("next.scraped_at").alias("next_at"),
        (~F.col("next.in_stock")).alias("sold_out_next"),
        folded("stock_status").alias("status"),
        F.ceil(4 * F.col("sold_out") / (F.col("seen") + 1)).alias("share_sold_out"),
        F.when(F.col("sold_out") == 0, F.floor(F.log2(F.col("seen") + 1))).alias(
            "length_of_clean_record"
        ),
    )
