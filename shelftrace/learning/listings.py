"""Models trained on existing listings to predict the department and price of new ones."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import filter_valid_prices
from shelftrace.functions.text import folded, words
from shelftrace.operators.picks import get_first_per_group
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.sources.scratch import materialize

# Hashing terms into a fixed number of features keeps model size independent of the vocabulary.
_NUM_FEATURES = 2**17
# Ridge prior: shrink each term's coefficient as if this many extra listings had shown no effect on price.
_PRIOR_LISTINGS = 3.0
# Clip deviations from the category's median log price to limit the influence of crawl errors.
_MAX_LOG_DEVIATION = 2.0


def predict_departments(snapshots_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each new product's department using naive Bayes on the tokens of its first title.

    Trains on products first seen before the cutoff and returns predictions for the rest.
    """
    required_cols = ["title", "department_slug"]
    train_df, new_df = _split_first_listings(
        snapshots_df.dropna(subset=required_cols), cutoff, *required_cols
    )
    output_cols = ["product_id", "department_slug"]
    if train_df.isEmpty():
        return new_df.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_department")
        )
    label_indexer = StringIndexer(inputCol="department_slug", outputCol="label").fit(
        train_df
    )
    model = NaiveBayes(smoothing=0.05).fit(
        label_indexer.transform(_with_hashed_features(train_df, words("title")))
    )
    prediction = F.get(
        F.lit(label_indexer.labelsArray[0]), F.col("prediction").cast("int")
    )
    return model.transform(_with_hashed_features(new_df, words("title"))).select(
        *output_cols, prediction.alias("predicted_department")
    )


def predict_prices(snapshots_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each new product's price from its first title, brand and category.

    The estimate is the category's median log price plus a ridge regression on brand and title tokens.
    Trains on products first priced before the cutoff and returns predictions for the rest.
    """
    train_df, new_df = _split_first_listings(
        filter_valid_prices(snapshots_df),
        cutoff,
        "title",
        "brand",
        "category_slug",
        "price_min",
    )
    output_cols = ["product_id", "price_min"]
    median_log_price = F.percentile_approx(F.log("price_min"), 0.5)
    train_count, global_median = train_df.agg(F.count("*"), median_log_price).first()
    if not train_count:
        return new_df.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_price")
        )
    category_medians_df = materialize(
        train_df.groupBy("category_slug").agg(median_log_price.alias("level"))
    )

    def build_features(df: DataFrame) -> DataFrame:
        categorical_terms = F.array(
            F.concat(F.lit("brand="), folded("brand")),
            F.concat(F.lit("category="), "category_slug"),
        )
        joined_df = skew_aware_lookup(
            df, category_medians_df, "category_slug", "left"
        ).fillna({"level": global_median})
        return _with_hashed_features(
            joined_df, F.concat(words("title"), F.array_compact(categorical_terms))
        )

    deviation = F.log("price_min") - F.col("level")
    label = F.signum(deviation) * F.least(F.abs(deviation), F.lit(_MAX_LOG_DEVIATION))
    ridge = LinearRegression(
        regParam=_PRIOR_LISTINGS / train_count, standardization=False, maxIter=20
    )
    model = ridge.fit(build_features(train_df).withColumn("label", label))
    prediction = F.exp(F.col("level") + F.col("prediction"))
    return model.transform(build_features(new_df)).select(
        *output_cols, prediction.alias("predicted_price")
    )


def _split_first_listings(
    snapshots_df: DataFrame, cutoff: datetime, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Take each product's earliest snapshot and split the rows into (before the cutoff, at or after it)."""
    earliest_df = materialize(
        get_first_per_group(
            snapshots_df.select(*SNAPSHOT_KEY, *columns), ["product_id"], "scraped_at"
        )
    )
    is_before_cutoff = F.col("scraped_at") < cutoff
    return earliest_df.filter(is_before_cutoff), earliest_df.filter(~is_before_cutoff)


def _with_hashed_features(df: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))
