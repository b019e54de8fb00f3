"""Tests for the ML models, covering holdout accuracy, data leakage and edge cases."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelftrace.learning import queries
from shelftrace.learning.listings import predict_departments, predict_prices
from shelftrace.learning.segments import FEATURE_COLUMNS, segment_products
from shelftrace.learning.stockouts import predict_stockouts
from shelftrace.sources.datasets import read_snapshots
from shelftrace.sql import (
    PRICED_SNAPSHOTS,
    SNAPSHOTS,
    TIMELINE_WINDOW,
    qualify_first_row,
)
from tests.builders import at, make_df, make_snapshot, values
from tests.comparison import assert_same_table, run_sql


def split_train_test_products(data_dir, condition):
    """Take each product's first matching snapshot and split into train and test sets at the cutoff."""
    query = f"SELECT * FROM raw_products WHERE {condition} {qualify_first_row('product_id', 'scraped_at')}"
    listings = run_sql(query, data_dir).to_pandas().set_index("product_id").sort_index()
    is_train = listings["scraped_at"] < queries.NEW_LISTINGS_CUTOFF
    return listings[is_train], listings[~is_train]


def per_product(df):
    return df.toArrow().to_pandas().set_index("product_id").sort_index()


def test_department_model_beats_majority_class_baseline(spark, sample_dir):
    train, test = split_train_test_products(
        sample_dir, "title IS NOT NULL AND department_slug IS NOT NULL"
    )
    predictions = per_product(queries.department_from_title(spark, sample_dir))[
        "predicted_department"
    ]
    baseline_accuracy = (
        test["department_slug"] == train["department_slug"].mode()[0]
    ).mean()
    assert (predictions == test["department_slug"]).mean() >= baseline_accuracy + 0.35


def test_department_model_predicts_only_training_labels_and_ignores_case(spark):
    train = [
        make_snapshot(1, 0, title="tea mug"),
        make_snapshot(2, 0, title="steel saw", department_slug="tools"),
    ]
    titles = ["Big SAW", "big saw", "", "unheard of"]
    test = [
        make_snapshot(10 + n, 9, title=title, department_slug="secret")
        for n, title in enumerate(titles)
    ]
    predictions = list(
        per_product(predict_departments(make_df(spark, train + test), at(5)))[
            "predicted_department"
        ]
    )
    assert predictions[:2] == ["tools", "tools"] and set(predictions) <= {
        "home",
        "tools",
    }
    assert (
        values(
            predict_departments(make_df(spark, train[:1] + test), at(5)),
            "predicted_department",
        )
        == ["home"] * 4
    )
    assert (
        values(predict_departments(make_df(spark, test), at(5)), "predicted_department")
        == [None] * 4
    )


def test_price_model_beats_global_and_category_median_baselines(spark, sample_dir):
    train, test = split_train_test_products(sample_dir, "price_min > 0")

    def mean_absolute_log_error(predictions):
        return np.abs(np.log(predictions / test["price_min"])).mean(skipna=False)

    global_median = train["price_min"].median()
    category_medians = (
        test["category_slug"]
        .map(train.groupby("category_slug")["price_min"].median())
        .fillna(global_median)
    )
    model_error = mean_absolute_log_error(
        per_product(queries.new_listing_price_model(spark, sample_dir))[
            "predicted_price"
        ]
    )
    assert model_error <= 0.7 * mean_absolute_log_error(
        global_median
    ) and model_error < mean_absolute_log_error(category_medians)


def test_price_model_scores_new_listings_without_training_on_them(spark):
    test = [
        make_snapshot(2, 9, price_min=1e6),
        make_snapshot(3, 9, title=None, category_slug=None),
    ]
    test += [make_snapshot(4, 9, category_slug="x")]
    predictions_df = predict_prices(make_df(spark, [make_snapshot(1, 0), *test]), at(5))
    assert values(predictions_df, "predicted_price") == pytest.approx([10] * 3)
    assert (
        values(predict_prices(make_df(spark, test), at(5)), "predicted_price")
        == [None] * 3
    )


def test_stockout_model_meets_auc_threshold(spark, sample_dir):
    predictions = queries.stockout_risk_model(spark, sample_dir).toArrow()
    labels_sql = f"""
        SELECT product_id, scraped_at, NOT lead(in_stock) OVER timeline AS sold_out_next
        FROM {SNAPSHOTS} WHERE in_stock IS NOT NULL {TIMELINE_WINDOW}
        QUALIFY in_stock AND scraped_at >= '{queries.STOCKOUT_CUTOFF}'"""
    assert_same_table(predictions.drop_columns("risk"), run_sql(labels_sql, sample_dir))
    positive_scores, negative_scores = (
        np.array(
            [
                row["risk"]
                for row in predictions.to_pylist()
                if row["sold_out_next"] is label
            ]
        )
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75


def test_future_snapshots_do_not_leak_into_stockout_risk(
    spark, awkward_dir, either_way
):
    snapshots_df = read_snapshots(spark, awkward_dir)
    is_early = F.col("scraped_at") < at(45)
    risk_dfs = [
        predict_stockouts(df, at(20)).where(is_early)
        for df in (snapshots_df, snapshots_df.where(is_early))
    ]
    assert not risk_dfs[0].isEmpty()
    assert_same_table(*(df.drop("sold_out_next") for df in risk_dfs))


def test_stockout_risk_defaults_to_half_without_training_data_after_spark_observation(
    spark,
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert values(
        predict_stockouts(make_df(spark, [make_snapshot(1, 9)]), at(5)), "risk"
    ) == pytest.approx([0.5])


def test_segmentation_computes_expected_features_and_compact_clusters(
    spark, sample_dir
):
    segmented = queries.pricing_segments(spark, sample_dir).toArrow()
    features_sql = f"""
        SELECT product_id, avg(ln(price_min)) AS log_price,
            count(*) FILTER (discount_pct > 0) / count(*) AS promo_share,
            avg((price_min <> old_price)::INT) AS change_share
        FROM (SELECT *, lag(price_min) OVER timeline AS old_price FROM {PRICED_SNAPSHOTS} {TIMELINE_WINDOW})
        GROUP BY product_id HAVING count(*) >= 5"""
    assert_same_table(
        segmented.drop_columns("segment"), run_sql(features_sql, sample_dir)
    )
    points, labels = (
        segmented.to_pandas()[FEATURE_COLUMNS].to_numpy(),
        segmented["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    squared_distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        squared_distances[labels, np.arange(len(points))].sum() <= (points**2).sum() / 2
    )


@pytest.mark.parametrize("products", [1, 3, 40])
def test_constant_features_produce_single_segment(spark, products):
    df = make_df(
        spark,
        [
            make_snapshot(product_id, day)
            for product_id in range(products)
            for day in range(5 + product_id)
        ],
    )
    assert values(segment_products(df), "segment") == [0] * products
