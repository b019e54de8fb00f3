"""Tests comparing sketch estimates and the fitted price index with exact computations."""

import numpy as np
import pytest

from shelftrace.analytics import queries
from shelftrace.analytics.assortment import estimate_distinct_counts
from shelftrace.analytics.indexes import fixed_effects_index
from shelftrace.sql import DAY, PRICED_SNAPSHOTS, WEEK, qualify_first_row
from tests.builders import make_df, make_snapshot, values
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_category_and_week(table):
    return {(row["category_slug"], row["week_start"]): row for row in table.to_pylist()}


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    statement = f"""
        SELECT category_slug, week_start, count(DISTINCT product_id) AS products, count(DISTINCT offer_id) AS offers
        FROM (SELECT *, {WEEK} AS week_start FROM raw_products WHERE category_slug IS NOT NULL)
        GROUP BY CUBE (category_slug, week_start)"""
    exact = index_by_category_and_week(run_sql(statement, data_dir))
    estimated = index_by_category_and_week(
        queries.approx_distinct_products(spark, data_dir).toArrow()
    )
    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        for column in ("products", "offers"):
            assert row[column] == pytest.approx(
                exact[group_key][column], rel=0.05, abs=2
            )


def test_approx_distinct_counts_are_within_tolerance_beyond_sketch_size(spark):
    df = spark.range(1_000_000).selectExpr(
        "id % 400000 AS product_id",
        "BIGINT(NULL) AS offer_id",
        "'cups' AS category_slug",
        "timestamp_seconds(id) AS scraped_at",
    )
    total = (
        estimate_distinct_counts(df)
        .where("category_slug IS NULL AND week_start IS NULL")
        .first()
    )
    assert (total.products, total.offers) == (pytest.approx(400_000, rel=0.03), 0)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    statement = f"SELECT category_slug, {WEEK} AS week_start, list(price_min) AS prices FROM {PRICED_SNAPSHOTS} GROUP BY 1, 2"
    exact = index_by_category_and_week(run_sql(statement, data_dir))
    estimated = index_by_category_and_week(
        queries.approx_price_quantiles(spark, data_dir).toArrow()
    )
    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        prices = np.array(exact[group_key]["prices"])
        assert (
            row["snapshots"] == len(prices)
            and row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        )
        for percentile in (10, 50, 90, 99):
            estimated_price = row[f"p{percentile}"]
            assert estimated_price in prices
            assert (prices < estimated_price).sum() <= (percentile + 1) / 100 * len(
                prices
            ) + 1
            assert (prices <= estimated_price).sum() >= (percentile - 1) / 100 * len(
                prices
            ) - 1


def test_fixed_effects_match_least_squares_on_dummy_variables(spark, data_dir):
    statement = f"""
        SELECT category_slug, {DAY} AS day, product_id, ln(price_min) AS log_price FROM {PRICED_SNAPSHOTS}
        WHERE category_slug IS NOT NULL {qualify_first_row("category_slug, day, product_id")}"""
    expected = {}
    for category, prices in (
        run_sql(statement, data_dir).to_pandas().groupby("category_slug")
    ):
        days, day_codes = np.unique(prices["day"], return_inverse=True)
        products, product_codes = np.unique(prices["product_id"], return_inverse=True)
        design_matrix = np.hstack(
            [np.eye(len(days))[day_codes][:, 1:], np.eye(len(products))[product_codes]]
        )
        pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        effects = [0, *(pseudoinverse @ prices["log_price"])]
        is_identifiable = [True, *np.isclose(np.diag(pseudoinverse @ design_matrix), 1)]
        for i, date in enumerate(days):
            price_index = (
                pytest.approx(100 * np.exp(effects[i]), rel=1e-8)
                if is_identifiable[i]
                else None
            )
            expected[category, date] = ((day_codes == i).sum(), price_index)
    actual = queries.fixed_effects_price_index(spark, data_dir).collect()
    assert {
        (row.category_slug, row.scrape_date): (row.products, row.price_index)
        for row in actual
    } == expected


def test_index_is_null_for_days_disconnected_from_base_day(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    prices = [
        (1, 0, 10.0),
        (1, 3, 20.0),
        (2, 1, 3.0),
        (2, 3, 6.0),
        (3, 2, 5.0),
        (3, 4, 6.0),
    ]
    df = make_df(
        spark,
        [
            make_snapshot(product_id, day, price_min=price)
            for product_id, day, price in prices
        ],
    )
    index_by_date = dict(values(fixed_effects_index(df), "scrape_date", "price_index"))
    assert list(index_by_date.values()) == pytest.approx([100, 100, None, 200, None])
