"""Tests that each type of data quality check passes on valid rows and fails on invalid rows."""

from datetime import timedelta

from pyspark.sql import functions as F

from shelftrace.quality import rules
from shelftrace.quality.audits import compute_target_drift, find_duplicate_keys
from shelftrace.quality.freshness import check_table_freshness, detect_volume_drops
from shelftrace.quality.queries import dq_failing_rows, dq_staging_report
from tests.builders import at, make_df, make_snapshot, values, write_data_folder

SUITE = [
    *rules.not_null("title"),
    *rules.in_range("rating", high=5),
    *rules.is_boolean("stock_status"),
    rules.stars_within_reviews(),
    rules.unique("product_id", "scraped_at"),
    rules.foreign_key("parent", "tsin"),
    rules.one_current_version(),
]


def failures(spark, rows):
    models = {
        "tested": make_df(spark, rows).withColumn("is_current", F.col("in_stock")),
        "parent": make_df(spark, [make_snapshot(1, 0), make_snapshot(2, 0)]),
    }
    return dict(values(rules.run_rules(models, {"tested": SUITE}), "rule", "failures"))


def test_rules_accept_boundary_values_empty_strings_and_nulls(spark):
    rows = [
        make_snapshot(
            1, 0, title="", rating=5.0, stock_status="true", reviews=1, rating_1_star=1
        ),
        make_snapshot(2, 0, rating=0.0, tsin=None, rating_1_star=9, rating_2_star=None),
    ]
    assert failures(spark, rows) == dict.fromkeys([rule.name for rule in SUITE], 0)


def test_counts_failures_per_rule(spark):
    rows = [make_snapshot(3, 0, title=None)] * 3
    rows += [
        make_snapshot(
            1, 0, rating=5.1, stock_status="maybe", rating_1_star=1, in_stock=False
        )
    ]
    assert failures(spark, rows) == {
        "not_null": 3,
        "range": 1,
        "values": 1,
        "star_sum": 1,
        "unique": 1,
        "relationships": 3,
        "one_current": 2,
    }


def test_freshness_warns_after_26_hours_and_errors_after_50(spark):
    check_times = [
        at(0) + timedelta(hours=hours, microseconds=offset)
        for hours in (26, 50)
        for offset in (0, 1)
    ]
    freshness_df = check_table_freshness(
        {"raw": make_df(spark, [make_snapshot(1, 0)])}, check_times
    )
    assert [status for _, status in values(freshness_df, "checked_at", "status")] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_volume_check_flags_missing_day_but_not_exactly_half_of_baseline(spark):
    daily_counts = [4] * 7 + [2, 0, 1]
    df = make_df(
        spark,
        [
            make_snapshot(product_id, day)
            for day, count in enumerate(daily_counts)
            for product_id in range(count)
        ],
    )
    assert values(
        detect_volume_drops(df).filter("is_drop"), "scrape_date", "usual"
    ) == [(at(8).date(), 4), (at(9).date(), 4)]


def test_drift_compares_scraped_values_only(spark):
    prod_rows = [
        make_snapshot(1, 1),
        make_snapshot(1, 1),
        make_snapshot(2, 1, brand=None),
        make_snapshot(3, 1),
        make_snapshot(3, 0),
    ]
    dev_rows = [
        make_snapshot(1, 1, _source_file="other.csv"),
        make_snapshot(2, 1, brand=""),
        make_snapshot(4, 1),
    ]
    drift_df = compute_target_drift(make_df(spark, prod_rows), make_df(spark, dev_rows))
    assert values(drift_df, *drift_df.columns) == [
        (at(0).date(), 1, 0, 0, 0),
        (at(1).date(), 1, 1, 1, 1),
    ]


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    rows = [
        make_snapshot(1, 0),
        make_snapshot(1, 0, _source_file="again.csv"),
        make_snapshot(2, 0),
        make_snapshot(2, 0, title=None),
    ]
    duplicates_df = find_duplicate_keys(
        {"staged": make_df(spark, [*rows, make_snapshot(3, 0)])}
    )
    assert values(duplicates_df, "product_id", "variants", "files") == [
        (1, 1, 2),
        (2, 2, 1),
    ]


def test_staging_report_and_failing_rows_agree_on_values_altered_by_casting(
    spark, tmp_path
):
    rows = [
        make_snapshot(1, 0, price_min=-1e-10),
        make_snapshot(2, 0, rating=5.0000000001),
        make_snapshot(3, 0, reviews=-3 * 10**9),
    ]
    data_dir = write_data_folder(tmp_path, raw_products=rows)
    for result_df in (
        dq_staging_report(spark, data_dir).filter("failures = 1"),
        dq_failing_rows(spark, data_dir),
    ):
        assert values(result_df, "column_name") == ["price_min", "rating", "reviews"]
