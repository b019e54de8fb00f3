"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from shelftrace.catalog import discover_queries
from shelftrace.extract.products import extract_products
from shelftrace.models.dimension import product_dimension
from shelftrace.sources.datasets import read_snapshots, read_table
from tests.comparison import get_final_plan


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_final_plan(discover_queries()[name](spark, sample_dir))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_product_dimension_shuffles_once(spark, sample_dir):
    assert (
        count_shuffles(
            get_final_plan(product_dimension(read_snapshots(spark, sample_dir)))
        )
        == 1
    )


def test_skewed_product_adds_one_shuffle_and_no_extra_scan(
    spark, awkward_dir, small_groups_are_heavy
):
    plan = get_final_plan(product_dimension(read_snapshots(spark, awkward_dir)))
    assert (count_shuffles(plan), plan.count("FileScan")) == (2, 1)


def test_extraction_parses_each_body_once_and_shuffles_once(spark, sample_dir):
    plan = get_final_plan(
        extract_products(read_table(spark, sample_dir, "crawl_pages"))
    )
    assert (plan.count("from_json("), count_shuffles(plan)) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "product_change_flags",
        "price_change_events",
        "product_price_summary",
        "promotion_spells",
        "doubtful_discounts",
    ],
)
def test_history_reports_deduplicate_and_apply_windows_in_one_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("price_change_events")
    assert "GreaterThan(price_min,0.0)" in plan
    assert (
        "ReadSchema: struct<product_id:bigint,price_min:double,scraped_at:timestamp>"
        in plan
    )


def test_top_discounts_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_discounts"))


def test_listing_pending_files_does_not_read_contents(plan_of):
    assert "csv_text" not in plan_of("load_pending_files")
