"""Report queries over the raw snapshots table in a data directory or warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.analytics import (
    assortment,
    categories,
    indexes,
    matching,
    prices,
    products,
    promotions,
    stock,
)
from shelftrace.sources.datasets import read_snapshots


def category_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price and discount statistics per category for the price dashboard."""
    return categories.daily_prices(read_snapshots(spark, data_dir))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the current assortment by department, category and brand, with subtotals."""
    return categories.assortment_rollup(read_snapshots(spark, data_dir))


def brand_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each brand's share of a category and how its prices compare with the category's."""
    return categories.brand_positions(read_snapshots(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's weekly price distribution for the dashboard's price bands."""
    return categories.weekly_price_quantiles(read_snapshots(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each price change with its magnitude and how long the old price was in effect."""
    return prices.price_changes(read_snapshots(spark, data_dir))


def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first, latest, lowest, highest and time-weighted average price."""
    return prices.price_summary(read_snapshots(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable pricing or crawl errors: prices five times above or below the product's median."""
    return prices.find_price_outliers(read_snapshots(spark, data_dir))


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price series per product, forward-filling missing days."""
    return prices.daily_panel(read_snapshots(spark, data_dir))


def winning_offer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller competition: how often the winning offer changes, and whether it undercuts the previous one."""
    return prices.offer_switches(read_snapshots(spark, data_dir))


def top_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest discounts on in-stock products per category and day."""
    return promotions.rank_top_discounts(read_snapshots(spark, data_dir))


def doubtful_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts whose 'was' price exceeds the product's maximum price over the previous 30 days."""
    return promotions.find_inflated_was_prices(read_snapshots(spark, data_dir))


def promotion_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per category how much faster the same products gain reviews while they are discounted."""
    return promotions.demand_lift(read_snapshots(spark, data_dir))


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's promotion periods: start, end, maximum discount, and the prices before and after."""
    return promotions.find_promotion_periods(read_snapshots(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price movement per category with a daily chained index of matched products."""
    return indexes.chained_index(read_snapshots(spark, data_dir))


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a daily price index per category jointly over all days, which avoids chain drift."""
    return indexes.fixed_effects_index(read_snapshots(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when products ran out of stock and how long restocking took."""
    return stock.find_stockout_periods(read_snapshots(spark, data_dir))


def stock_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock status transitions between consecutive product snapshots, per department."""
    return stock.status_transitions(read_snapshots(spark, data_dir))


def category_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day in-stock rate per category."""
    return stock.availability(read_snapshots(spark, data_dir))


def review_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's new reviews per week (a proxy for demand) and their mean rating."""
    return products.weekly_reviews(read_snapshots(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its price, availability, reviews and price percentile within its category."""
    return products.scorecards(read_snapshots(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, retained, returned and dropped products per category and week."""
    return assortment.weekly_churn(read_snapshots(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that list the same products, which duplicates crawl work and causes version flapping."""
    return assortment.compute_category_overlap(read_snapshots(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and offers per category and week, with totals over both."""
    return assortment.estimate_distinct_counts(read_snapshots(spark, data_dir))


def similar_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match colour variants and relistings of an item by title similarity, to compare their prices."""
    return matching.find_similar_titles(read_snapshots(spark, data_dir))


def relisted_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that were relisted under new ids, so that an item can be tracked across listings."""
    return matching.group_product_families(read_snapshots(spark, data_dir))
