"""Queries that train and apply models on the raw table of a data folder or warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.learning.listings import predict_departments, predict_prices
from shelftrace.learning.segments import segment_products
from shelftrace.learning.stockouts import predict_stockouts
from shelftrace.sources.datasets import read_snapshots

NEW_LISTINGS_CUTOFF = datetime(2026, 3, 30, tzinfo=UTC)
STOCKOUT_CUTOFF = datetime(2026, 4, 13, tzinfo=UTC)


def department_from_title(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_LISTINGS_CUTOFF
) -> DataFrame:
    """Train a title classifier and predict the department of each new listing."""
    return predict_departments(read_snapshots(spark, data_dir), cutoff)


def new_listing_price_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_LISTINGS_CUTOFF
) -> DataFrame:
    """Train a price model and predict the expected price of each new listing."""
    return predict_prices(read_snapshots(spark, data_dir), cutoff)


def stockout_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = STOCKOUT_CUTOFF
) -> DataFrame:
    """Predict which in-stock products will be sold out at their next crawl."""
    return predict_stockouts(read_snapshots(spark, data_dir), cutoff)


def pricing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by price level, time on promotion and price change frequency."""
    return segment_products(read_snapshots(spark, data_dir))
