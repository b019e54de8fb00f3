"""Snapshot filtering and deduplication helpers shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import utc_day
from shelftrace.operators.picks import get_last_per_group
from shelftrace.schemas import SNAPSHOT_KEY


def filter_valid_prices(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a positive price. A null, zero or negative price is a crawl error."""
    return snapshots.filter(F.col("price_min") > 0)


def filter_categorised(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a non-null category."""
    return snapshots.filter(F.col("category_slug").isNotNull())


def latest_per_product(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the snapshot key and ``columns`` from each product's latest snapshot."""
    return get_last_per_group(
        snapshots.select(*SNAPSHOT_KEY, *columns), ["product_id"], "scraped_at"
    )


def daily_listings(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the keys and ``columns`` from each product's last snapshot per category and UTC day (``scrape_date``)."""
    listings = filter_categorised(snapshots).select(
        "category_slug", utc_day().alias("scrape_date"), *SNAPSHOT_KEY, *columns
    )
    return get_last_per_group(
        listings, ["category_slug", "scrape_date", "product_id"], "scraped_at"
    )
