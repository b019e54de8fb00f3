"""Current-version and point-in-time joins between prices and the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from shelftrace.functions.times import utc_day, utc_week
from shelftrace.models.staging import get_staging_schema
from shelftrace.operators.picks import get_last_per_group
from shelftrace.operators.sequences import SequenceWindow, build_product_timeline
from shelftrace.operators.skew import SkewedGroups, skew_aware_lookup
from shelftrace.operators.temporal import as_of_join
from shelftrace.schemas import SNAPSHOT_KEY, build_schema
from shelftrace.sources.tables import BY_SCRAPE_DATE, Table
from shelftrace.sources.warehouse import Warehouse

MART = "price_mart"

_MAX_DAYS_PER_WRITER = 100
_LABELS = ["title", "brand", "category_slug", "category_name", "department_name"]
MART_SCHEMA = build_schema(
    *get_staging_schema("product_id", *_LABELS, "scraped_at"),
    *build_schema(scrape_date=DateType()),
    *get_staging_schema(
        "price_min", "price_max", "listing_price", "discount_pct", "is_multi_offer"
    ),
)


def get_mart_table(warehouse: Warehouse) -> Table:
    """Return the price mart table, partitioned by scrape date."""
    return warehouse.table(MART, MART_SCHEMA, BY_SCRAPE_DATE)


def join_current_version(
    prices: DataFrame, current: DataFrame, heavy: SkewedGroups | None = None
) -> DataFrame:
    """Enrich each price row with product attributes from ``current``, which must have one row per product."""
    enriched = skew_aware_lookup(
        prices, current.select("product_id", *_LABELS), "product_id", heavy=heavy
    )
    return enriched.withColumn("scrape_date", utc_day()).select(*MART_SCHEMA.names)


def rebuild_mart(
    warehouse: Warehouse,
    prices: Table,
    current: DataFrame,
    heavy: SkewedGroups | None = None,
) -> None:
    """Rebuild and overwrite the price mart table.

    Each join task writes its output directly, one file per date. A long history would produce many small files,
    so it is first rebalanced by week. This also co-locates each product's rows, so its attributes compress well.
    """
    enriched = join_current_version(prices.read(), current, heavy)
    if len(prices.partitions()) > _MAX_DAYS_PER_WRITER:
        enriched = enriched.withColumn("_week", utc_week()).hint("rebalance", "_week")
    get_mart_table(warehouse).overwrite(enriched, grouped=True)


def build_mart_from_staging(staging: DataFrame) -> DataFrame:
    """Build the price mart directly from staging, using each product's latest snapshot as its current version."""
    current = get_last_per_group(
        staging.select(*SNAPSHOT_KEY, *_LABELS), ["product_id"], "scraped_at"
    )
    return join_current_version(staging.drop(*_LABELS), current)


def join_point_in_time_version(
    prices: DataFrame, dimension: DataFrame, timeline: SequenceWindow | None = None
) -> DataFrame:
    """Join each distinct price snapshot to the product version valid at its scrape time."""
    version_columns = [
        "product_key",
        "valid_from",
        "valid_to",
        "tsin",
        "title",
        "brand",
        "category_slug",
    ]
    measures = ["price_min", "discount_pct"]
    joined = as_of_join(
        timeline or build_product_timeline(prices),
        prices.select(*SNAPSHOT_KEY, *measures),
        dimension.select("product_id", *version_columns),
        "valid_from",
    )
    return joined.select(*SNAPSHOT_KEY, *version_columns, *measures)
