"""Streaming jobs that depend on the order of each product's snapshots: the product dimension and price drop alerts.

Each job stores the full snapshot history of the columns it needs, so that late data can correct earlier output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampType

from shelftrace.functions.times import utc_week
from shelftrace.models.dimension import (
    ATTRIBUTE_COLUMNS,
    get_dimension_table,
    refresh_dimension,
)
from shelftrace.models.versions import (
    BY_CLOSING_WEEK,
    LAST_SEEN,
    VALIDITY_SCHEMA,
    refresh_versions,
    versions,
)
from shelftrace.operators.merge import replace_rows, insert_missing
from shelftrace.operators.skew import broadcast_if_small
from shelftrace.schemas import SNAPSHOT_KEY, get_raw_schema, build_schema
from shelftrace.sources.tables import BY_SCRAPE_DATE, Partitioning, Table
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.runner import StreamJob

_ATTRIBUTE_HISTORY_SCHEMA = get_raw_schema(*SNAPSHOT_KEY, *ATTRIBUTE_COLUMNS)
_PRICE_HISTORY_SCHEMA = get_raw_schema(*SNAPSHOT_KEY, "price_min")
_PRICE_INTERVALS_SCHEMA = build_schema(
    *get_raw_schema("product_id", "price_min"),
    *VALIDITY_SCHEMA,
    **{LAST_SEEN: TimestampType(), "next_price_min": DoubleType()}
)
_ALERTS_SCHEMA = build_schema(
    product_id=LongType(),
    scraped_at=TimestampType(),
    previous_at=TimestampType(),
    previous_price=DoubleType(),
    price=DoubleType(),
    drop_pct=DoubleType(),
)


def alerts_table(warehouse: Warehouse) -> Table:
    """Return the alerts table: one row per snapshot priced at least 10% below the previous snapshot."""
    return warehouse.table(
        "price_drop_alerts", _ALERTS_SCHEMA, Partitioning("week_start", utc_week)
    )


def _update_dimension(warehouse: Warehouse, batch_df: DataFrame) -> None:
    history = warehouse.table(
        "attribute_history", _ATTRIBUTE_HISTORY_SCHEMA, BY_SCRAPE_DATE
    )
    if get_dimension_table(warehouse).is_built() and not history.location.exists():
        raise ValueError(
            "this warehouse's dimension comes from builds; the stream needs a warehouse of its own"
        )
    insert_missing(history, batch_df, SNAPSHOT_KEY)
    refresh_dimension(warehouse, history, batch_df)


def _update_alerts(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Refresh the price intervals, then the alerts for the batch's products. Only changed weeks are rewritten."""
    history = warehouse.table("price_history", _PRICE_HISTORY_SCHEMA, BY_SCRAPE_DATE)
    intervals = warehouse.table(
        "price_levels", _PRICE_INTERVALS_SCHEMA, BY_CLOSING_WEEK
    )
    insert_missing(history, batch_df, SNAPSHOT_KEY)
    first_week = refresh_versions(intervals, history, batch_df, _build_price_intervals)
    if first_week is not None:
        alerts = alerts_table(warehouse)
        alerts.recover()
        product_ids_df = broadcast_if_small(
            batch_df.select("product_id"), at_most=batch_df.count()
        )

        def read_affected_rows(table: Table) -> DataFrame:
            return table.read(table.partitions(since=first_week)).join(
                product_ids_df, "product_id", "left_semi"
            )

        replace_rows(
            alerts,
            read_affected_rows(alerts),
            _detect_price_drops(read_affected_rows(intervals)),
            SNAPSHOT_KEY,
        )


def _build_price_intervals(snapshots: DataFrame) -> DataFrame:
    return versions(snapshots, ["price_min"], {}, with_next=["price_min"])


def _detect_price_drops(intervals_df: DataFrame) -> DataFrame:
    old_price = F.col("price_min")
    new_price = F.col("next_price_min")
    return intervals_df.filter(10 * new_price <= 9 * old_price).select(
        "product_id",
        F.col("valid_to").alias("scraped_at"),
        F.col(LAST_SEEN).alias("previous_at"),
        old_price.alias("previous_price"),
        new_price.alias("price"),
        ((1 - new_price / old_price) * 100).alias("drop_pct"),
    )


DIMENSION_UPDATES = StreamJob(
    "dim_products",
    lambda snapshots: snapshots.to(_ATTRIBUTE_HISTORY_SCHEMA),
    _update_dimension,
)
PRICE_DROP_ALERTS = StreamJob(
    "price_drop_alerts",
    lambda snapshots: snapshots.filter(F.col("price_min") > 0).to(
        _PRICE_HISTORY_SCHEMA
    ),
    _update_alerts,
)
