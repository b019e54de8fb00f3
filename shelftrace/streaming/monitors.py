"""Streaming aggregations over snapshots: the latest state per product and windowed metrics per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from shelftrace.functions.numbers import positive_or_null
from shelftrace.functions.times import utc_week
from shelftrace.operators.merge import replace_rows, insert_missing, upsert
from shelftrace.operators.skew import broadcast_if_small
from shelftrace.schemas import SNAPSHOT_KEY, get_raw_schema, build_schema
from shelftrace.sources.tables import BY_SCRAPE_DATE, Partitioning, Table
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.runner import StreamJob

_STATE_COLUMNS = [
    "title",
    "category_slug",
    "price_min",
    "discount_pct",
    "in_stock",
    "rating",
    "reviews",
]
_LATEST_STATE_SCHEMA = build_schema(
    *build_schema(
        product_id=LongType(),
        first_seen_at=TimestampType(),
        last_seen_at=TimestampType(),
    ),
    *get_raw_schema(*_STATE_COLUMNS),
)

_WINDOW_INPUT_SCHEMA = get_raw_schema(
    *SNAPSHOT_KEY, "category_slug", "in_stock", "discount_pct", "price_min"
)
_WINDOWS_SCHEMA = build_schema(
    window_start=TimestampType(),
    category_slug=StringType(),
    snapshots=LongType(),
    out_of_stock=LongType(),
    discounted=LongType(),
    min_price=DoubleType(),
    mean_price=DoubleType(),
)


def latest_state_table(warehouse: Warehouse) -> Table:
    """Return the table of each product's first and last seen timestamps and latest price, stock and rating.

    It is partitioned by the week of ``last_seen_at``, so products that are no longer crawled are not rewritten.
    """
    return warehouse.table(
        "latest_state",
        _LATEST_STATE_SCHEMA,
        Partitioning("last_week", lambda: utc_week("last_seen_at")),
    )


def windows_table(warehouse: Warehouse) -> Table:
    """Return the table of snapshot counts, stock and price metrics per category and six-hour event-time window."""
    return warehouse.table(
        "category_windows",
        _WINDOWS_SCHEMA,
        Partitioning("week_start", lambda: utc_week("window_start")),
    )


def _snapshots_to_states(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumns(
        dict.fromkeys(["first_seen_at", "last_seen_at"], F.col("scraped_at"))
    ).to(_LATEST_STATE_SCHEMA)


def _update_states(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Merge a batch into the latest state table. This is idempotent, since duplicates don't affect min and max."""
    table = latest_state_table(warehouse)
    table.recover()
    if not table.is_built():
        table.overwrite(_aggregate_states(batch_df))
        return
    product_ids_df = broadcast_if_small(
        batch_df.select("product_id"), at_most=batch_df.count()
    )
    affected_df = table.read().join(product_ids_df, "product_id", "left_semi")
    replace_rows(
        table,
        affected_df,
        _aggregate_states(affected_df.unionByName(batch_df)),
        ["product_id"],
    )


def _aggregate_states(states_df: DataFrame) -> DataFrame:
    latest_state = F.max_by(
        F.struct("last_seen_at", *_STATE_COLUMNS), "last_seen_at"
    ).alias("newest")
    per_product_df = states_df.groupBy("product_id").agg(
        F.min("first_seen_at").alias("first_seen_at"), latest_state
    )
    return per_product_df.select("product_id", "first_seen_at", "newest.*")


def _update_windows(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Recompute the windows for the batch's dates from deduplicated snapshots. No window spans two UTC days."""
    history = warehouse.table("counted_snapshots", _WINDOW_INPUT_SCHEMA, BY_SCRAPE_DATE)
    windows_df = (
        history.read(insert_missing(history, batch_df, SNAPSHOT_KEY))
        .groupBy(
            F.window("scraped_at", "6 hours")["start"].alias("window_start"),
            "category_slug",
        )
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(~F.col("in_stock")).alias("out_of_stock"),
            F.count_if(F.col("discount_pct") > 0).alias("discounted"),
            F.min(positive_or_null("price_min")).alias("min_price"),
            F.avg(positive_or_null("price_min")).alias("mean_price"),
        )
    )
    upsert(windows_table(warehouse), windows_df, ["window_start"])


LATEST_STATE = StreamJob("latest_state", _snapshots_to_states, _update_states)
CATEGORY_WINDOWS = StreamJob(
    "category_windows",
    lambda snapshots: snapshots.to(_WINDOW_INPUT_SCHEMA),
    _update_windows,
)
