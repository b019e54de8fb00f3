"""Raw table definition and upsert logic for staged rows."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import utc_day
from shelftrace.operators.merge import upsert
from shelftrace.operators.picks import get_last_per_group
from shelftrace.operators.skew import deduplicate_for_join
from shelftrace.schemas import RAW_SCHEMA, SCRAPED_SCHEMA, SNAPSHOT_KEY
from shelftrace.sources.tables import BY_SCRAPE_DATE, Table
from shelftrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_ORDER = ["_loaded_at", "_source_file"]


def raw_table(warehouse: Warehouse) -> Table:
    """Return the target's raw table, partitioned by UTC scrape date and sorted by category and product within it.

    The table is created on first write. An existing unpartitioned table is used as is, with a warning.
    """
    table = warehouse.table(
        "raw_products", RAW_SCHEMA, BY_SCRAPE_DATE, ("category_slug", *SNAPSHOT_KEY)
    )
    if table.location.glob("*.parquet"):
        log.warning(
            "%s is not partitioned by day; every merge will rewrite all of it",
            table.location.path,
        )
        return replace(table, partitioning=None)
    return table


def deduplicate_staged(staged: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per snapshot key, breaking ties by the greatest file name."""
    return get_last_per_group(staged, SNAPSHOT_KEY, *LOAD_ORDER)


def merge_staged(table: Table, staged: DataFrame, keep_newer: bool = False) -> None:
    """Deduplicate and upsert staged rows. With ``keep_newer``, existing rows loaded more recently are preserved."""
    upsert(
        table,
        deduplicate_staged(staged),
        SNAPSHOT_KEY,
        LOAD_ORDER if keep_newer else (),
    )


def summarize_partitions(table: Table) -> DataFrame:
    """Return row, product and category counts and the first and last scrape time for each scrape date."""
    listing_stats = (
        table.read()
        .groupBy(utc_day().alias("scrape_date"), "category_slug", "product_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("scraped_at").alias("first"),
            F.max("scraped_at").alias("last"),
        )
    )
    return listing_stats.groupBy("scrape_date").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category_slug").alias("categories"),
        F.min("first").alias("first_scraped_at"),
        F.max("last").alias("last_scraped_at"),
    )


def count_merge_actions(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the staged rows a merge would insert, apply as updates or drop as duplicates, per scrape date."""
    key_counts = staged.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("rows"))
    existing_keys = _find_replaced_rows(raw, staged).select(
        *SNAPSHOT_KEY, F.lit(True).alias("is_known")
    )
    return (
        key_counts.join(existing_keys, SNAPSHOT_KEY, "left")
        .groupBy(utc_day().alias("scrape_date"))
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.count_if(F.col("is_known").isNull()).alias("inserted"),
            F.count("is_known").alias("updated"),
            F.sum(F.col("rows") - 1).alias("superseded"),
        )
    )


def preview_merge_changes(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the old and new source file and price, and the changed columns, for each row a merge would update."""
    matched = (
        _find_replaced_rows(raw, staged)
        .alias("old")
        .join(deduplicate_staged(staged).alias("new"), SNAPSHOT_KEY)
    )
    value_columns = [name for name in SCRAPED_SCHEMA.names if name not in SNAPSHOT_KEY]
    changed_columns = [
        F.expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in value_columns
    ]
    return matched.select(
        *SNAPSHOT_KEY,
        F.col("old._source_file").alias("old_source_file"),
        F.col("new._source_file").alias("new_source_file"),
        F.col("old.price_min").alias("old_price"),
        F.col("new.price_min").alias("new_price"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
    )


def _find_replaced_rows(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one raw row per matching staged key. The semi join runs first to avoid deduplicating the full history."""
    staged_keys = deduplicate_for_join(staged.select(*SNAPSHOT_KEY), SNAPSHOT_KEY)
    return raw.join(staged_keys, SNAPSHOT_KEY, "left_semi").dropDuplicates(SNAPSHOT_KEY)
