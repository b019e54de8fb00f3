"""Remove the raw table rows that block a gated build: duplicates and snapshots that violate a row-level rule.

One pass over the key and tested columns finds the affected keys. Only their rows are shuffled in full, and only their
date partitions are rewritten. Invalid snapshots are quarantined before deletion, so an interrupted repair loses no data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shelftrace.functions.times import utc_day
from shelftrace.load.raw import LOAD_ORDER, raw_table, deduplicate_staged
from shelftrace.models.staging import STAGING_VIEW
from shelftrace.operators.key_sets import KeySet
from shelftrace.operators.merge import insert_missing
from shelftrace.quality.rules import (
    violates_any_rule,
    list_violated_rules,
    stars_within_reviews,
)
from shelftrace.quality.suites import SUITES
from shelftrace.schemas import RAW_SCHEMA, SNAPSHOT_KEY, build_schema
from shelftrace.sources.scratch import materialize, staging_area
from shelftrace.sources.tables import BY_SCRAPE_DATE, Table
from shelftrace.sources.warehouse import Warehouse

SNAPSHOT_RULES = (*SUITES[STAGING_VIEW], stars_within_reviews())

_PARTITION_COLUMN = BY_SCRAPE_DATE.name


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the repair quarantine table, which holds full raw rows and the ``reasons`` they were removed."""
    return warehouse.table(
        "faulty_snapshots",
        build_schema(*RAW_SCHEMA, reasons=ArrayType(StringType())),
        BY_SCRAPE_DATE,
    )


def repair_raw_table(warehouse: Warehouse) -> DataFrame:
    """Deduplicate snapshots, quarantine the invalid ones, and return row counts by outcome for each scrape date.

    Values are validated as loaded and never modified. If there is nothing to remove, nothing is written. Removed rows
    remain in the fact tables until the next full refresh.
    """
    raw = raw_table(warehouse)
    quarantine = get_quarantine_table(warehouse)
    raw.recover()
    if not raw.location.exists():
        raise FileNotFoundError(f"nothing has been loaded into {raw.location.path}")
    is_invalid = violates_any_rule(SNAPSHOT_RULES)
    with staging_area(warehouse.spark) as stage:
        history = raw.read()
        key_stats = history.groupBy(*SNAPSHOT_KEY).agg(
            F.count("*").alias("rows"), F.max(is_invalid).alias("is_faulty")
        )
        affected_keys = stage(
            key_stats.filter((F.col("rows") > 1) | F.col("is_faulty")).drop("is_faulty")
        )
        partition_counts = quarantine.partitions_of(affected_keys)
        key_set = KeySet.of(
            affected_keys.select(*SNAPSHOT_KEY), at_most=sum(partition_counts.values())
        )
        partition_rows = raw.read(partition_counts) if raw.partitioning else history
        deduplicated = stage(
            deduplicate_staged(key_set.matching(partition_rows))
            .join(affected_keys, SNAPSHOT_KEY)
            .withColumn(_PARTITION_COLUMN, utc_day())
        )
        outcome_counts = materialize(_count_repair_outcomes(history, deduplicated))
        if partition_counts:
            invalid_rows = deduplicated.filter(is_invalid).withColumn(
                "reasons", list_violated_rules(SNAPSHOT_RULES)
            )
            insert_missing(quarantine, invalid_rows, [*SNAPSHOT_KEY, *LOAD_ORDER])
            valid_rows = (
                deduplicated.filter(~is_invalid)
                .hint("rebalance", _PARTITION_COLUMN)
                .select(*RAW_SCHEMA.names)
            )
            raw.replace(
                key_set.remaining(partition_rows, utc_day()).unionByName(valid_rows),
                partition_counts,
                grouped=True,
            )
        return outcome_counts


def _count_repair_outcomes(history: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count each day's rows by outcome. ``deduplicated`` has one row per affected key, with its original ``rows`` count."""
    daily_counts = history.groupBy(utc_day().alias(_PARTITION_COLUMN)).agg(
        F.count("*").alias("rows_before")
    )
    removed_counts = deduplicated.groupBy(_PARTITION_COLUMN).agg(
        F.sum(F.col("rows") - 1).alias("copies_removed"),
        F.count_if(violates_any_rule(SNAPSHOT_RULES)).alias("quarantined"),
    )
    retained_count = (
        F.col("rows_before") - F.col("copies_removed") - F.col("quarantined")
    )
    return (
        daily_counts.join(removed_counts, _PARTITION_COLUMN, "left")
        .fillna(0)
        .withColumn("rows_kept", retained_count)
    )
