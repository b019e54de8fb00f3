"""Raw table audits: duplicate keys, drift between targets, inconsistent prices and late-arriving data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import discount_pct
from shelftrace.functions.times import utc_day
from shelftrace.operators.key_sets import KeyBloomFilter
from shelftrace.operators.skew import deduplicate_for_join
from shelftrace.schemas import SCRAPED_SCHEMA, SNAPSHOT_KEY
from shelftrace.sources.scratch import materialize


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct variants and source files for each duplicate snapshot key in each table.

    One variant means harmless duplicates; more mean a conflict. Duplicate keys are found from the key columns
    alone, and a Bloom filter built from them drops nearly all other rows during the scan.
    """

    def find_duplicate_rows(name: str, table: DataFrame) -> DataFrame:
        duplicate_keys = materialize(
            table.groupBy(*SNAPSHOT_KEY)
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        duplicate_rows = (
            KeyBloomFilter.of(duplicate_keys)
            .candidates(table)
            .join(duplicate_keys, SNAPSHOT_KEY, "left_semi")
        )
        return duplicate_rows.withColumn("table_name", F.lit(name))

    duplicates = reduce(
        DataFrame.unionByName,
        (find_duplicate_rows(name, table) for name, table in tables.items()),
    )
    return duplicates.groupBy("table_name", *SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*SCRAPED_SCHEMA.names)).alias("variants"),
        F.count_distinct("_source_file").alias("files"),
    )


def compute_target_drift(prod: DataFrame, dev: DataFrame) -> DataFrame:
    """Count each day's snapshots that exist in only one target, or in both with matching or differing values.

    Values are read and compared only within the time range of ``dev``. Outside it, only the keys are needed.
    """
    dev_start, dev_end = (
        dev.agg(agg_func("scraped_at")).scalar() for agg_func in (F.min, F.max)
    )
    prod_in_range = prod.filter(F.col("scraped_at").between(dev_start, dev_end))
    payload = F.struct(*SCRAPED_SCHEMA.names)
    pairs = prod_in_range.select(*SNAPSHOT_KEY, payload.alias("a")).join(
        deduplicate_for_join(
            dev.select(*SNAPSHOT_KEY, payload.alias("b")), SNAPSHOT_KEY
        ),
        SNAPSHOT_KEY,
    )
    findings = [
        prod.select(*SNAPSHOT_KEY, F.lit("prod").alias("finding")),
        dev.select(*SNAPSHOT_KEY, F.lit("dev")),
        pairs.select(
            *SNAPSHOT_KEY,
            F.when(F.col("a") == F.col("b"), "matching").otherwise("differing")
        ),
    ]
    key_counts = {
        name: F.count_if(F.col("finding") == name)
        for name in ("prod", "dev", "matching", "differing")
    }
    shared_count = key_counts["matching"] + key_counts["differing"]
    by_day = (
        reduce(DataFrame.union, findings)
        .distinct()
        .groupBy(utc_day().alias("scrape_date"))
    )
    return by_day.agg(
        (key_counts["prod"] - shared_count).alias("only_prod"),
        (key_counts["dev"] - shared_count).alias("only_dev"),
        key_counts["matching"].alias("matching"),
        key_counts["differing"].alias("differing"),
    )


def find_price_contradictions(snapshots: DataFrame) -> DataFrame:
    """Return a row for each price consistency check that a snapshot fails."""
    price_min = F.col("price_min")
    price_max = F.col("price_max")
    displayed_price = F.replace(
        F.regexp_extract("pretty_price", r"\d[\d,]*(\.\d+)?", 0), F.lit(",")
    ).try_cast("double")
    checks = {
        "lowest_above_highest": price_min > price_max,
        "range_without_several_offers": (price_min < price_max)
        & ~F.col("is_multi_offer"),
        "displayed_price_differs": F.abs(displayed_price - price_min) >= 1,
        "discount_differs": F.abs(
            F.col("discount_pct") - discount_pct(price_min, F.col("listing_price"))
        )
        > 0.15,
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return snapshots.select(
        *SNAPSHOT_KEY, F.explode(findings).alias("finding"), price_min, "_source_file"
    ).distinct()


def compute_load_delays(raw: DataFrame) -> DataFrame:
    """Count snapshots per scrape date and load delay in days, with the cumulative share of that date loaded."""
    delays = (
        raw.select(
            *SNAPSHOT_KEY,
            F.datediff(utc_day("_loaded_at"), utc_day()).alias("days_late")
        )
        .distinct()
        .groupBy(utc_day().alias("scrape_date"), "days_late")
        .agg(F.count("*").alias("snapshots"))
    )
    day_window = Window.partitionBy("scrape_date")
    cumulative_count = F.sum("snapshots").over(day_window.orderBy("days_late"))
    return delays.withColumn(
        "complete_share", cumulative_count / F.sum("snapshots").over(day_window)
    )


def find_missed_late_snapshots(raw: DataFrame) -> DataFrame:
    """Find late-arriving snapshots that nightly builds skip because they are at or below the facts' high-water mark."""
    loads = raw.select(
        *SNAPSHOT_KEY, "_source_file", utc_day("_loaded_at").alias("load_date")
    )
    # One row per calendar day, which is small enough for an unpartitioned window and a broadcast join.
    prior_days_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = loads.groupBy("load_date").agg(
        F.max(F.max("scraped_at")).over(prior_days_window).alias("high_water_mark")
    )
    missed = loads.join(F.broadcast(high_water_marks), "load_date").filter(
        F.col("scraped_at") <= F.col("high_water_mark")
    )
    days_late = F.datediff("load_date", utc_day()).alias("days_late")
    return missed.select(*loads.columns, "high_water_mark", days_late).distinct()
