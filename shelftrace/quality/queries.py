"""Data quality tests and audits that run on the tables in a data directory."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.models.staging import STAGING_VIEW
from shelftrace.quality import audits, freshness, rules
from shelftrace.quality.suites import SUITES
from shelftrace.schemas import SNAPSHOT_KEY
from shelftrace.sources.datasets import RAW_TABLE_BY_TARGET, read_snapshots, read_table

CHECK_TIME = datetime(2026, 4, 27, tzinfo=UTC)
HOURLY_CHECK_TIMES = tuple(CHECK_TIME + timedelta(hours=hours) for hours in range(49))


def dq_staging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging model's test suite and count the failures per test."""
    # Test the raw values, because casting first could hide an invalid value by rounding, or fail on it.
    models = {STAGING_VIEW: read_snapshots(spark, data_dir)}
    return rules.run_rules(models, {STAGING_VIEW: SUITES[STAGING_VIEW]}).drop("model")


def dq_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots that fail row-level tests, with the rule, the invalid value and the source file."""
    failing_rows = rules.find_failing_rows(
        read_snapshots(spark, data_dir),
        SUITES[STAGING_VIEW],
        *SNAPSHOT_KEY,
        "_source_file"
    )
    return failing_rows.select(
        *SNAPSHOT_KEY, "column_name", "rule", "bad_value", "_source_file"
    ).distinct()


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshot keys in the raw and staged tables, whether their values match or conflict."""
    table_names = [*RAW_TABLE_BY_TARGET.values(), "staged_products"]
    return audits.find_duplicate_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def dq_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose product is missing from the raw table, and therefore from the dimension."""
    return rules.aggregate_orphans(
        read_table(spark, data_dir, "staged_products"),
        read_snapshots(spark, data_dir),
        "product_id",
        F.count("*").alias("orphan_rows"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def dq_star_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose star counts sum to more than their review count."""
    return rules.find_excess_star_counts(read_snapshots(spark, data_dir))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = HOURLY_CHECK_TIMES,
) -> DataFrame:
    """Check the freshness of each target's raw table: warn after 26 hours, error after 50."""
    tables = {
        name: read_table(spark, data_dir, name) for name in RAW_TABLE_BY_TARGET.values()
    }
    return freshness.check_table_freshness(tables, check_times)


def category_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Check freshness per category, flagging those that are stale, never crawled or not configured."""
    categories = read_table(spark, data_dir, "crawl_categories")
    return freshness.check_category_freshness(
        read_snapshots(spark, data_dir), categories, checked_at
    )


def crawl_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect blocked or truncated crawls: days when a category's product count is below half its baseline."""
    return freshness.detect_volume_drops(read_snapshots(spark, data_dir))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prod and dev raw tables by day."""
    return audits.compute_target_drift(
        read_snapshots(spark, data_dir, "prod"), read_snapshots(spark, data_dir, "dev")
    )


def fact_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late-arriving snapshots that nightly incremental builds never add to the fact tables."""
    return audits.find_missed_late_snapshots(read_snapshots(spark, data_dir))


def dq_price_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose prices are inconsistent with each other, the displayed price or the discount."""
    return audits.find_price_contradictions(read_snapshots(spark, data_dir))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each scrape date took to load fully, which indicates when its metrics are final."""
    return audits.compute_load_delays(read_snapshots(spark, data_dir))
