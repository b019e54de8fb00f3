"""Build individual models from the tables in a data directory. Materialized models use a scratch warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.load.raw import merge_staged, raw_table, deduplicate_staged
from shelftrace.models import dimension, facts, mart
from shelftrace.models.staging import build_staging_model, create_staging_view
from shelftrace.models.versions import LAST_SEEN
from shelftrace.operators.sequences import build_product_timeline
from shelftrace.session import run_concurrently
from shelftrace.sources.datasets import read_snapshots, read_table
from shelftrace.sources.warehouse import Warehouse

FIRST_BUILD_AT = datetime(2026, 4, 20, tzinfo=UTC)


def stg_products(spark: SparkSession, data_dir: str, target: str = "prod") -> DataFrame:
    """Cast the target's raw table to warehouse types and create the staging view that all models read."""
    return create_staging_view(read_snapshots(spark, data_dir, target))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the SCD Type 2 product dimension: one row per version, with its validity interval."""
    warehouse = Warehouse.scratch(spark)
    dimension.get_dimension_table(warehouse).overwrite(
        dimension.product_dimension(read_snapshots(spark, data_dir))
    )
    return dimension.read_dimension(warehouse)


def dim_products_identity_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version products on identity columns only, to avoid spurious versions for products in multiple categories."""
    snapshots = read_snapshots(spark, data_dir)
    return dimension.product_dimension(
        snapshots, dimension.IDENTITY_COLUMNS, untracked="last"
    ).drop(LAST_SEEN)


def dim_products_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, then refresh it incrementally with the staged new, late and corrected snapshots."""
    warehouse = Warehouse.scratch(spark)
    history = raw_table(warehouse)
    staged = read_table(spark, data_dir, "staged_products")
    snapshots = read_snapshots(spark, data_dir)
    run_concurrently(
        spark,
        lambda: history.copy_in(snapshots),
        lambda: dimension.rebuild_dimension(warehouse, snapshots),
    )
    merge_staged(history, staged)
    dimension.refresh_dimension(warehouse, history, staged)
    return dimension.read_dimension(warehouse)


def product_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each snapshot's tracked attributes, flag changes and assign version numbers."""
    return dimension.flag_attribute_changes(read_snapshots(spark, data_dir))


def version_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes trigger new dimension versions, to help decide which ones to track."""
    return dimension.summarize_change_causes(read_snapshots(spark, data_dir))


def fct_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the price fact table, then append snapshots newer than the high-water mark."""
    return _build_fact_incrementally(spark, data_dir, facts.PRICE_FACT)


def fct_review_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the review fact table, then append snapshots newer than the high-water mark."""
    return _build_fact_incrementally(spark, data_dir, facts.REVIEW_FACT)


def fct_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the stock fact table, then append snapshots newer than the high-water mark."""
    return _build_fact_incrementally(spark, data_dir, facts.STOCK_FACT)


def fct_price_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged snapshots into the price fact table by key, including late-arriving and corrected ones."""
    fact = facts.get_keyed_fact_table(Warehouse.scratch(spark), facts.PRICE_FACT)
    facts.initialize_keyed_fact(
        fact, build_staging_model(read_snapshots(spark, data_dir))
    )
    facts.merge_by_key(
        fact,
        build_staging_model(
            deduplicate_staged(read_table(spark, data_dir, "staged_products"))
        ),
    )
    return fact.read()


def price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the dashboard table: every price with its product's current title, brand and category."""
    table = mart.get_mart_table(Warehouse.scratch(spark))
    table.overwrite(
        mart.build_mart_from_staging(
            build_staging_model(read_snapshots(spark, data_dir))
        )
    )
    return table.read()


def price_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price snapshot to the product version valid at its scrape time."""
    staging = build_staging_model(read_snapshots(spark, data_dir))
    timeline = build_product_timeline(staging)
    return mart.join_point_in_time_version(
        staging, dimension.product_dimension(staging, timeline=timeline), timeline
    )


def _build_fact_incrementally(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    fact = facts.get_fact_table(Warehouse.scratch(spark), name)
    staging = build_staging_model(read_snapshots(spark, data_dir))
    facts.append_newer(fact, staging.filter(F.col("_loaded_at") < FIRST_BUILD_AT))
    facts.append_newer(fact, staging)
    return fact.read()
