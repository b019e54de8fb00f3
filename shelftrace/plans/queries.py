"""End-to-end builds and pipelines that read from a data directory and write to a scratch warehouse."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.functions.times import utc_day
from shelftrace.load.loader import Loader
from shelftrace.load.queries import RUN_TIME
from shelftrace.load.raw import merge_staged, raw_table
from shelftrace.load.seed import copy_to_scratch
from shelftrace.models.dimension import read_dimension
from shelftrace.models.mart import get_mart_table
from shelftrace.plans.build import (
    STORED_MODELS,
    WarehouseBuild,
    read_built_models,
    get_test_results_table,
    count_rows_per_day,
    build_status_report,
)
from shelftrace.plans.daily import (
    extract_load_and_build,
    load_and_build,
    load_and_build_gated,
)
from shelftrace.quality.repair import repair_raw_table
from shelftrace.quality.rules import run_rules
from shelftrace.quality.suites import SUITES
from shelftrace.session import run_concurrently
from shelftrace.sources.datasets import TARGETS, read_snapshots, read_table
from shelftrace.sources.inbox import FileTable
from shelftrace.sources.scratch import new_folder
from shelftrace.sources.warehouse import Warehouse


def warehouse_full_build(
    spark: SparkSession, data_dir: str, target: str = "prod"
) -> DataFrame:
    """Build all models from the target's raw table, and count the rows written per model and day."""
    warehouse = replace(Warehouse.scratch(spark), target=target)
    raw = read_snapshots(spark, data_dir, target)
    WarehouseBuild(warehouse, raw, full_refresh=True).run()
    return count_rows_per_day(read_built_models(warehouse, raw))


def warehouse_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the models of both targets, skipping everything downstream of a failed test."""
    reports = [
        build_status_report(build, build.run_gated())
        for build in _create_target_builds(spark, data_dir)
    ]
    return reduce(DataFrame.union, reports)


def warehouse_gate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated build for both targets, and return the result of each executed test."""
    results = []
    for build in _create_target_builds(spark, data_dir):
        build.run_gated()
        target = F.lit(build.warehouse.target).alias("load_target")
        results.append(
            get_test_results_table(build.warehouse).read().select(target, "*")
        )
    return reduce(DataFrame.union, results)


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial build, merge the staged rows, run an incremental build, and return the price mart."""
    warehouse = Warehouse.scratch(spark)
    raw = raw_table(warehouse)
    raw.copy_in(read_snapshots(spark, data_dir))
    WarehouseBuild(warehouse, raw.scan()).run()
    merge_staged(raw, read_table(spark, data_dir, "staged_products"))
    WarehouseBuild(warehouse, raw.scan()).run()
    return get_mart_table(warehouse).read()


def load_then_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load pending files into a built warehouse, refresh it, and summarize each product's versions and mart rows."""
    warehouse = copy_to_scratch(spark, data_dir)
    WarehouseBuild(warehouse, raw_table(warehouse).scan()).run()
    load_and_build(Loader(warehouse, run_time), FileTable.read(spark, data_dir))
    latest_version = F.max_by(
        F.struct("title", "category_slug", "valid_from"), "valid_from"
    ).alias("last")
    version_stats = (
        read_dimension(warehouse)
        .groupBy("product_id")
        .agg(F.count("*").alias("versions"), latest_version)
    )
    mart_stats = (
        get_mart_table(warehouse)
        .read()
        .groupBy("product_id")
        .agg(F.count("*").alias("mart_rows"), F.max("scraped_at").alias("last_mart_at"))
    )
    summary = version_stats.select("product_id", "versions", "last.*").join(
        mart_stats, "product_id", "left"
    )
    return summary.fillna({"mart_rows": 0})


def load_then_gated_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load, build and test each target twice (with no files, then with pending files), and report on each model."""
    pending = FileTable.read(spark, data_dir)
    reports = []

    def run_twice(target: str) -> None:
        loader = Loader(copy_to_scratch(spark, data_dir, target), run_time)
        for run_no, inbox in enumerate(
            [FileTable(pending.files.limit(0)), pending], start=1
        ):
            reports.append(
                load_and_build_gated(loader, inbox).report.withColumn(
                    "run_no", F.lit(run_no)
                )
            )

    run_concurrently(spark, *(partial(run_twice, target) for target in TARGETS))
    return reduce(DataFrame.union, reports).select(
        "load_target", "run_no", "model", "status", "failures", "row_count"
    )


def raw_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and invalid snapshots from the raw table, rebuild the models, and report daily counts."""
    warehouse = Warehouse.scratch(spark)
    raw_table(warehouse).copy_in(read_snapshots(spark, data_dir))
    outcome_counts = repair_raw_table(warehouse)
    statuses = WarehouseBuild(
        warehouse, raw_table(warehouse).scan(), full_refresh=True
    ).run_gated()
    if set(statuses.values()) != {"pass"}:
        raise RuntimeError(f"the repaired table still fails its tests: {statuses}")
    start_day = utc_day("valid_from").alias("scrape_date")
    version_counts = (
        read_dimension(warehouse).groupBy(start_day).agg(F.count("*").alias("versions"))
    )
    return outcome_counts.join(version_counts, "scrape_date", "left").fillna(
        {"versions": 0}
    )


def pages_to_price_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full extract, load and build pipeline on landed search pages, and return the price mart."""
    warehouse = Warehouse.scratch(spark)
    pages = read_table(spark, data_dir, "crawl_pages")
    extract_load_and_build(
        Loader(warehouse, run_time), pages, new_folder(spark, "crawls")
    )
    return get_mart_table(warehouse).read()


def dq_mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, the facts and the mart, and run their test suites on the stored tables."""
    warehouse = Warehouse.scratch(spark)
    raw = read_snapshots(spark, data_dir)
    WarehouseBuild(warehouse, raw, full_refresh=True).run()
    return run_rules(
        read_built_models(warehouse, raw),
        {name: SUITES[name] for name in STORED_MODELS},
    )


def _create_target_builds(spark: SparkSession, data_dir: str) -> list[WarehouseBuild]:
    root = new_folder(spark, "warehouse")
    return [
        WarehouseBuild(
            Warehouse(spark, root, target), read_snapshots(spark, data_dir, target)
        )
        for target in TARGETS
    ]
