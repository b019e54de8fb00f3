"""CLI command handlers. Each returns True on success and False on failure."""

import logging
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.catalog import discover_queries
from shelftrace.extract.categories import create_category_table, read_category_file
from shelftrace.extract.job import (
    category_report,
    crawl_warnings,
    extract_to_csv,
    run_totals,
)
from shelftrace.inspection import tables as inspect
from shelftrace.inspection.folders import discover_tables
from shelftrace.load.loader import Loader, any_file_failed
from shelftrace.load.raw import count_merge_actions, merge_staged, raw_table
from shelftrace.models.staging import STAGING_VIEW
from shelftrace.plans.build import (
    WarehouseBuild,
    read_built_models,
    build_model_report,
    get_test_results_table,
)
from shelftrace.plans.daily import load_and_build, load_and_build_gated, load_extracted
from shelftrace.quality.freshness import check_table_freshness
from shelftrace.quality.repair import repair_raw_table
from shelftrace.quality.rules import run_rules
from shelftrace.quality.suites import SUITES
from shelftrace.schemas import CATEGORY_KEY, PAGES_SCHEMA, RAW_SCHEMA
from shelftrace.sources.csv_folder import CsvFolder
from shelftrace.sources.datasets import read_snapshots
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import materialize
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.history import DIMENSION_UPDATES, PRICE_DROP_ALERTS
from shelftrace.streaming.ingest import (
    CSV_INGEST,
    EXTRACTED_CRAWLS,
    RAW_UPSERT,
    ingest_extracted,
    ingest_folder,
)
from shelftrace.streaming.monitors import CATEGORY_WINDOWS, LATEST_STATE
from shelftrace.streaming.pages import PAGE_EXTRACT
from shelftrace.streaming.runner import FILES_PER_BATCH, parquet_stream

log = logging.getLogger(__name__)

STREAM_JOBS = {
    job.name: job
    for job in (
        CSV_INGEST,
        PAGE_EXTRACT,
        RAW_UPSERT,
        DIMENSION_UPDATES,
        LATEST_STATE,
        PRICE_DROP_ALERTS,
        CATEGORY_WINDOWS,
    )
}


def extract(spark: SparkSession, args: Namespace) -> bool:
    """Extract landed search pages to CSV. Warns about truncated crawls and fails if a listed category has no crawl."""
    pages = _read_pages(spark, args)
    categories = _read_categories(spark, args)
    products = extract_to_csv(
        pages, args.output, categories, args.max_pages, args.shop_url
    )
    truncated_crawls = materialize(
        crawl_warnings(pages, products, categories, args.max_pages)
    )
    if count := truncated_crawls.count():
        log.warning(
            "%d crawls were cut short; their earlier pages have been extracted", count
        )
        _show(truncated_crawls.orderBy("severity", "crawl_id"), args)
    if categories is None:
        print(f"extracted {products.count()} rows")
        return True
    report = materialize(category_report(pages, categories, products))
    _show(report.orderBy("run_date", *CATEGORY_KEY), args)
    _show(run_totals(report).orderBy("run_date"), args)
    return not report.isEmpty() and _has_no_status(report, "FAILED")


def load(spark: SparkSession, args: Namespace) -> bool:
    """Upsert CSV files into the raw table. If a file is rejected, loads the rest and then fails."""
    loader = _create_loader(spark, args)
    source = _open_inbox(spark, args)
    if not args.dry_run:
        return _report_load(loader.load(source), args)
    validation_report = materialize(loader.dry_run(source))
    _show(validation_report.orderBy("schema_valid", "file_path"), args)
    return validation_report.filter(~F.col("schema_valid")).isEmpty()


def merge(spark: SparkSession, args: Namespace) -> bool:
    """Upsert typed Parquet rows into the raw table, for example to backfill historical data."""
    table = raw_table(_open_warehouse(spark, args))
    staged = spark.read.schema(RAW_SCHEMA).parquet(args.input).to(RAW_SCHEMA)
    table.recover()
    _show(
        count_merge_actions(table.read_around(staged), staged).orderBy("scrape_date"),
        args,
    )
    merge_staged(table, staged)
    return True


def compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact the small files that frequent loads leave in the raw table's recent partitions."""
    raw_table(_open_warehouse(spark, args)).compact(args.since)
    return True


def repair(spark: SparkSession, args: Namespace) -> bool:
    """Remove duplicate and invalid snapshots from the raw table, then rebuild and test all models."""
    warehouse = _open_warehouse(spark, args)
    _show(repair_raw_table(warehouse).orderBy("scrape_date"), args)
    return _run_build(
        WarehouseBuild(warehouse, raw_table(warehouse).scan(), full_refresh=True), args
    )


def build(spark: SparkSession, args: Namespace) -> bool:
    """Build and test the models. A failed test fails the command and skips downstream models."""
    warehouse = _open_warehouse(spark, args)
    raw_table(warehouse).recover()
    return _run_build(
        WarehouseBuild(warehouse, _read_raw(warehouse, args), args.full_refresh), args
    )


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run all declared tests on the existing models without rebuilding them. Fails if any test fails."""
    warehouse = _open_warehouse(spark, args)
    raw = _read_raw(warehouse, args)
    results = materialize(
        run_rules({**read_built_models(warehouse, raw), STAGING_VIEW: raw}, SUITES)
    )
    _show(results.orderBy("status", "model", "column_name"), args)
    return _has_no_status(results, "fail")


def freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check the raw table's freshness. Fails if the latest crawl is more than 50 hours old."""
    raw = _read_raw(_open_warehouse(spark, args), args)
    report = materialize(
        check_table_freshness({args.target: raw}, [args.at or datetime.now(UTC)])
    )
    _show(report, args)
    return _has_no_status(report, "error")


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Load CSV files, then build the models. If a stage fails, continues where possible and then fails."""
    loader = _create_loader(spark, args)
    source = _open_inbox(spark, args)
    if not args.tests:
        return _report_load(load_and_build(loader, source), args)
    result = load_and_build_gated(loader, source)
    _report_load(result.metrics, args)
    _report_tests(loader.warehouse, result.report, args)
    return result.succeeded


def run(spark: SparkSession, args: Namespace) -> bool:
    """Run the extract, load and build stages. If a stage fails, continues where possible and then fails."""
    extract_succeeded = extract(spark, args)
    metrics = load_extracted(
        _create_loader(spark, args), _read_pages(spark, args), args.output
    )
    return all(
        [
            extract_succeeded,
            _report_load(metrics, args),
            _build_from_warehouse(spark, args),
        ]
    )


def stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job on a landing directory of CSV files (csv_ingest, extracted_crawls) or Parquet files."""
    job = STREAM_JOBS.get(args.job)
    warehouse = _open_warehouse(spark, args)
    if args.job == EXTRACTED_CRAWLS:
        ingest_extracted(
            warehouse,
            Location(spark, args.input),
            args.since,
            args.files_per_batch,
            args.follow,
        )
    elif job is CSV_INGEST:
        ingest_folder(
            warehouse,
            Location(spark, args.input),
            args.recursive,
            args.files_per_batch,
            args.follow,
        )
    else:
        schema = PAGES_SCHEMA if job is PAGE_EXTRACT else RAW_SCHEMA
        source = parquet_stream(
            spark, args.input, schema, args.files_per_batch or FILES_PER_BATCH
        )
        job.run(warehouse, source, args.follow)
    return True


def tables(spark: SparkSession, args: Namespace) -> bool:
    """List the tables in a directory with their row and column counts."""
    _show(
        inspect.summarise_tables(discover_tables(spark, args.data)).orderBy(
            "table_name"
        ),
        args,
    )
    return True


def profile(spark: SparkSession, args: Namespace) -> bool:
    """Profile each column of a table."""
    _show(inspect.profile(_read_table(spark, args)).orderBy("ordinal"), args)
    return True


def preview(spark: SparkSession, args: Namespace) -> bool:
    """Show the first rows of a table."""
    inspect.preview(_read_table(spark, args), args.limit, args.order_by).show(
        args.limit, truncate=60
    )
    return True


def export(spark: SparkSession, args: Namespace) -> bool:
    """Export a table as CSV to a new directory."""
    _export_or_show(_read_table(spark, args), args)
    return True


def sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a Spark SQL statement against the tables in a directory."""
    _export_or_show(
        inspect.run_sql(discover_tables(spark, args.data), args.statement), args
    )
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query on a data directory, or a report on a warehouse target."""
    _export_or_show(discover_queries()[args.name](spark, args.data), args)
    return True


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.target)


def _create_loader(spark: SparkSession, args: Namespace) -> Loader:
    return Loader(_open_warehouse(spark, args), budget=args.bad_record_budget)


def _open_inbox(spark: SparkSession, args: Namespace) -> CsvFolder:
    return CsvFolder(Location(spark, args.input), args.recursive)


def _read_raw(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.source:
        return read_snapshots(warehouse.spark, args.source, warehouse.target)
    table = raw_table(warehouse)
    if not table.location.exists():
        raise FileNotFoundError(f"nothing has been loaded into {table.location.path}")
    return table.scan()


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(args.pages).to(PAGES_SCHEMA)


def _read_categories(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.categories_file:
        return read_category_file(spark, args.categories_file)
    if args.category:
        return create_category_table(
            spark, [dict(zip(CATEGORY_KEY, pair)) for pair in args.category]
        )
    return None


def _read_table(spark: SparkSession, args: Namespace) -> DataFrame:
    available_tables = discover_tables(spark, args.data)
    if args.table not in available_tables:
        raise ValueError(
            f"no table {args.table!r}; there are {', '.join(available_tables)}"
        )
    return available_tables[args.table]


def _run_build(job: WarehouseBuild, args: Namespace) -> bool:
    if not args.tests:
        job.run()
        return True
    model_statuses = job.run_gated()
    _report_tests(job.warehouse, build_model_report(job, model_statuses), args)
    return set(model_statuses.values()) == {"pass"}


def _report_tests(
    warehouse: Warehouse, model_report: DataFrame, args: Namespace
) -> None:
    _show(
        get_test_results_table(warehouse)
        .read()
        .orderBy("status", "model", "column_name"),
        args,
    )
    _show(model_report, args)


def _build_from_warehouse(spark: SparkSession, args: Namespace) -> bool:
    warehouse = _open_warehouse(spark, args)
    return _run_build(WarehouseBuild(warehouse, raw_table(warehouse).scan()), args)


def _report_load(metrics: DataFrame, args: Namespace) -> bool:
    _show(
        metrics.orderBy(F.desc("files_failed"), F.desc("rows_processed"), "file_path"),
        args,
    )
    return not any_file_failed(metrics)


def _has_no_status(report: DataFrame, status: str) -> bool:
    return report.filter(F.col("status") == status).isEmpty()


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=80)


def _export_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        print(f"exported {inspect.export_csv(df, args.output)} rows to {args.output}")
    else:
        _show(df, args)
