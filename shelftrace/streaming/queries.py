"""Run the streaming jobs over the tables in a data directory until all available files are processed.

Each job writes to a scratch warehouse and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.extract.job import list_crawl_days, crawled_on, extract_to_csv
from shelftrace.load.raw import raw_table
from shelftrace.models.dimension import read_dimension
from shelftrace.schemas import INPUT_TABLE_SCHEMAS
from shelftrace.sources.datasets import read_snapshots, read_table, get_table_path
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import new_folder
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming import history, ingest, monitors, pages
from shelftrace.streaming.runner import StreamJob, parquet_stream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest CSV files into the raw table as they arrive, each exactly once."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_table(
        warehouse, read_table(spark, data_dir, "scrape_files"), files_per_batch
    )
    return raw_table(warehouse).read()


def stream_extracted_crawls(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Extract crawled pages to CSV one day at a time, ingesting each day's output into the raw table."""
    warehouse = Warehouse.scratch(spark)
    pages_df = read_table(spark, data_dir, "crawl_pages")
    output_dir = Location(spark, new_folder(spark, "crawls"))
    for day in list_crawl_days(pages_df):
        extract_to_csv(pages_df.filter(crawled_on(day)), output_dir.path)
        ingest.ingest_extracted(
            warehouse, output_dir, since=day, files_per_batch=files_per_batch
        )
    return raw_table(warehouse).read()


def stream_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products from search pages as they arrive, even when a crawl's pages are out of order."""
    return pages.sightings_table(
        _run(spark, pages.PAGE_EXTRACT, data_dir, "crawl_pages")
    ).read()


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into the raw table. An older load never overwrites a newer one."""
    warehouse = Warehouse.scratch(spark)
    raw_table(warehouse).add(read_snapshots(spark, data_dir))
    ingest.RAW_UPSERT.run(
        warehouse, _read_input_stream(spark, data_dir, "staged_products")
    )
    return raw_table(warehouse).read()


def stream_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 product dimension from a stream of snapshots, including late-arriving ones."""
    return read_dimension(
        _run(spark, history.DIMENSION_UPDATES, data_dir, "raw_products")
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each product's latest price, stock and rating."""
    return monitors.latest_state_table(
        _run(spark, monitors.LATEST_STATE, data_dir, "raw_products")
    ).read()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a price drops by at least 10%, and retract it if a late snapshot invalidates it."""
    return history.alerts_table(
        _run(spark, history.PRICE_DROP_ALERTS, data_dir, "raw_products")
    ).read()


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshot counts, stock and prices per category in six-hour tumbling event-time windows."""
    return monitors.windows_table(
        _run(spark, monitors.CATEGORY_WINDOWS, data_dir, "raw_products")
    ).read()


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return parquet_stream(
        spark, get_table_path(data_dir, table_name), INPUT_TABLE_SCHEMAS[table_name]
    )


def _run(
    spark: SparkSession, job: StreamJob, data_dir: str, table_name: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    job.run(warehouse, _read_input_stream(spark, data_dir, table_name))
    return warehouse
