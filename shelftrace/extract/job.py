"""The extraction job: reads raw pages, writes one CSV folder per crawl, and reports results per category."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelftrace.extract.chains import MAX_PAGES, audit_chains
from shelftrace.extract.pages import parse_pages
from shelftrace.extract.products import SHOP_URL, extract_products
from shelftrace.functions.text import safe_folder_name
from shelftrace.functions.times import utc_day, utc_stamp
from shelftrace.operators.skew import broadcast_if_small
from shelftrace.schemas import CATEGORY_KEY, SCRAPED_SCHEMA, build_schema
from shelftrace.session import lowered
from shelftrace.sources.csv_output import append_csv_per_group, read_csv
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import materialize

_PARTITION_COLUMNS = ["day", "category", "crawl"]
_OUTPUT_SCHEMA = build_schema(
    *SCRAPED_SCHEMA, **dict.fromkeys(_PARTITION_COLUMNS, StringType())
)
# Stored pages decompress to about 25x their size, so Spark's default partition size would give a few long tasks.
_BYTES_PER_TASK = 8 * 2**20


def extract_to_csv(
    pages: DataFrame,
    output_path: str,
    categories: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Write the crawls of the given categories (all by default) to CSV and return their product rows.

    Output is partitioned as ``day=<UTC day>/category=<short name>/crawl=<yyyyMMdd_HHmmss>_<crawl_id>/``. The write
    is idempotent: existing rows are skipped, so a rerun adds nothing and a crawl with late-arriving pages gets a
    second file. Only the day partitions of the input pages are listed for this check.
    """
    with _use_small_partitions(pages.sparkSession):
        # Page chain parsing already partitions by crawl, so this repartition adds no extra shuffle.
        products = materialize(
            extract_products(
                _filter_by_categories(pages, categories), max_pages, shop_url
            ).repartition("crawl_id")
        )
    crawl_label = F.format_string("%s_%d", utc_stamp("scraped_at"), "crawl_id")
    partition_exprs = {
        "day": utc_day().cast("string"),
        "category": safe_folder_name(F.col("category_slug")),
        "crawl": crawl_label,
    }
    output_rows = products.withColumns(partition_exprs)
    new_rows = _exclude_written_rows(output_rows, output_path)
    sort_columns = ["page_no", "item_no"]
    append_csv_per_group(
        new_rows.select(*_OUTPUT_SCHEMA.names, *sort_columns),
        output_path,
        _PARTITION_COLUMNS,
        sort_columns,
        grouped=new_rows is output_rows,
    )
    return products.select("crawl_id", *SCRAPED_SCHEMA.names)


def list_day_folders(df: DataFrame, output: Location) -> list[str]:
    """List the existing output partition folders for the crawl days in ``df``."""
    if not output.exists():
        return []
    names = (f"day={day}" for day in list_crawl_days(df))
    return [name for name in names if (output / name).exists()]


def list_day_folders_since(start_date: date, output: Location) -> list[str]:
    """List the day partition folders on or after ``start_date``. The output folder must exist."""
    if not output.exists():
        raise FileNotFoundError(f"no such folder: {output.path}")
    return sorted(
        folder.name
        for folder in output.glob("day=*")
        if folder.name >= f"day={start_date}"
    )


def list_crawl_days(df: DataFrame) -> list[date]:
    """Return the distinct UTC crawl days in ``df`` in ascending order."""
    return sorted(df.agg(F.collect_set(utc_day())).first()[0])


def crawled_on(day: date) -> Column:
    """Return a predicate for rows crawled on a UTC day, as a range that can be pushed down to the Parquet scan."""
    start = datetime.combine(day, time.min, UTC)
    return (F.col("scraped_at") >= start) & (
        F.col("scraped_at") < start + timedelta(days=1)
    )


def crawl_warnings(
    pages: DataFrame,
    products: DataFrame,
    categories: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Report each incomplete crawl's end reason, rows written, and count of unextracted products on valid pages.

    ``products`` is the result of ``extract_to_csv`` for the same categories. Hitting the page limit or a cursor loop
    is a 'warning'; a missing or invalid page is an 'error'. Only incomplete crawls' pages are scanned for products.
    """
    with _use_small_partitions(pages.sparkSession):
        incomplete_crawls = materialize(
            audit_chains(_filter_by_categories(pages, categories), max_pages).filter(
                F.col("end_reason") != "complete"
            )
        )
    incomplete_ids = broadcast_if_small(
        incomplete_crawls.select("crawl_id"), at_most=incomplete_crawls.count()
    )
    crawl_columns = ["crawl_id", "department_slug", "category_slug", "scraped_at"]
    landed_counts = (
        parse_pages(pages.join(incomplete_ids, "crawl_id", "left_semi"), ["product_id"])
        .withColumn("item", F.explode_outer("items"))
        .groupBy(*crawl_columns)
        .agg(
            F.count_distinct(
                F.when(F.col("item.is_product"), F.col("item.product_id"))
            ).alias("landed")
        )
    )
    written_counts = (
        products.join(incomplete_ids, "crawl_id", "left_semi")
        .groupBy("crawl_id")
        .count()
    )
    rows_written = F.coalesce("count", F.lit(0))
    severity = F.when(
        F.col("end_reason").isin("page_cap", "cursor_repeated"), "warning"
    ).otherwise("error")
    return (
        incomplete_crawls.join(landed_counts, "crawl_id")
        .join(written_counts, "crawl_id", "left")
        .select(
            *crawl_columns,
            "end_reason",
            severity.alias("severity"),
            "pages_read",
            rows_written.alias("rows_written"),
            (F.col("landed") - rows_written).alias("products_left"),
        )
    )


def crawl_id_from_path(file_path: Column | str) -> Column:
    """Extract the crawl ID from the path of a file written by ``extract_to_csv``."""
    return F.regexp_extract(file_path, r"crawl=\d+_\d+_(-?\d+)/", 1).try_cast("long")


def category_report(
    pages: DataFrame, categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Count crawls and rows per run (a UTC day with pages) and configured category; FAILED means no crawl.

    ``products`` holds the extracted rows; only the slug columns and ``scraped_at`` are read.
    """
    group_columns = [utc_day().alias("run_date"), *CATEGORY_KEY]
    crawl_counts = pages.groupBy(*group_columns).agg(
        F.count_distinct("crawl_id").alias("crawls")
    )
    written_counts = products.groupBy(*group_columns).agg(
        F.count("*").alias("rows_written")
    )
    run_dates = pages.agg(F.collect_set(utc_day())).scalar()
    expected_runs = (
        _deduplicate_categories(categories)
        .withColumn("dates", run_dates)
        .withColumn("run_date", F.explode("dates"))
    )
    join_keys = ["run_date", *CATEGORY_KEY]
    return (
        expected_runs.select(*join_keys, "display_name")
        .join(crawl_counts.join(written_counts, join_keys, "left"), join_keys, "left")
        .fillna(0, ["crawls", "rows_written"])
        .withColumn("status", F.when(F.col("crawls") > 0, "OK").otherwise("FAILED"))
    )


def run_totals(report: DataFrame) -> DataFrame:
    """Aggregate a ``category_report`` per run: successful categories, configured categories and rows written."""
    return report.groupBy("run_date").agg(
        F.count_if(F.col("status") == "OK").alias("succeeded"),
        F.count("*").alias("configured"),
        F.sum("rows_written").alias("rows_written"),
    )


@contextmanager
def _use_small_partitions(spark: SparkSession) -> Iterator[None]:
    with (
        lowered(spark, "spark.sql.files.maxPartitionBytes", _BYTES_PER_TASK),
        lowered(spark, "spark.sql.files.openCostInBytes", _BYTES_PER_TASK // 32),
        lowered(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            2 * _BYTES_PER_TASK,
        ),
    ):
        yield


def _exclude_written_rows(df: DataFrame, output_path: str) -> DataFrame:
    spark = df.sparkSession
    if not (day_folders := list_day_folders(df, Location(spark, output_path))):
        return df
    return df.join(
        read_csv(spark, output_path, _OUTPUT_SCHEMA, day_folders),
        ["crawl", "product_id"],
        "left_anti",
    )


def _filter_by_categories(pages: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Filter pages by category. Broadcasting the list avoids shuffling each category's bodies to a single task."""
    if categories is None:
        return pages
    return pages.join(
        broadcast_if_small(
            _deduplicate_categories(categories), at_most=categories.count()
        ),
        CATEGORY_KEY,
        "left_semi",
    )


def _deduplicate_categories(categories: DataFrame) -> DataFrame:
    if categories.isEmpty():
        raise ValueError("the category list is empty")
    display_name = F.coalesce(F.min("display_name"), "category_slug")
    return categories.groupBy(*CATEGORY_KEY).agg(display_name.alias("display_name"))
