"""Extraction jobs and crawl audits that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.extract import items, job, products, structure
from shelftrace.extract.categories import parse_category_lines
from shelftrace.extract.chains import audit_chains, parse_page_chains
from shelftrace.extract.cursors import walk_cursors
from shelftrace.functions.text import safe_folder_name
from shelftrace.sources.csv_output import write_csv
from shelftrace.sources.datasets import read_table
from shelftrace.sources.scratch import materialize, new_folder


def extract_crawls_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product rows from raw search pages and write each crawl to CSV."""
    return job.extract_to_csv(_read_pages(spark, data_dir), new_folder(spark, "crawls"))


def extract_crawl_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the configured categories and report each incomplete crawl with its unextracted product count."""
    pages = _read_pages(spark, data_dir)
    categories = read_table(spark, data_dir, "crawl_categories")
    return job.crawl_warnings(
        pages,
        job.extract_to_csv(pages, new_folder(spark, "crawls"), categories),
        categories,
    )


def extract_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (OK or FAILED) and row count of each configured category per daily run."""
    pages = _read_pages(spark, data_dir)
    extracted_products = products.deduplicate_crawl_products(
        parse_page_chains(pages, ["product_id"])
    )
    return job.category_report(
        pages, read_table(spark, data_dir, "crawl_categories"), extracted_products
    )


def extract_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful categories, configured categories and extracted rows per daily run."""
    return job.run_totals(extract_run_summary(spark, data_dir))


def quick_listing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a short product list per category to CSV, keeping the first occurrence of each product ID."""
    listing = materialize(items.extract_quick_listing(_read_pages(spark, data_dir)))
    by_category = listing.withColumn(
        "category", safe_folder_name(F.col("category_slug"))
    ).hint("rebalance", "category")
    write_csv(by_category, new_folder(spark, "listing"), ["category"])
    return listing


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw pages and report the failure reason for each invalid page."""
    return items.validate_pages(_read_pages(spark, data_dir))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages of each crawl could be read and why pagination ended."""
    return audit_chains(_read_pages(spark, data_dir))


def cursor_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each crawl's pages by following their cursors to detect misnumbered and unreachable pages."""
    return walk_cursors(_read_pages(spark, data_dir))


def crawl_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each crawl's file name from its category and timestamp, and flag name collisions."""
    return items.derive_file_names(_read_pages(spark, data_dir))


def crawl_item_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl's search result and product counts with the total reported by the shop."""
    return products.reconcile_item_counts(_read_pages(spark, data_dir))


def search_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's search rank within its category across crawls."""
    return products.compute_rank_changes(_read_pages(spark, data_dir))


def page_item_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first badge, first image and depot count from each product result."""
    return items.extract_item_extras(_read_pages(spark, data_dir))


def impression_prices_from_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices in the pages' tracking data from cents to exact decimal amounts."""
    return items.extract_impression_prices(_read_pages(spark, data_dir))


def page_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path in the raw JSON with its types and occurrence counts."""
    return structure.profile_json_paths(_read_pages(spark, data_dir))


def page_paging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the raw JSON for keys that look like pagination fields."""
    return structure.find_matching_keys(_read_pages(spark, data_dir))


def paging_field_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample value and its page for each candidate pagination field, to distinguish cursors from counters."""
    return structure.sample_matching_keys(_read_pages(spark, data_dir))


def category_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually maintained category lists and flag the lines that make a list invalid."""
    return parse_category_lines(read_table(spark, data_dir, "category_lines"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")
