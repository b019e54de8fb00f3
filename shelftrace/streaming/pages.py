"""Extract products from search pages that may arrive out of order.

Each page is parsed on arrival and buffered in a table. Its products are written once all earlier pages of the
same crawl have arrived. Later pages cannot change them, so both tables are append-only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from shelftrace.extract.chains import MAX_PAGES, mark_chains
from shelftrace.extract.pages import PAGE_KEY, parse_pages
from shelftrace.extract.products import deduplicate_crawl_products
from shelftrace.operators.merge import insert_missing
from shelftrace.schemas import get_raw_schema, build_schema
from shelftrace.sources.scratch import staging_area
from shelftrace.sources.tables import BY_SCRAPE_DATE, Table
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.runner import StreamJob

_SIGHTINGS_SCHEMA = build_schema(
    *build_schema(
        crawl_id=LongType(),
        product_id=LongType(),
        page_no=IntegerType(),
        item_no=IntegerType(),
    ),
    *get_raw_schema("category_slug", "scraped_at", "title", "price_min", "in_stock"),
)


def sightings_table(warehouse: Warehouse) -> Table:
    """Return the table of each product's first occurrence per crawl, with its position, title, price and stock."""
    return warehouse.table("product_sightings", _SIGHTINGS_SCHEMA, BY_SCRAPE_DATE)


def _parse_page_stream(pages: DataFrame) -> DataFrame:
    in_range_df = pages.filter(F.col("page_no").between(1, MAX_PAGES))
    return parse_pages(in_range_df, ["product_id", "title", "prices", "in_stock"])


def _extract_batch(warehouse: Warehouse, parsed_df: DataFrame) -> None:
    pages_table = warehouse.table(
        "parsed_pages", parsed_df.schema.toNullable(), BY_SCRAPE_DATE
    )
    with staging_area(warehouse.spark) as stage:
        batch_df = stage(parsed_df)
        partitions = insert_missing(pages_table, batch_df, PAGE_KEY)
        crawl_pages_df = pages_table.read(partitions).join(
            batch_df.select("crawl_id").distinct(), "crawl_id", "left_semi"
        )
        products_df = deduplicate_crawl_products(
            mark_chains(crawl_pages_df.repartition("crawl_id"))
        )
        sightings_df = stage(
            products_df.withColumn("price_min", F.array_min("prices")).to(
                _SIGHTINGS_SCHEMA
            )
        )
        insert_missing(
            sightings_table(warehouse), sightings_df, ["crawl_id", "product_id"]
        )


PAGE_EXTRACT = StreamJob("page_extract", _parse_page_stream, _extract_batch)
