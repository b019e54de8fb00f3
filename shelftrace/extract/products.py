"""Extract product rows from the reachable pages of each crawl's page chain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.extract.chains import MAX_PAGES, parse_page_chains
from shelftrace.extract.pages import ITEM_FIELDS, explode_page_items
from shelftrace.functions.numbers import discount_pct
from shelftrace.functions.text import null_if_empty
from shelftrace.operators.sequences import SequenceWindow, previous
from shelftrace.schemas import SCRAPED_SCHEMA
from shelftrace.sources.scratch import materialize

SHOP_URL = "https://shop.example/"

_SCRAPED_FIELDS = [name for name in ITEM_FIELDS if name in SCRAPED_SCHEMA.names] + [
    "prices"
]
_ITEM_COUNTS = ["items", "non_products", "without_id", "repeats", "products"]


def product_url(shop_url: str = SHOP_URL) -> Column:
    """Build the product listing URL, or null if the slug or ID is missing."""
    return F.concat(
        F.lit(shop_url),
        null_if_empty("slug"),
        F.lit("/PLID"),
        F.col("product_id").cast("string"),
    )


def deduplicate_crawl_products(chained_pages: DataFrame) -> DataFrame:
    """Return one row per crawl and product ID, keeping the first occurrence on the pages read."""
    products = explode_page_items(chained_pages.filter("is_read")).filter(
        F.col("is_product") & F.col("product_id").isNotNull()
    )
    dedup_window = Window.partitionBy("crawl_id", "product_id").orderBy(
        "page_no", "item_no"
    )
    return (
        products.withColumn("sighting", F.row_number().over(dedup_window))
        .filter("sighting = 1")
        .drop("sighting")
    )


def extract_products(
    pages: DataFrame, max_pages: int = MAX_PAGES, shop_url: str = SHOP_URL
) -> DataFrame:
    """Return each crawl's products with ``crawl_id``, ``page_no`` and ``item_no``, followed by the scraped columns."""
    derived_columns = {
        "product_url": F.when(F.col("product_id") != 0, product_url(shop_url)),
        "price_min": F.array_min("prices"),
        "price_max": F.array_max("prices"),
        "discount_pct": discount_pct(F.array_min("prices"), F.col("listing_price")),
        "is_multi_offer": F.coalesce(F.array_size("prices") > 1, F.lit(False)),
    }
    products = deduplicate_crawl_products(
        parse_page_chains(pages, _SCRAPED_FIELDS, max_pages)
    ).withColumns(derived_columns)
    return products.select("crawl_id", "page_no", "item_no", *SCRAPED_SCHEMA.names)


def reconcile_item_counts(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count kept and dropped results per crawl, and compute the shortfall against the shop's reported total."""
    product_id = F.when(F.col("item.is_product"), F.col("item.product_id"))
    counts = (
        parse_page_chains(pages, ["product_id"], max_pages)
        .filter("is_read")
        .withColumn("item", F.explode_outer("items"))
        .groupBy("crawl_id")
        .agg(
            F.count("item").alias("items"),
            F.count_if(~F.col("item.is_product")).alias("non_products"),
            F.count_if(F.col("item.is_product") & product_id.isNull()).alias(
                "without_id"
            ),
            (F.count(product_id) - F.count_distinct(product_id)).alias("repeats"),
            F.count_distinct(product_id).alias("products"),
            F.max(F.when(F.col("page_no") == 1, F.col("announced"))).alias("expected"),
        )
    )
    crawls = pages.select("crawl_id").distinct()
    shortfall = F.col("expected") - F.least("expected", "products")
    return (
        crawls.join(counts, "crawl_id", "left")
        .fillna(0, _ITEM_COUNTS)
        .withColumn("shortfall", shortfall)
    )


def compute_rank_changes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Compute each product's search rank per crawl and the places gained since it last appeared in the category."""
    search_rank = F.row_number().over(
        Window.partitionBy("crawl_id").orderBy("page_no", "item_no")
    )
    ranks = materialize(
        deduplicate_crawl_products(
            parse_page_chains(pages, ["product_id"], max_pages)
        ).select(
            "crawl_id",
            "product_id",
            "category_slug",
            "scraped_at",
            search_rank.alias("search_rank"),
        )
    )
    history_window = SequenceWindow.fit(
        ranks, ["product_id", "category_slug"], ["scraped_at", "crawl_id"]
    )
    return history_window.scan(ranks, last=previous("search_rank")).select(
        *ranks.columns,
        F.col("last.search_rank").alias("previous_rank"),
        (F.col("last.search_rank") - F.col("search_rank")).alias("places_gained"),
    )
