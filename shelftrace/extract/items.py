"""Page-level and item-level views of search results. Each page is validated independently of the cursor chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.extract.pages import (
    PAGE_KEY,
    parse_distinct_pages,
    explode_page_items,
    parse_pages,
)
from shelftrace.extract.products import SHOP_URL, product_url
from shelftrace.functions.numbers import cents_to_amount
from shelftrace.functions.text import null_if_empty, slugify
from shelftrace.functions.times import utc_stamp
from shelftrace.operators.picks import get_first_per_group
from shelftrace.operators.sequences import SequenceWindow, aggregate_sequence
from shelftrace.sources.scratch import materialize


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each page's validation status and, if valid, its item count, product count and next cursor."""
    validated = parse_pages(pages).select(
        *PAGE_KEY,
        "verdict",
        F.array_size("items").alias("items"),
        F.array_size(F.filter("items", lambda item: item["is_product"])).alias(
            "product_items"
        ),
        "next_cursor",
    )
    return validated.distinct()


def derive_file_names(pages: DataFrame) -> DataFrame:
    """Return the display names, file name and file name collision flag for each crawl with a valid first page."""
    stem = slugify(F.coalesce(null_if_empty("category_name"), "category_slug"))
    file_name = F.format_string("%s_%s.csv", stem, utc_stamp("scraped_at"))
    crawl_files = materialize(
        parse_pages(pages.filter(F.col("page_no") == 1))
        .filter(F.col("verdict") == "sound")
        .select(
            "crawl_id", "department_name", "category_name", file_name.alias("file_name")
        )
        .distinct()
    )
    with_counts = SequenceWindow.fit(crawl_files, ["file_name"], ["crawl_id"]).scan(
        crawl_files, crawls=aggregate_sequence(F.sum, F.lit(1))
    )
    return with_counts.select(
        *crawl_files.columns, (F.col("crawls") > 1).alias("name_collides")
    )


def extract_item_extras(pages: DataFrame) -> DataFrame:
    """Return the first badge, first image, image count and depot count for each product result."""
    items = explode_page_items(
        parse_distinct_pages(pages, ["product_id", "badges", "images", "depots"])
    )
    return items.filter("is_product").select(
        *PAGE_KEY,
        "item_no",
        "product_id",
        F.get("badges", 0)["type"].alias("badge_type"),
        F.get("badges", 0)["value"].alias("badge_value"),
        F.get("images", 0).alias("first_image"),
        *(
            F.coalesce(F.array_size(name), F.lit(0)).alias(name)
            for name in ("images", "depots")
        ),
    )


def extract_impression_prices(pages: DataFrame) -> DataFrame:
    """Return one row per tracking impression of a product result, with its price in cents and as an exact amount."""
    items = explode_page_items(
        parse_distinct_pages(pages, ["product_id", "impressions"])
    ).filter("is_product")
    return items.select(
        "*", F.posexplode("impressions").alias("at", "impression")
    ).select(
        *PAGE_KEY,
        "item_no",
        (F.col("at") + 1).alias("impression_no"),
        "product_id",
        "impression.price_cents",
        cents_to_amount(F.col("impression.price_cents")).alias("amount"),
    )


def extract_quick_listing(pages: DataFrame, shop_url: str = SHOP_URL) -> DataFrame:
    """Return the first result with product details for each category and product ID.

    Sponsored results are included. Null product IDs form a single group within each category.
    """
    output_cols = ["product_id", "title", "brand", "pretty_price", "rating", "reviews"]
    order_cols = ["scraped_at", *PAGE_KEY, "item_no"]
    items = explode_page_items(parse_pages(pages, [*output_cols, "slug"])).filter(
        "has_details"
    )
    first_items = get_first_per_group(
        items.select("category_slug", *output_cols, "slug", *order_cols),
        ["category_slug", "product_id"],
        *order_cols,
    )
    return first_items.select(
        "category_slug", *output_cols, product_url(shop_url).alias("product_url")
    )
