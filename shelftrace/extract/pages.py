"""Parse raw responses from the shop's search API against the expected schema."""

import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.functions.text import null_if_empty
from shelftrace.schemas import build_schema

PAGE_KEY = ["crawl_id", "page_no"]

# Maps each field to its JSON path (relative to a search result's "product_views" object) and data type.
ITEM_FIELDS = {
    "product_id": ("core.id", LongType()),
    "title": ("core.title", StringType()),
    "brand": ("core.brand", StringType()),
    "slug": ("core.slug", StringType()),
    "tsin": ("buybox_summary.tsin", LongType()),
    "offer_id": ("buybox_summary.product_id", LongType()),
    "prices": ("buybox_summary.prices", ArrayType(DoubleType())),
    "listing_price": ("buybox_summary.listing_price", DoubleType()),
    "pretty_price": ("buybox_summary.pretty_price", StringType()),
    "is_preorder": ("buybox_summary.is_preorder", BooleanType()),
    "in_stock": ("stock_availability_summary.is_in_stock", BooleanType()),
    "stock_status": ("stock_availability_summary.status", StringType()),
    "depots": (
        "stock_availability_summary.distribution_centres",
        ArrayType(StringType()),
    ),
    "rating": ("review_summary.star_rating", DoubleType()),
    "reviews": ("review_summary.review_count", LongType()),
    **{
        f"rating_{stars}_star": (
            f"review_summary.distribution.num_{stars}_star_ratings",
            LongType(),
        )
        for stars in range(1, 6)
    },
    "images": ("gallery.images", ArrayType(StringType())),
    "badges": (
        "badges.entries",
        ArrayType(build_schema(type=StringType(), value=StringType())),
    ),
    "impressions": (
        "enhanced_ecommerce_impression.ecommerce.impressions",
        ArrayType(build_schema(price_cents=LongType())),
    ),
}

# Randomized so that it cannot collide with a key in a response body.
SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unexpected",
}


def parse_pages(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Replace each page's body with parsed columns. Only the requested ``ITEM_FIELDS`` are parsed for each item.

    ``verdict`` is 'sound' for a valid page and the failure reason otherwise. ``items``, ``next_cursor``,
    ``announced`` (the result count reported by the shop) and the two display names are null for invalid pages.
    """
    parsed_pages = _with_parsed_document(pages, _page_schema(fields))
    products_section = F.col("document.sections.products")
    verdict = (
        F.when(F.col("body").isNull(), "no_response")
        .when(F.col("document").isNull(), "invalid_json")
        .when(
            products_section["results"].isNull() | products_section["paging"].isNull(),
            "bad_shape",
        )
        .otherwise("sound")
    )
    parsed_columns = {
        "items": F.transform(
            products_section["results"], lambda item: _flatten_item(item, fields)
        ),
        "next_cursor": null_if_empty(products_section["paging"]["next_is_after"]),
        "announced": products_section["paging"]["total_num_found"],
        "department_name": _breadcrumb("Type"),
        "category_name": _breadcrumb("Category"),
    }
    is_valid = F.col("verdict") == "sound"
    return (
        parsed_pages.withColumn("verdict", verdict)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in parsed_columns.items()}
        )
        .drop("body", "document")
    )


def parse_distinct_pages(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse and deduplicate pages. Parsing first avoids shuffling the raw bodies."""
    return parse_pages(pages, fields).dropDuplicates(PAGE_KEY)


def explode_page_items(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per search result, with a 1-based ``item_no``, ``is_product``, ``has_details`` and its fields."""
    exploded = parsed_pages.select("*", F.posexplode("items").alias("at", "item"))
    return exploded.select("*", (F.col("at") + 1).alias("item_no"), "item.*").drop(
        "items", "at", "item"
    )


def wrap_with_sentinel(body: Column) -> Column:
    """Wrap the body in a JSON array under ``SENTINEL_KEY``, followed by a sentinel object with the same key.

    The sentinel is the second element if and only if the body is a single JSON value. Without the wrapper,
    Spark's JSON parsers would ignore any trailing content after the first value.
    """
    return F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['), body, F.lit(f',{{"{SENTINEL_KEY}":true}}]}}')
    )


def _page_schema(fields: Sequence[str]) -> StructType:
    details_schema = StructType()
    for path, data_type in (ITEM_FIELDS[name] for name in fields):
        *parents, leaf = path.split(".")
        reduce(_nested_struct, parents, details_schema).add(leaf, data_type)
    breadcrumb_schema = build_schema(
        breadcrumb=build_schema(filter_name=StringType(), display_value=StringType())
    )
    products_schema = build_schema(
        results=ArrayType(
            build_schema(type=StringType(), product_views=details_schema)
        ),
        paging=build_schema(next_is_after=StringType(), total_num_found=LongType()),
    )
    return build_schema(
        sections=build_schema(
            products=products_schema,
            breadcrumbs=build_schema(results=ArrayType(breadcrumb_schema)),
        )
    )


def _nested_struct(parent: StructType, name: str) -> StructType:
    if name not in parent.names:
        parent.add(name, StructType())
    return parent[name].dataType


def _with_parsed_document(pages: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``document`` column, which is null unless the body is exactly one JSON object.

    The rare body that the faster ``from_json`` marks as corrupt is reparsed as a variant, which distinguishes
    malformed JSON from a field type mismatch.
    """
    element_schema = build_schema(*schema, **{SENTINEL_KEY: BooleanType()})
    envelope_schema = build_schema(
        **{SENTINEL_KEY: ArrayType(element_schema)}, unexpected=StringType()
    )
    wrapped_json = wrap_with_sentinel(F.col("body"))
    variant_fallback = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$", envelope_schema.simpleString()
    )
    parsed_elements = F.when(
        F.col("_fast.unexpected").isNull(), F.col("_fast")
    ).otherwise(variant_fallback)[SENTINEL_KEY]
    is_single_value = F.get("_best", 1)[SENTINEL_KEY] & (F.size("_best") == 2)
    return (
        pages.withColumn(
            "_fast",
            evaluate_once(
                F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("_best", evaluate_once(parsed_elements))
        .withColumn("document", F.when(is_single_value, F.get("_best", 0)))
        .drop("_fast", "_best")
    )


def _flatten_item(item: Column, fields: Sequence[str]) -> Column:
    details = item["product_views"]
    return F.struct(
        item["type"].eqNullSafe("product_views").alias("is_product"),
        details.isNotNull().alias("has_details"),
        *(
            reduce(
                lambda column, key: column[key],
                ITEM_FIELDS[name][0].split("."),
                details,
            ).alias(name)
            for name in fields
        ),
    )


def _breadcrumb(filter_name: str) -> Column:
    """Return the display value of the page's last breadcrumb matching ``filter_name``."""
    breadcrumbs = F.col("document.sections.breadcrumbs.results.breadcrumb")
    matches = F.filter(
        breadcrumbs, lambda breadcrumb: breadcrumb["filter_name"] == filter_name
    )
    return F.try_element_at(matches, F.lit(-1))["display_value"]
