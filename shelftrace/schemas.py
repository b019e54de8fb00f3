"""Explicit schemas for the input tables. Types are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from the given fields, followed by one field per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


STAR_COLUMNS = [f"rating_{stars}_star" for stars in range(1, 6)]

# One product snapshot from one crawl, in the column order of the CSV files.
SCRAPED_SCHEMA = build_schema(
    product_id=LongType(),
    tsin=LongType(),
    offer_id=LongType(),
    title=StringType(),
    brand=StringType(),
    slug=StringType(),
    product_url=StringType(),
    department_slug=StringType(),
    category_slug=StringType(),
    department_name=StringType(),
    category_name=StringType(),
    price_min=DoubleType(),
    price_max=DoubleType(),
    listing_price=DoubleType(),
    pretty_price=StringType(),
    discount_pct=DoubleType(),
    is_multi_offer=BooleanType(),
    in_stock=BooleanType(),
    stock_status=StringType(),
    is_preorder=BooleanType(),
    rating=DoubleType(),
    reviews=LongType(),
    **dict.fromkeys(STAR_COLUMNS, LongType()),
    scraped_at=TimestampType(),
)

SNAPSHOT_KEY = ["product_id", "scraped_at"]

RAW_SCHEMA = build_schema(
    *SCRAPED_SCHEMA, _source_file=StringType(), _loaded_at=TimestampType()
)


def get_raw_schema(*columns: str) -> StructType:
    """Return the raw table's schema restricted to the given columns."""
    return build_schema(*(RAW_SCHEMA[column] for column in columns))


PAGES_SCHEMA = build_schema(
    crawl_id=LongType(),
    department_slug=StringType(),
    category_slug=StringType(),
    scraped_at=TimestampType(),
    page_no=IntegerType(),
    page_cursor=StringType(),
    body=StringType(),
)

FILES_SCHEMA = build_schema(
    file_path=StringType(), arrived_at=TimestampType(), csv_text=StringType()
)

LEDGER_SCHEMA = build_schema(
    source_file=StringType(),
    load_target=StringType(),
    load_status=StringType(),
    chunks_completed=ArrayType(IntegerType()),
    staging_table=StringType(),
    rows_inserted=LongType(),
    rows_failed=LongType(),
    updated_at=TimestampType(),
    last_error=StringType(),
)

CATEGORIES_SCHEMA = build_schema(
    category_slug=StringType(), department_slug=StringType(), display_name=StringType()
)

CATEGORY_KEY = ["department_slug", "category_slug"]

CATEGORY_LINES_SCHEMA = build_schema(
    list_name=StringType(), line_no=IntegerType(), line_text=StringType()
)

INPUT_TABLE_SCHEMAS = {
    "raw_products": RAW_SCHEMA,
    "dev_products": RAW_SCHEMA,
    "staged_products": RAW_SCHEMA,
    "crawl_pages": PAGES_SCHEMA,
    "scrape_files": FILES_SCHEMA,
    "load_ledger": LEDGER_SCHEMA,
    "crawl_categories": CATEGORIES_SCHEMA,
    "category_lines": CATEGORY_LINES_SCHEMA,
}
