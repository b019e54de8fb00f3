"""DuckDB SQL definitions of the models."""

from shelftrace.schemas import STAR_COLUMNS
from shelftrace.sql import (
    DAY,
    SNAPSHOTS,
    DEDUPLICATED_STAGED,
    TIMELINE_WINDOW,
    cast_to_decimals,
    qualify_first_row,
    runs,
    build_upsert_sql,
)

_IDENTITY_COLUMNS = "title, brand, slug, product_url"
_CATEGORY_COLUMNS = "department_slug, category_slug, department_name, category_name"
_TRACKED_COLUMNS = f"{_IDENTITY_COLUMNS}, {_CATEGORY_COLUMNS}"
_PRICE_CASTS = cast_to_decimals("price_min", "price_max", "listing_price")
_COUNT_CASTS = ", ".join(
    f"{name}::INT AS {name}" for name in ["reviews", *STAR_COLUMNS]
)
_PRICE_FACT_COLUMNS = f"product_id, scraped_at, {_PRICE_CASTS}, pretty_price, {cast_to_decimals('discount_pct')}, is_multi_offer"


def _build_hash_sql(*expressions: str) -> str:
    lengths = [f"coalesce(strlen({expr}::VARCHAR), -1)" for expr in expressions]
    return f"md5(concat_ws(':', {', '.join([*lengths, *expressions])}))"


def _build_validity_sql(versions_sql: str) -> str:
    return f"""
    SELECT {_build_hash_sql("product_id", "epoch_us(valid_from)")} AS product_key, product_id, tsin, offer_id,
        {_TRACKED_COLUMNS}, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current
    FROM ({versions_sql})
    """


def build_dimension_sql(raw_table: str) -> str:
    """Return the query that builds the product dimension from a raw table."""
    return _build_validity_sql(f"""
        SELECT product_id, min(tsin) AS tsin, min(offer_id) AS offer_id, {_TRACKED_COLUMNS}, min(scraped_at) AS valid_from
        FROM {runs(f"(SELECT DISTINCT * FROM {raw_table})", _TRACKED_COLUMNS)} GROUP BY product_id, run, {_TRACKED_COLUMNS}
    """)


def build_mart_sql(price_table: str, raw_table: str) -> str:
    """Return the price mart query, which enriches price facts with product attributes from a raw table."""
    return f"""
    SELECT product_id, title, brand, category_slug, category_name, department_name, scraped_at,
        {DAY} AS scrape_date, {_PRICE_CASTS}, {cast_to_decimals("discount_pct")}, is_multi_offer
    FROM (SELECT * EXCLUDE ({_TRACKED_COLUMNS}) FROM {price_table})
        JOIN (SELECT product_id, {_TRACKED_COLUMNS} FROM {raw_table} {qualify_first_row("product_id")}) USING (product_id)
    """


STG_PRODUCTS = f"SELECT * REPLACE ({_PRICE_CASTS}, {cast_to_decimals('discount_pct', 'rating')}, {_COUNT_CASTS}) FROM raw_products"

DIM_PRODUCTS = build_dimension_sql("raw_products")

DIM_PRODUCTS_INCREMENTAL = build_dimension_sql(build_upsert_sql(DEDUPLICATED_STAGED))

DIM_PRODUCTS_IDENTITY_ONLY = _build_validity_sql(f"""
    SELECT *, min(scraped_at) OVER (PARTITION BY product_id, run) AS valid_from
    FROM {runs(SNAPSHOTS, _IDENTITY_COLUMNS)} {qualify_first_row("product_id, run")}
""")

PRODUCT_CHANGE_FLAGS = f"""
SELECT product_id, scraped_at, {_build_hash_sql(*_TRACKED_COLUMNS.split(", "))} AS product_hash, starts_run AS is_change,
    run AS version_number
FROM {runs(SNAPSHOTS, _TRACKED_COLUMNS)}
"""

_CHANGED = ", ".join(
    f"CASE WHEN lag({name}) OVER timeline IS DISTINCT FROM {name} THEN '{name}' END"
    for name in _TRACKED_COLUMNS.split(", ")
)

VERSION_CHANGE_CAUSES = f"""
SELECT changed_columns, count(*) AS versions, count(DISTINCT product_id) AS products
FROM (
    SELECT product_id, concat_ws(',', {_CHANGED}) AS changed_columns
    FROM {SNAPSHOTS} {TIMELINE_WINDOW} QUALIFY row_number() OVER timeline > 1
)
WHERE changed_columns <> '' GROUP BY changed_columns
"""

_AFTER_TWO_BUILDS = """(
    WITH first_build AS (SELECT * FROM raw_products WHERE _loaded_at < TIMESTAMPTZ '2026-04-20 00:00:00+00')
    SELECT * FROM first_build
    UNION ALL SELECT * FROM raw_products WHERE scraped_at > (SELECT max(scraped_at) FROM first_build)
)"""

FCT_PRICE_SNAPSHOTS = f"SELECT {_PRICE_FACT_COLUMNS} FROM {_AFTER_TWO_BUILDS}"

FCT_REVIEW_SNAPSHOTS = f"SELECT product_id, {cast_to_decimals('rating')}, {_COUNT_CASTS}, scraped_at FROM {_AFTER_TWO_BUILDS}"

FCT_STOCK_SNAPSHOTS = f"SELECT product_id, in_stock, stock_status, is_preorder, scraped_at FROM {_AFTER_TWO_BUILDS}"

FCT_PRICE_LATE_MERGE = f"""
SELECT {_PRICE_FACT_COLUMNS}, 'kept' AS arrival FROM {SNAPSHOTS} ANTI JOIN staged_products USING (product_id, scraped_at)
UNION ALL
SELECT {_PRICE_FACT_COLUMNS}, 'replaced' FROM {DEDUPLICATED_STAGED} SEMI JOIN raw_products USING (product_id, scraped_at)
UNION ALL
SELECT {_PRICE_FACT_COLUMNS}, CASE WHEN scraped_at <= (SELECT max(scraped_at) FROM raw_products) THEN 'late' ELSE 'new' END
FROM {DEDUPLICATED_STAGED} ANTI JOIN raw_products USING (product_id, scraped_at)
"""

PRICE_MART = build_mart_sql("raw_products", "raw_products")

PRICE_POINT_IN_TIME = f"""
SELECT s.product_id, scraped_at, product_key, valid_from, valid_to, d.tsin, d.title, d.brand, d.category_slug,
    {cast_to_decimals("price_min", "discount_pct")}
FROM {SNAPSHOTS} s ASOF JOIN ({DIM_PRODUCTS}) d ON s.product_id = d.product_id AND scraped_at >= valid_from
"""
