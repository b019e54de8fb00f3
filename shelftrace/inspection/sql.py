"""DuckDB SQL equivalents of the inspection queries."""

from shelftrace.inspection.queries import DEPARTMENT_OVERVIEW
from shelftrace.models.sql import DIM_PRODUCTS, PRICE_MART, STG_PRODUCTS
from shelftrace.schemas import INPUT_TABLE_SCHEMAS, RAW_SCHEMA

TABLE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count FROM {name}"""
    for name in INPUT_TABLE_SCHEMAS
)

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {ordinal} AS ordinal, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count FROM raw_products"""
    for ordinal, field in enumerate(RAW_SCHEMA, start=1)
)

TABLE_PREVIEW = "SELECT * FROM raw_products ORDER BY product_id, scraped_at LIMIT 10"

_TEXT_COLUMNS = [
    field.name for field in RAW_SCHEMA if field.dataType.simpleString() == "string"
]

EXPORT_TABLE_CSV = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM raw_products
"""

ADHOC_SQL = f"""
WITH stg_products AS ({STG_PRODUCTS}), dim_products AS ({DIM_PRODUCTS}), price_mart AS ({PRICE_MART}),
    fct_price_snapshots AS (FROM stg_products), fct_review_snapshots AS (FROM stg_products),
    fct_stock_snapshots AS (FROM stg_products)
SELECT * FROM ({DEPARTMENT_OVERVIEW})
"""
