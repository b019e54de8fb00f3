"""DuckDB SQL for the expected contents of each streaming job's table after all input is processed."""

from shelftrace.extract.sql import EXTRACT_CRAWLS_TO_CSV, FIRST_SIGHTINGS
from shelftrace.load.sql import WITH_FILES
from shelftrace.models.sql import DIM_PRODUCTS
from shelftrace.schemas import SCRAPED_SCHEMA
from shelftrace.sql import (
    PRICED_SNAPSHOTS,
    SCRAPED_COLUMNS,
    SNAPSHOTS,
    TIMELINE_WINDOW,
    qualify_first_row,
    build_upsert_sql,
)

STREAM_CSV_INGEST = f"""{WITH_FILES}
SELECT {SCRAPED_COLUMNS}, file_path AS _source_file, arrived_at AS _loaded_at FROM accepted
{qualify_first_row("product_id, scraped_at", "arrived_at DESC, file_path DESC, record_no DESC")}
"""

_EMPTY_AS_NULL = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType.typeName() == "string"
        else field.name
    )
    for field in SCRAPED_SCHEMA
)

# Scraped columns of the extracted crawls after loading. File names and load times are omitted as they vary by run.
EXTRACTED_SNAPSHOTS = f"""
SELECT {_EMPTY_AS_NULL} FROM ({EXTRACT_CRAWLS_TO_CSV}) {qualify_first_row("product_id, scraped_at", "crawl_id DESC")}
"""

STREAM_PAGE_EXTRACT = FIRST_SIGHTINGS

STREAM_RAW_UPSERT = f"""
WITH rivals AS (
    SELECT *, false AS is_staged FROM raw_products SEMI JOIN staged_products USING (product_id, scraped_at)
    UNION ALL SELECT *, true FROM staged_products
),
winners AS (
    SELECT * EXCLUDE (is_staged) FROM rivals
    {qualify_first_row("product_id, scraped_at", "_loaded_at DESC, _source_file DESC, is_staged DESC")}
)
SELECT * FROM {build_upsert_sql("winners")}
"""

STREAM_DIM_PRODUCTS = DIM_PRODUCTS

STREAM_LATEST_STATE = f"""
SELECT product_id, min(scraped_at) OVER (PARTITION BY product_id) AS first_seen_at, scraped_at AS last_seen_at,
    title, category_slug, price_min, discount_pct, in_stock, rating, reviews
FROM raw_products {qualify_first_row("product_id")}
"""

STREAM_PRICE_DROP_ALERTS = f"""
SELECT product_id, scraped_at, lag(scraped_at) OVER timeline AS previous_at,
    lag(price_min) OVER timeline AS previous_price, price_min AS price,
    (1 - price / previous_price) * 100 AS drop_pct
FROM {PRICED_SNAPSHOTS} {TIMELINE_WINDOW} QUALIFY 10 * price <= 9 * previous_price
"""

STREAM_CATEGORY_WINDOWS = f"""
SELECT to_timestamp(epoch_us(scraped_at) // 21600000000 * 21600) AS window_start, category_slug,
    count(*) AS snapshots, count(*) FILTER (NOT in_stock) AS out_of_stock,
    count(*) FILTER (discount_pct > 0) AS discounted, min(price_min) FILTER (price_min > 0) AS min_price,
    avg(price_min) FILTER (price_min > 0) AS mean_price
FROM {SNAPSHOTS} GROUP BY 1, 2
"""
