"""DuckDB SQL equivalents of the end-to-end build and pipeline queries."""

from shelftrace.extract.sql import EXTRACT_CRAWLS_TO_CSV
from shelftrace.load.sql import LOADED_ROWS, build_loaded_rows_sql
from shelftrace.models.sql import DIM_PRODUCTS, build_dimension_sql, build_mart_sql
from shelftrace.quality.sql import (
    KEY,
    PRICE_COLUMNS,
    REVIEW_COLUMNS,
    STAR_SUM,
    failures,
    report,
    build_staging_report_sql,
)
from shelftrace.sql import (
    DAY,
    DEDUPLICATED_STAGED,
    day,
    qualify_first_row,
    build_upsert_sql,
)

_RAW_GRAIN_MODELS = [
    "stg_products",
    "fct_price_snapshots",
    "fct_review_snapshots",
    "fct_stock_snapshots",
    "price_mart",
]
_SOURCES = {"prod": "raw_products", "dev": "dev_products"}


def _build_append_sql(batch: str) -> str:
    return f"""(
        SELECT * FROM raw_products
        UNION ALL SELECT * FROM {batch} WHERE scraped_at > (SELECT max(scraped_at) FROM raw_products)
    )"""


def _build_model_tests_sql(raw: str) -> str:
    key_rules = {
        "unique": [KEY],
        "not_null": ["product_id", "scraped_at"],
        "relationships": ["product_id"],
    }
    reports = {
        "dim_products": report(
            "dim_products",
            unique=["product_id,valid_from", "product_key"],
            not_null=["product_key", "product_id", "title", "valid_from", "is_current"],
            one_current=["product_id"],
        ),
        "fct_price_snapshots": report(
            raw, **key_rules, range=PRICE_COLUMNS, values=["is_multi_offer"]
        ),
        "fct_review_snapshots": report(
            raw, **key_rules, range=REVIEW_COLUMNS, star_sum=["reviews"]
        ),
        "fct_stock_snapshots": report(
            raw, **key_rules, values=["in_stock", "is_preorder"]
        ),
        "price_mart": report(
            "price_mart",
            unique=[KEY],
            not_null=["product_id", "scraped_at", "title"],
            range=["price_min", "discount_pct"],
            values=["is_multi_offer"],
        ),
    }
    tests_sql = " UNION ALL ".join(
        f"SELECT '{model}' AS model, * FROM ({query})"
        for model, query in reports.items()
    )
    return f"WITH dim_products AS ({build_dimension_sql(raw)}), price_mart AS ({build_mart_sql(raw, raw)}) {tests_sql}"


def _build_two_gated_runs_sql(target: str, raw: str) -> str:
    runs_sql = " UNION ALL ".join(
        f"""SELECT {run_no} AS run_no, (SELECT sum(failures) FROM ({build_staging_report_sql(table)})) AS faults,
            (SELECT count(*) FROM {table}) AS raw_rows, (SELECT count(*) FROM ({build_dimension_sql(table)})) AS versions,
            (SELECT count(*) FROM {facts}) AS fact_rows,
            (SELECT count(*) FROM ({failures(facts, "star_sum", "reviews")})) AS excess_stars"""
        for run_no, table, facts in ((1, raw, raw), (2, "later_raw", "later_facts"))
    )
    return f"""(
    WITH loaded AS MATERIALIZED {build_loaded_rows_sql(target)}, later_raw AS MATERIALIZED {build_upsert_sql("loaded", raw)},
    first_run AS (SELECT max(failures) = 0 AS was_built FROM ({build_staging_report_sql(raw)})),
    later_facts AS (
        SELECT * FROM {raw} WHERE (FROM first_run)
        UNION ALL
        SELECT * FROM later_raw WHERE NOT (FROM first_run) OR scraped_at > (SELECT max(scraped_at) FROM {raw})
    ),
    models AS (
        SELECT run_no, model,
            CASE WHEN model = 'stg_products' THEN faults WHEN faults > 0 THEN NULL
                 WHEN model = 'fct_review_snapshots' THEN excess_stars ELSE 0 END::BIGINT AS failures,
            CASE WHEN model = 'stg_products' THEN raw_rows WHEN faults > 0 THEN NULL
                 WHEN model = 'dim_products' THEN versions ELSE fact_rows END AS written
        FROM (SELECT *, unnest({[*_RAW_GRAIN_MODELS, "dim_products"]}) AS model FROM ({runs_sql}))
    )
    SELECT '{target}' AS load_target, run_no, model,
        CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'skipped' END AS status, failures,
        coalesce(written, lag(written) OVER (PARTITION BY model ORDER BY run_no)) AS row_count
    FROM models
    )"""


WAREHOUSE_FULL_BUILD = f"""
SELECT model, model_date, count(*) AS row_count, count(DISTINCT product_id) AS products
FROM (
    SELECT unnest({_RAW_GRAIN_MODELS}) AS model, {DAY} AS model_date, product_id FROM raw_products
    UNION ALL SELECT 'dim_products', {day("valid_from")}, product_id FROM ({DIM_PRODUCTS})
)
GROUP BY model, model_date
"""

WAREHOUSE_GATED_BUILD = " UNION ALL ".join(f"""
    SELECT '{target}' AS load_target, model,
        CASE WHEN staging_fails THEN CASE WHEN model = 'stg_products' THEN 'fail' ELSE 'skipped' END
             WHEN stars_fail AND model = 'fct_review_snapshots' THEN 'fail' ELSE 'pass' END AS status,
        CASE WHEN status = 'skipped' THEN NULL WHEN model = 'dim_products' THEN versions ELSE raw_rows END AS row_count
    FROM (
        SELECT unnest({[*_RAW_GRAIN_MODELS, "dim_products"]}) AS model,
            (SELECT max(failures) > 0 FROM ({build_staging_report_sql(raw)})) AS staging_fails,
            EXISTS ({failures(raw, "star_sum", "reviews")}) AS stars_fail,
            (SELECT count(*) FROM ({build_dimension_sql(raw)})) AS versions, (SELECT count(*) FROM {raw}) AS raw_rows
    )""" for target, raw in _SOURCES.items())

WAREHOUSE_GATE_RESULTS = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS load_target, 'stg_products' AS model, * FROM ({build_staging_report_sql(raw)})
    UNION ALL
    SELECT '{target}', * FROM ({_build_model_tests_sql(raw)}) WHERE (SELECT max(failures) = 0 FROM ({build_staging_report_sql(raw)}))"""
    for target, raw in _SOURCES.items()
)

WAREHOUSE_INCREMENTAL_BUILD = build_mart_sql(
    _build_append_sql(DEDUPLICATED_STAGED), build_upsert_sql(DEDUPLICATED_STAGED)
)

LOAD_THEN_BUILD = f"""
WITH loaded AS {LOADED_ROWS},
prices AS (SELECT product_id, count(*) AS prices, max(scraped_at) AS last_mart_at FROM {_build_append_sql("loaded")} GROUP BY 1)
SELECT product_id, count(*) OVER (PARTITION BY product_id) AS versions, title, category_slug, valid_from,
    coalesce(prices, 0) AS mart_rows, last_mart_at
FROM ({build_dimension_sql(build_upsert_sql("loaded"))}) LEFT JOIN prices USING (product_id) QUALIFY is_current
"""

LOAD_THEN_GATED_BUILD = " UNION ALL ".join(
    _build_two_gated_runs_sql(target, raw) for target, raw in _SOURCES.items()
)

RAW_TABLE_REPAIR = f"""
WITH sound AS (
    SELECT DISTINCT * FROM raw_products
    WHERE (
        tsin IS NULL OR title IS NULL OR least({", ".join(PRICE_COLUMNS + REVIEW_COLUMNS)}) < 0
        OR discount_pct > 100 OR rating > 5 OR {STAR_SUM} > reviews
    ) IS NOT TRUE
),
days AS (
    SELECT {DAY} AS scrape_date, count(*) AS rows_before, count(DISTINCT ({KEY})) AS snapshots
    FROM raw_products GROUP BY 1
),
kept AS (SELECT {DAY} AS scrape_date, count(*) AS staying FROM sound GROUP BY 1),
started AS (SELECT {day("valid_from")} AS scrape_date, count(*) AS starts FROM ({build_dimension_sql("sound")}) GROUP BY 1)
SELECT scrape_date, rows_before, rows_before - snapshots AS copies_removed,
    snapshots - coalesce(staying, 0) AS quarantined, coalesce(staying, 0) AS rows_kept, coalesce(starts, 0) AS versions
FROM days LEFT JOIN kept USING (scrape_date) LEFT JOIN started USING (scrape_date)
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in ("title", "brand", "category_slug", "category_name", "department_name")
)

PAGES_TO_PRICE_MART = f"""
WITH loaded AS (
    SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({EXTRACT_CRAWLS_TO_CSV})
    {qualify_first_row("product_id, scraped_at", "crawl_id DESC")}
)
{build_mart_sql("loaded", "loaded")}
"""

DQ_MART_REPORT = _build_model_tests_sql("raw_products")
