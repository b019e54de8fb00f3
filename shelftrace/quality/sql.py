"""DuckDB SQL reference queries for the data quality rules and audits."""

from shelftrace.schemas import STAR_COLUMNS
from shelftrace.sql import DAY, SCRAPED_COLUMNS, SNAPSHOTS, day, hours_between

KEY = "product_id,scraped_at"
STAR_SUM = " + ".join(STAR_COLUMNS)
PRICE_COLUMNS = ["price_min", "price_max", "listing_price", "discount_pct"]
REVIEW_COLUMNS = ["rating", "reviews", *STAR_COLUMNS]
_UPPER_BOUNDS = {"discount_pct": 100, "rating": 5}
_FRESHNESS_STATUS = "CASE WHEN age_hours IS NULL OR age_hours > 50 THEN 'error' WHEN age_hours > 26 THEN 'warn' ELSE 'pass' END"


def failures(table: str, rule: str, column: str) -> str:
    """Build a query for the rows or keys of a table that violate a rule."""
    exceeds_upper_bound = (
        f"{column} > {_UPPER_BOUNDS[column]}" if column in _UPPER_BOUNDS else "false"
    )
    return {
        "not_null": f"SELECT * FROM {table} WHERE {column} IS NULL",
        "range": f"SELECT * FROM {table} WHERE {column} < 0 OR {exceeds_upper_bound}",
        "values": f"SELECT * FROM {table} WHERE {column} NOT IN (true, false)",
        "star_sum": f"SELECT * FROM {table} WHERE {STAR_SUM} > reviews",
        "relationships": f"SELECT * FROM {table} ANTI JOIN dim_products USING (product_id)",
        "unique": f"SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) > 1",
        "one_current": f"SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) FILTER (is_current) <> 1",
    }[rule]


def report(table: str, **columns_by_rule: list[str]) -> str:
    """Build a query for the failure count and status of each rule on a table."""
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS failures,
            CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({failures(table, rule, column)})"""
        for rule, columns in columns_by_rule.items()
        for column in columns
    )


def build_staging_report_sql(raw_table: str) -> str:
    """Build a query that runs the staging model's rules against a raw table."""
    return report(
        raw_table,
        unique=[KEY],
        not_null=[
            "product_id",
            "tsin",
            "title",
            "scraped_at",
            "_source_file",
            "_loaded_at",
        ],
        range=PRICE_COLUMNS + REVIEW_COLUMNS,
        values=["is_multi_offer", "in_stock", "is_preorder"],
    )


DQ_STAGING_REPORT = build_staging_report_sql("raw_products")

DQ_FAILING_ROWS = " UNION ALL ".join(
    f"""SELECT DISTINCT product_id, scraped_at, '{column}' AS column_name, '{rule}' AS rule,
        TRY_CAST({column} AS DOUBLE) AS bad_value, _source_file FROM ({failures("raw_products", rule, column)})"""
    for rule, columns in {
        "not_null": ["tsin", "title"],
        "range": PRICE_COLUMNS + REVIEW_COLUMNS,
    }.items()
    for column in columns
)

DQ_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, product_id, scraped_at, count(*) AS row_count,
        count(DISTINCT ({SCRAPED_COLUMNS})) AS variants, count(DISTINCT _source_file) AS files
    FROM {table} GROUP BY product_id, scraped_at HAVING count(*) > 1"""
    for table in ("raw_products", "dev_products", "staged_products")
)

DQ_ORPHAN_FACTS = """
SELECT product_id, count(*) AS orphan_rows, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM staged_products ANTI JOIN raw_products USING (product_id) GROUP BY product_id
"""

DQ_STAR_SUM = f"""
SELECT product_id, scraped_at, reviews, {STAR_SUM} AS star_sum FROM raw_products WHERE star_sum > reviews
"""

SOURCE_FRESHNESS = f"""
WITH newest AS (
    SELECT 'raw_products' AS table_name, max(scraped_at) AS last_scraped_at FROM raw_products
    UNION ALL SELECT 'dev_products', max(scraped_at) FROM dev_products
)
SELECT table_name, TIMESTAMPTZ '2026-04-27 00:00:00+00' + to_hours(hour) AS checked_at, last_scraped_at,
    {hours_between("last_scraped_at", "checked_at")} AS age_hours, {_FRESHNESS_STATUS} AS status
FROM (SELECT *, unnest(range(49)) AS hour FROM newest)
"""

CATEGORY_FRESHNESS = f"""
WITH crawled AS (
    SELECT department_slug, category_slug, max(scraped_at) AS last_scraped_at FROM raw_products
    WHERE department_slug IS NOT NULL AND category_slug IS NOT NULL GROUP BY 1, 2
),
listed AS (SELECT DISTINCT department_slug, category_slug, true AS is_listed FROM crawl_categories)
SELECT department_slug, category_slug, is_listed IS NOT NULL AS configured, last_scraped_at,
    {hours_between("last_scraped_at", "TIMESTAMPTZ '2026-04-27 00:00:00+00'")} AS age_hours, {_FRESHNESS_STATUS} AS status
FROM crawled FULL JOIN listed USING (department_slug, category_slug)
"""

CRAWL_VOLUME_DROPS = f"""
WITH seen AS (
    SELECT category_slug, {DAY} AS scrape_date, count(DISTINCT product_id) AS seen
    FROM raw_products WHERE category_slug IS NOT NULL GROUP BY 1, 2
),
calendar AS (
    SELECT category_slug, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS scrape_date
    FROM (
        SELECT category_slug, min(scrape_date) AS first_day, max(max(scrape_date)) OVER () AS last_day
        FROM seen GROUP BY category_slug
    )
)
SELECT category_slug, scrape_date, coalesce(seen, 0) AS products,
    CASE WHEN count(*) OVER week = 7 THEN (median(coalesce(seen, 0)) OVER week)::BIGINT END AS usual,
    coalesce(products < usual / 2, false) AS is_drop
FROM calendar LEFT JOIN seen USING (category_slug, scrape_date)
WINDOW week AS (PARTITION BY category_slug ORDER BY scrape_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

TARGET_DRIFT = f"""
WITH prod AS (SELECT product_id, scraped_at, struct_pack({SCRAPED_COLUMNS}) AS a FROM {SNAPSHOTS}),
dev AS (SELECT DISTINCT product_id, scraped_at, struct_pack({SCRAPED_COLUMNS}) AS b FROM dev_products)
SELECT {DAY} AS scrape_date, count(*) - count(b) AS only_prod, count(*) - count(a) AS only_dev,
    count(*) FILTER (a IS NOT DISTINCT FROM b) AS matching,
    count(a) FILTER (b IS NOT NULL AND a IS DISTINCT FROM b) AS differing
FROM prod FULL JOIN dev USING (product_id, scraped_at) GROUP BY 1
"""

FACT_ROWS_MISSED = f"""
SELECT product_id, scraped_at, _source_file, load_date,
    max(scraped_at) OVER (ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS high_water_mark,
    (load_date - {DAY})::INT AS days_late
FROM (SELECT *, {day("_loaded_at")} AS load_date FROM {SNAPSHOTS}) QUALIFY scraped_at <= high_water_mark
"""

_DISPLAYED_PRICE = r"TRY_CAST(replace(regexp_extract(pretty_price, '\d[\d,]*(\.\d+)?'), ',', '') AS DOUBLE)"
_DISCOUNT = "round_even((1 - price_min / listing_price) * 100, 1)"
_CONTRADICTIONS = {
    "lowest_above_highest": "price_min > price_max",
    "range_without_several_offers": "price_min < price_max AND NOT is_multi_offer",
    "displayed_price_differs": f"abs({_DISPLAYED_PRICE} - price_min) >= 1",
    "discount_differs": f"listing_price > 0 AND price_min <> 0 AND abs(discount_pct - {_DISCOUNT}) > 0.15",
}

DQ_PRICE_CONTRADICTIONS = " UNION ALL ".join(
    f"SELECT product_id, scraped_at, '{finding}' AS finding, price_min, _source_file FROM {SNAPSHOTS} WHERE {condition}"
    for finding, condition in _CONTRADICTIONS.items()
)

LOAD_DELAY_PROFILE = f"""
SELECT {DAY} AS scrape_date, ({day("_loaded_at")} - {DAY})::INT AS days_late, count(*) AS snapshots,
    sum(snapshots) OVER (PARTITION BY scrape_date ORDER BY days_late)
        / sum(snapshots) OVER (PARTITION BY scrape_date) AS complete_share
FROM {SNAPSHOTS} GROUP BY 1, 2
"""
