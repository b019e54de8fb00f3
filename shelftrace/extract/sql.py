"""DuckDB SQL equivalents of the extraction queries."""

from shelftrace.extract.structure import PAGING_KEYWORDS
from shelftrace.sql import DAY, qualify_first_row

_PAGE_CTES = """
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM (SELECT DISTINCT * FROM crawl_pages)
),
judged AS (
    SELECT *,
        CASE WHEN body IS NULL THEN 'no_response'
             WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
             WHEN json_type(doc, '$.sections.products.results') = 'ARRAY'
              AND json_type(doc, '$.sections.products.paging') = 'OBJECT' THEN 'sound'
             ELSE 'bad_shape' END AS verdict
    FROM documents
),
sound AS (
    SELECT crawl_id, department_slug, category_slug, scraped_at, page_no, page_cursor,
        json_extract(doc, '$.sections.products.results[*]') AS results,
        json_extract(doc, '$.sections.breadcrumbs.results[*].breadcrumb') AS crumbs,
        nullif(doc ->> '$.sections.products.paging.next_is_after', '') AS next_cursor,
        (doc ->> '$.sections.products.paging.total_num_found')::BIGINT AS announced
    FROM judged WHERE verdict = 'sound'
),
first_pages AS (
    SELECT crawl_id, category_slug, scraped_at, announced,
        [c FOR c IN crumbs IF (c ->> 'filter_name') = 'Type'][-1] ->> 'display_value' AS department_name,
        [c FOR c IN crumbs IF (c ->> 'filter_name') = 'Category'][-1] ->> 'display_value' AS category_name
    FROM sound WHERE page_no = 1
),
all_items AS (
    SELECT * EXCLUDE (item), coalesce((item ->> 'type') = 'product_views', false) AS is_product,
        item -> 'product_views' AS details, (item ->> '$.product_views.core.id')::BIGINT AS product_id
    FROM (
        SELECT crawl_id, department_slug, category_slug, scraped_at, page_no,
            unnest(results) AS item, generate_subscripts(results, 1)::INT AS item_no
        FROM sound
    )
),
pages_read AS (
    SELECT crawl_id, page_no, next_cursor, []::VARCHAR[] AS earlier, false AS is_break
    FROM sound WHERE page_no = 1
    UNION ALL
    SELECT s.crawl_id, s.page_no, s.next_cursor, list_append(r.earlier, r.next_cursor),
        s.page_cursor IS DISTINCT FROM r.next_cursor
    FROM pages_read r JOIN sound s ON s.crawl_id = r.crawl_id AND s.page_no = r.page_no + 1
    WHERE r.page_no < 200 AND r.next_cursor IS NOT NULL AND NOT list_contains(r.earlier, r.next_cursor)
),
items_read AS (SELECT * FROM all_items SEMI JOIN pages_read USING (crawl_id, page_no)),
sightings AS (
    SELECT *, (details -> '$.buybox_summary.prices')::DOUBLE[] AS prices
    FROM items_read WHERE is_product AND product_id IS NOT NULL
"""
_WITH_PAGES = f"WITH RECURSIVE {_PAGE_CTES} {qualify_first_row('crawl_id, product_id', 'page_no, item_no')})"

_STAR_COUNTS = ", ".join(
    f"(details ->> '$.review_summary.distribution.num_{stars}_star_ratings')::BIGINT AS rating_{stars}_star"
    for stars in range(1, 6)
)

EXTRACT_CRAWLS_TO_CSV = f"""{_WITH_PAGES}
SELECT crawl_id, product_id,
    (details ->> '$.buybox_summary.tsin')::BIGINT AS tsin,
    (details ->> '$.buybox_summary.product_id')::BIGINT AS offer_id,
    details ->> '$.core.title' AS title, details ->> '$.core.brand' AS brand, details ->> '$.core.slug' AS slug,
    'https://shop.example/' || nullif(slug, '') || '/PLID' || nullif(product_id, 0) AS product_url,
    department_slug, s.category_slug, department_name, category_name,
    list_min(prices) AS price_min, list_max(prices) AS price_max,
    (details ->> '$.buybox_summary.listing_price')::DOUBLE AS listing_price,
    details ->> '$.buybox_summary.pretty_price' AS pretty_price,
    CASE WHEN listing_price > 0 AND price_min <> 0
         THEN round_even((1 - price_min / listing_price) * 100, 1) END AS discount_pct,
    coalesce(len(prices) > 1, false) AS is_multi_offer,
    (details ->> '$.stock_availability_summary.is_in_stock')::BOOLEAN AS in_stock,
    details ->> '$.stock_availability_summary.status' AS stock_status,
    (details ->> '$.buybox_summary.is_preorder')::BOOLEAN AS is_preorder,
    (details ->> '$.review_summary.star_rating')::DOUBLE AS rating,
    (details ->> '$.review_summary.review_count')::BIGINT AS reviews,
    {_STAR_COUNTS}, s.scraped_at
FROM sightings s JOIN first_pages USING (crawl_id)
"""

FIRST_SIGHTINGS = f"""{_WITH_PAGES}
SELECT crawl_id, product_id, page_no, item_no, category_slug, scraped_at,
    details ->> '$.core.title' AS title, list_min(prices) AS price_min,
    (details ->> '$.stock_availability_summary.is_in_stock')::BOOLEAN AS in_stock
FROM sightings
"""

EXTRACT_RUN_SUMMARY = f"""{_WITH_PAGES},
crawls AS (SELECT DISTINCT crawl_id, department_slug, category_slug, {DAY} AS run_date FROM crawl_pages),
due AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM crawls)) AS run_date, *
    FROM (
        SELECT department_slug, category_slug, coalesce(min(display_name), category_slug) AS display_name
        FROM crawl_categories GROUP BY department_slug, category_slug
    )
)
SELECT due.*, count(DISTINCT crawls.crawl_id) AS crawls, count(product_id) AS rows_written,
    CASE WHEN count(crawls.crawl_id) > 0 THEN 'OK' ELSE 'FAILED' END AS status
FROM due LEFT JOIN crawls USING (run_date, department_slug, category_slug) LEFT JOIN sightings USING (crawl_id)
GROUP BY 1, 2, 3, 4
"""

EXTRACT_RUN_TOTALS = f"""
SELECT run_date, count(*) FILTER (status = 'OK') AS succeeded, count(*) AS configured,
    sum(rows_written)::BIGINT AS rows_written
FROM ({EXTRACT_RUN_SUMMARY}) GROUP BY run_date
"""

QUICK_LISTING_EXPORT = f"""{_WITH_PAGES}
SELECT category_slug, product_id, details ->> '$.core.title' AS title, details ->> '$.core.brand' AS brand,
    details ->> '$.buybox_summary.pretty_price' AS pretty_price,
    (details ->> '$.review_summary.star_rating')::DOUBLE AS rating,
    (details ->> '$.review_summary.review_count')::BIGINT AS reviews,
    'https://shop.example/' || nullif(details ->> '$.core.slug', '') || '/PLID' || product_id AS product_url
FROM all_items WHERE json_type(details) = 'OBJECT'
{qualify_first_row("category_slug, product_id", "scraped_at, crawl_id, page_no, item_no")}
"""

PAGE_SCAN = f"""{_WITH_PAGES}
SELECT crawl_id, page_no, verdict, len(results)::INT AS items,
    len([item FOR item IN results IF (item ->> 'type') = 'product_views'])::INT AS product_items, next_cursor
FROM judged LEFT JOIN sound USING (crawl_id, page_no)
"""

PAGE_CHAIN_AUDIT = f"""{_WITH_PAGES},
landed AS (SELECT crawl_id, list(page_no) AS numbers FROM judged GROUP BY crawl_id),
ends AS (
    SELECT *, sum(is_break::INT) OVER (PARTITION BY crawl_id) AS breaks
    FROM pages_read {qualify_first_row("crawl_id", "page_no DESC")}
)
SELECT crawl_id, len(numbers)::INT AS pages_landed, coalesce(page_no, 0) AS pages_read,
    CASE WHEN page_no IS NOT NULL AND next_cursor IS NULL THEN 'complete'
         WHEN list_contains(earlier, next_cursor) THEN 'cursor_repeated'
         WHEN page_no = 200 THEN 'page_cap'
         WHEN list_contains(numbers, coalesce(page_no, 0) + 1) THEN 'bad_page'
         ELSE 'missing_page' END AS end_reason,
    coalesce(breaks, 0)::INT AS cursor_breaks
FROM landed LEFT JOIN ends USING (crawl_id)
"""

EXTRACT_CRAWL_WARNINGS = f"""{_WITH_PAGES},
crawls AS (
    SELECT DISTINCT crawl_id, department_slug, category_slug, scraped_at
    FROM crawl_pages SEMI JOIN crawl_categories USING (department_slug, category_slug)
),
unwritten AS (SELECT * FROM all_items ANTI JOIN sightings USING (crawl_id, product_id) WHERE is_product)
SELECT crawls.*, end_reason,
    CASE WHEN end_reason IN ('page_cap', 'cursor_repeated') THEN 'warning' ELSE 'error' END AS severity, pages_read,
    (SELECT count(*) FROM sightings WHERE crawl_id = crawls.crawl_id) AS rows_written,
    (SELECT count(DISTINCT product_id) FROM unwritten WHERE crawl_id = crawls.crawl_id) AS products_left
FROM crawls JOIN ({PAGE_CHAIN_AUDIT}) USING (crawl_id) WHERE end_reason <> 'complete'
"""

CURSOR_CHAIN_WALK = f"""{_WITH_PAGES},
sizes AS (SELECT crawl_id, count(*) AS pages FROM judged GROUP BY crawl_id),
walk AS (
    SELECT crawl_id, page_no, 1 AS step FROM judged WHERE page_cursor IS NULL
    UNION
    SELECT p.crawl_id, p.page_no, step + 1
    FROM walk JOIN sound USING (crawl_id, page_no) JOIN sizes USING (crawl_id)
        JOIN judged p ON p.crawl_id = walk.crawl_id AND p.page_cursor = sound.next_cursor
    WHERE step < pages
)
SELECT crawl_id, page_no, min(step) AS step, coalesce(min(step) = page_no, false) AS in_order
FROM judged LEFT JOIN walk USING (crawl_id, page_no) GROUP BY crawl_id, page_no
"""

CRAWL_FILE_NAMES = f"""{_WITH_PAGES},
stems AS (
    SELECT *, replace(lower(coalesce(nullif(category_name, ''), category_slug)), '''', '') AS stem FROM first_pages
)
SELECT crawl_id, department_name, category_name,
    trim(regexp_replace(stem, '[^a-z0-9]+', '_', 'g'), '_')
        || strftime(make_timestamp(epoch_us(scraped_at)), '_%Y%m%d_%H%M%S.csv') AS file_name,
    count(*) OVER (PARTITION BY file_name) > 1 AS name_collides
FROM stems
"""

CRAWL_ITEM_ACCOUNTING = f"""{_WITH_PAGES},
counted AS (
    SELECT crawl_id, count(item_no) AS items, count(*) FILTER (NOT is_product) AS non_products,
        count(*) FILTER (is_product AND product_id IS NULL) AS without_id,
        count(product_id) FILTER (is_product) - count(DISTINCT product_id) FILTER (is_product) AS repeats,
        count(DISTINCT product_id) FILTER (is_product) AS products
    FROM (SELECT DISTINCT crawl_id FROM crawl_pages) LEFT JOIN items_read USING (crawl_id) GROUP BY crawl_id
)
SELECT counted.*, announced AS expected,
    CASE WHEN announced > products THEN announced - products WHEN announced IS NOT NULL THEN 0 END AS shortfall
FROM counted LEFT JOIN first_pages USING (crawl_id)
"""

SEARCH_RANK_MOVES = f"""{_WITH_PAGES},
ranks AS (
    SELECT crawl_id, product_id, category_slug, scraped_at,
        (row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, item_no))::INT AS search_rank
    FROM sightings
)
SELECT *, lag(search_rank) OVER appearances AS previous_rank, previous_rank - search_rank AS places_gained
FROM ranks WINDOW appearances AS (PARTITION BY product_id, category_slug ORDER BY scraped_at, crawl_id)
"""

PAGE_ITEM_EXTRAS = f"""{_WITH_PAGES}
SELECT crawl_id, page_no, item_no, product_id,
    details ->> '$.badges.entries[0].type' AS badge_type, details ->> '$.badges.entries[0].value' AS badge_value,
    details ->> '$.gallery.images[0]' AS first_image,
    coalesce(json_array_length(details, '$.gallery.images'), 0)::INT AS images,
    coalesce(json_array_length(details, '$.stock_availability_summary.distribution_centres'), 0)::INT AS depots
FROM all_items WHERE is_product
"""

IMPRESSION_PRICES_FROM_CENTS = f"""{_WITH_PAGES},
tracked AS (
    SELECT *, json_extract(details, '$.enhanced_ecommerce_impression.ecommerce.impressions[*]') AS impressions
    FROM all_items WHERE is_product
)
SELECT *, (price_cents * 0.01)::DECIMAL(16, 2) AS amount
FROM (
    SELECT crawl_id, page_no, item_no, generate_subscripts(impressions, 1)::INT AS impression_no, product_id,
        (unnest(impressions) ->> 'price_cents')::BIGINT AS price_cents
    FROM tracked
)
"""

_JSON_NODES = rf"""{_WITH_PAGES},
nodes AS (
    SELECT crawl_id, page_no, node.key, node.type, 'root' || replace(substr(node.fullkey, 2), '"', '') AS place
    FROM judged, LATERAL json_tree(doc) AS node
    WHERE verdict IN ('sound', 'bad_shape') AND node.parent IS NOT NULL
)"""

PAGE_JSON_PATHS = rf"""{_JSON_NODES}
SELECT regexp_replace(place, '\[\d+\]', '[]', 'g') AS path,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
         ELSE lower(type) END AS json_type,
    count(*) AS occurrences, count(DISTINCT (crawl_id, page_no)) AS pages
FROM nodes GROUP BY 1, 2
"""

PAGE_PAGING_KEYS = rf"""{_JSON_NODES}
SELECT place AS path, keyword, count(DISTINCT (crawl_id, page_no)) AS pages
FROM (
    SELECT *, unnest({list(PAGING_KEYWORDS)}) AS keyword
    FROM nodes WHERE NOT regexp_matches(place, '\[[1-9]|\]\[|\]$')
)
WHERE contains(lower(key), lower(keyword)) GROUP BY 1, 2
"""

CATEGORY_LIST_PARSE = r"""
WITH split AS (
    SELECT *, [
        regexp_replace(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END,
                       '^\s+|\s+$', '', 'g')
        FOR cell IN regexp_extract_all(line_text || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS stripped
    FROM category_lines
),
kept AS (SELECT *, [cell FOR cell IN stripped IF cell <> ''] AS cells FROM split)
SELECT list_name, line_no, CASE WHEN len(cells) = 2 THEN cells[1] END AS department_slug,
    CASE WHEN len(cells) = 2 THEN cells[2] END AS category_slug, len(cells) = 2 AS line_valid,
    bool_and(len(cells) = 2) OVER (PARTITION BY list_name) AS list_usable
FROM kept WHERE cells[1] NOT LIKE '#%'
"""
