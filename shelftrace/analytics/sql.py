"""DuckDB SQL equivalents of the analytics reports that have exact results."""

from shelftrace.schemas import STAR_COLUMNS
from shelftrace.sql import (
    DAY,
    PRICED_SNAPSHOTS,
    SNAPSHOTS,
    TIMELINE_WINDOW,
    WEEK,
    hours_between,
    qualify_first_row,
    runs,
)

_RUN_ORDER = "WINDOW in_order AS (PARTITION BY product_id ORDER BY run)"


def _daily_listings_sql(relation: str) -> str:
    return f"""(
        SELECT *, {DAY} AS scrape_date FROM {relation} WHERE category_slug IS NOT NULL
        {qualify_first_row("category_slug, scrape_date, product_id")}
    )"""


CATEGORY_DAILY_PRICES = f"""
WITH labelled AS (
    SELECT * REPLACE (first(category_slug) OVER (PARTITION BY product_id ORDER BY scraped_at DESC) AS category_slug),
        CASE WHEN price_min > 0 THEN price_min END AS price
    FROM {SNAPSHOTS}
)
SELECT category_slug, {DAY} AS scrape_date, count(*) AS snapshots, count(DISTINCT product_id) AS products,
    count(*) FILTER (is_multi_offer) AS multi_offer, count(*) FILTER (discount_pct > 0) AS discounted,
    min(price) AS min_price, median(price) AS median_price, avg(price) AS mean_price, max(price) AS max_price,
    avg(discount_pct) FILTER (discount_pct > 0) AS mean_discount_pct
FROM labelled GROUP BY 1, 2
"""

PRICE_ROLLUP = f"""
SELECT CASE grouping(department_slug, category_slug, brand)
        WHEN 0 THEN 'brand' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'total' END AS grain,
    department_slug, category_slug, brand, count(*) AS products, count(*) FILTER (in_stock) AS in_stock,
    count(*) FILTER (discount_pct > 0) AS discounted, min(price_min) FILTER (price_min > 0) AS min_price,
    avg(price_min) FILTER (price_min > 0) AS mean_price, max(price_min) FILTER (price_min > 0) AS max_price
FROM (SELECT * FROM raw_products {qualify_first_row("product_id")}) GROUP BY ROLLUP (department_slug, category_slug, brand)
"""

BRAND_PRICE_POSITION = f"""
WITH listed AS (SELECT * FROM {PRICED_SNAPSHOTS} WHERE category_slug IS NOT NULL {qualify_first_row("product_id")}),
whole AS (SELECT category_slug, count(*) AS all_products, median(price_min) AS usual FROM listed GROUP BY 1)
SELECT category_slug, nullif(lower(trim(brand, ' ')), '') AS brand_key, count(*) AS products,
    count(*) / all_products AS share, median(price_min) AS median_price, median(price_min) / usual AS price_ratio
FROM listed JOIN whole USING (category_slug) GROUP BY 1, 2, all_products, usual
"""

PRICE_CHANGE_EVENTS = f"""
SELECT product_id, scraped_at, lag(scraped_at) OVER timeline AS old_since, lag(price_min) OVER timeline AS old_price,
    price_min AS new_price, (new_price / old_price - 1) * 100 AS change_pct
FROM {runs(PRICED_SNAPSHOTS, "price_min")} WHERE starts_run = 1 {TIMELINE_WINDOW} QUALIFY old_price IS NOT NULL
"""

PRODUCT_PRICE_SUMMARY = f"""
SELECT product_id, count(*) AS snapshots, arg_min(price_min, scraped_at) AS first_price,
    arg_max(price_min, scraped_at) AS latest_price, min(price_min) AS low_price, max(price_min) AS high_price,
    first(scraped_at ORDER BY price_min, scraped_at) AS low_at,
    coalesce(sum(price_min * held) / sum(held), min(price_min)) AS weighted_price
FROM (SELECT *, epoch_us(lead(scraped_at) OVER timeline) - epoch_us(scraped_at) AS held FROM {PRICED_SNAPSHOTS} {TIMELINE_WINDOW})
GROUP BY product_id
"""

PRICE_OUTLIERS = f"""
SELECT product_id, scraped_at, price_min, median_price, price_min / median_price AS ratio, _source_file
FROM {PRICED_SNAPSHOTS} JOIN (
    SELECT product_id, median(price_min) AS median_price FROM {PRICED_SNAPSHOTS} GROUP BY 1 HAVING count(*) >= 5
) USING (product_id)
WHERE price_min >= 5 * median_price OR 5 * price_min <= median_price
"""

DAILY_PRICE_PANEL = f"""
WITH closes AS (SELECT *, {DAY} AS day FROM {PRICED_SNAPSHOTS} {qualify_first_row("product_id, day")}),
calendar AS (
    SELECT product_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS price_date
    FROM closes GROUP BY product_id
)
SELECT calendar.product_id, price_date, price_min AS price, scraped_at AS observed_at,
    (price_date - day)::INT AS days_stale
FROM calendar ASOF JOIN closes ON calendar.product_id = closes.product_id AND price_date >= day
"""

WINNING_OFFER_SWITCHES = f"""
WITH offered AS (
    SELECT *, lag(offer_id) OVER timeline <> offer_id AS is_switch, lag(price_min) OVER timeline AS old_price,
        count(*) OVER (PARTITION BY product_id, offer_id) AS wins
    FROM {SNAPSHOTS} WHERE offer_id IS NOT NULL {TIMELINE_WINDOW}
)
SELECT product_id, count(*) AS snapshots, count(DISTINCT offer_id) AS offers, count(*) FILTER (is_switch) AS switches,
    count(*) FILTER (is_switch AND old_price > 0 AND price_min > 0 AND price_min < old_price) AS undercuts,
    first(offer_id ORDER BY wins DESC, offer_id) AS top_offer_id, max(wins) / count(*) AS top_share
FROM offered GROUP BY product_id
"""

TOP_DISCOUNTS = f"""
SELECT category_slug, scrape_date, (row_number() OVER ranking)::INT AS place, product_id, title, price_min,
    listing_price, discount_pct
FROM {_daily_listings_sql(SNAPSHOTS)} WHERE in_stock AND price_min > 0 AND discount_pct > 0 AND discount_pct <= 100
WINDOW ranking AS (PARTITION BY category_slug, scrape_date ORDER BY discount_pct DESC, product_id)
QUALIFY place <= 10
"""

DOUBTFUL_DISCOUNTS = f"""
SELECT product_id, scraped_at, price_min, listing_price, min(price_min) OVER past AS prior_low,
    max(price_min) OVER past AS prior_high, price_min >= prior_low AS no_saving
FROM {PRICED_SNAPSHOTS}
WINDOW past AS (
    PARTITION BY product_id ORDER BY epoch_us(scraped_at) RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING
)
QUALIFY listing_price > price_min AND listing_price > prior_high
"""

PROMOTION_DEMAND_LIFT = f"""
WITH intervals AS (
    SELECT category_slug, product_id, coalesce(discount_pct > 0, false) AS is_promo,
        lead(reviews) OVER timeline - reviews AS gain,
        (epoch_us(lead(scraped_at) OVER timeline) - epoch_us(scraped_at)) / 86400e6 AS length
    FROM {SNAPSHOTS} {TIMELINE_WINDOW} QUALIFY in_stock AND reviews >= 0 AND gain >= 0
),
compared AS (
    SELECT category_slug, sum(gain) FILTER (is_promo) AS gain_on, sum(length) FILTER (is_promo) AS days_on,
        sum(gain) FILTER (NOT is_promo) AS gain_off, sum(length) FILTER (NOT is_promo) AS days_off,
        days_on / sum(length) AS share
    FROM intervals GROUP BY category_slug, product_id HAVING count(DISTINCT is_promo) = 2
)
SELECT category_slug, count(*) AS products, sum(gain_on)::BIGINT AS promo_gain, sum(days_on) AS promo_days,
    sum(gain_off)::BIGINT AS regular_gain, sum(days_off) AS regular_days,
    CASE WHEN regular_gain > 0 THEN sum(gain_on * (1 - share)) / sum(gain_off * share) END AS lift
FROM compared GROUP BY category_slug
"""

PROMOTION_SPELLS = f"""
WITH spells AS (
    SELECT product_id, run, min(scraped_at) AS started_at, count(*) AS snapshots,
        max(discount_pct) AS max_discount_pct, first(price_min ORDER BY scraped_at) AS opening,
        last(price_min ORDER BY scraped_at) AS closing
    FROM {runs(SNAPSHOTS, "coalesce(discount_pct > 0, false)")} GROUP BY product_id, run
)
SELECT product_id, started_at, lead(started_at) OVER in_order AS ended_at, snapshots, max_discount_pct,
    lag(closing) OVER in_order AS price_before, lead(opening) OVER in_order AS price_after
FROM spells {_RUN_ORDER} QUALIFY max_discount_pct > 0
"""

CATEGORY_PRICE_INDEX = f"""
WITH prices AS (
    SELECT *, dense_rank() OVER (PARTITION BY category_slug ORDER BY scrape_date) AS day_no
    FROM {_daily_listings_sql(PRICED_SNAPSHOTS)}
),
links AS (
    SELECT b.category_slug, b.scrape_date, count(a.product_id) AS matched,
        coalesce(exp(avg(ln(b.price_min / a.price_min))), 1) AS link
    FROM prices b LEFT JOIN prices a
        ON a.category_slug = b.category_slug AND a.product_id = b.product_id AND a.day_no = b.day_no - 1
    GROUP BY 1, 2
)
SELECT *, 100 * product(link) OVER (PARTITION BY category_slug ORDER BY scrape_date) AS price_index FROM links
"""

_KNOWN_STOCK_SNAPSHOTS = f"(SELECT * FROM {SNAPSHOTS} WHERE in_stock IS NOT NULL AND is_preorder IS NOT TRUE)"

STOCKOUT_SPELLS = f"""
WITH spells AS (
    SELECT product_id, run, in_stock, min(scraped_at) AS started_at, count(*) AS snapshots
    FROM {runs(_KNOWN_STOCK_SNAPSHOTS, "in_stock")} GROUP BY 1, 2, 3
)
SELECT product_id, started_at, lead(started_at) OVER in_order AS restocked_at, snapshots,
    {hours_between("started_at", "restocked_at")} AS hours_out, run > 1 AS start_known
FROM spells {_RUN_ORDER} QUALIFY NOT in_stock
"""

STOCK_STATUS_TRANSITIONS = f"""
WITH states AS (SELECT *, coalesce(nullif(lower(trim(stock_status, ' ')), ''), 'unknown') AS to_state FROM {SNAPSHOTS}),
moves AS (SELECT *, lag(to_state) OVER timeline AS from_state FROM states {TIMELINE_WINDOW})
SELECT department_slug, from_state, to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY department_slug, from_state) AS share
FROM moves WHERE from_state IS NOT NULL GROUP BY 1, 2, 3
"""

CATEGORY_AVAILABILITY = f"""
WITH days AS (
    SELECT category_slug, scrape_date, count(*) AS products, count(*) FILTER (in_stock) AS in_stock,
        count(*) FILTER (NOT in_stock) AS out_of_stock, count(*) FILTER (is_preorder) AS preorders
    FROM {_daily_listings_sql(SNAPSHOTS)} GROUP BY 1, 2
)
SELECT *, in_stock / nullif(in_stock + out_of_stock, 0) AS availability,
    sum(in_stock) OVER week / nullif(sum(in_stock + out_of_stock) OVER week, 0) AS availability_7d
FROM days
WINDOW week AS (PARTITION BY category_slug ORDER BY scrape_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

_STAR_GAINS = ", ".join(
    f"{name} - lag({name}) OVER timeline AS d{name[7]}" for name in STAR_COLUMNS
)

REVIEW_GROWTH_WEEKLY = f"""
WITH weeks AS (SELECT *, {WEEK} AS week_start FROM raw_products WHERE reviews >= 0 {qualify_first_row("product_id, week_start")}),
gains AS (SELECT *, reviews - lag(reviews) OVER timeline AS reviews_gained, {_STAR_GAINS} FROM weeks {TIMELINE_WINDOW})
SELECT product_id, week_start, reviews, rating, reviews_gained,
    CASE WHEN d1 >= 0 AND d2 >= 0 AND d3 >= 0 AND d4 >= 0 AND d5 >= 0
         THEN (d1 + 2 * d2 + 3 * d3 + 4 * d4 + 5 * d5) / nullif(d1 + d2 + d3 + d4 + d5, 0) END AS new_rating
FROM gains
"""

PRODUCT_SCORECARD = f"""
WITH cards AS (
    SELECT product_id, last(title ORDER BY scraped_at) AS title, last(brand ORDER BY scraped_at) AS brand,
        last(category_slug ORDER BY scraped_at) AS category_slug, count(DISTINCT {DAY}) AS days_seen,
        arg_max(price_min, scraped_at) FILTER (price_min > 0) AS latest_price,
        arg_max(rating, scraped_at) FILTER (rating BETWEEN 0 AND 5) AS latest_rating,
        avg(in_stock::INT) AS availability,
        arg_max(reviews, scraped_at) FILTER (reviews >= 0) - arg_min(reviews, scraped_at) FILTER (reviews >= 0)
            AS reviews_gained
    FROM {SNAPSHOTS} GROUP BY product_id
)
SELECT *, CASE WHEN category_slug IS NOT NULL AND latest_price IS NOT NULL
    THEN (rank() OVER (PARTITION BY category_slug ORDER BY latest_price NULLS LAST) - 1)
        / count(latest_price) OVER (PARTITION BY category_slug) END AS cheaper_share
FROM cards
"""

ASSORTMENT_CHURN = f"""
WITH listings AS (
    SELECT DISTINCT category_slug, product_id, {WEEK} AS week_start,
        dense_rank() OVER (PARTITION BY category_slug ORDER BY week_start) AS week_no
    FROM raw_products WHERE category_slug IS NOT NULL
),
gaps AS (
    SELECT *, week_no - lag(week_no) OVER weeks AS since, lead(week_no) OVER weeks - week_no AS until
    FROM listings WINDOW weeks AS (PARTITION BY category_slug, product_id ORDER BY week_no)
)
SELECT category_slug, week_start, count(*) AS listed, count(*) FILTER (since IS NULL) AS added,
    count(*) FILTER (since = 1) AS retained, count(*) FILTER (since > 1) AS returned,
    lag(count(*) FILTER (until IS DISTINCT FROM 1), 1, 0) OVER (PARTITION BY category_slug ORDER BY week_start)
        AS dropped
FROM gaps GROUP BY 1, 2
"""

CATEGORY_OVERLAP = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category_slug) AS products
    FROM (SELECT DISTINCT category_slug, product_id FROM raw_products)
)
SELECT a.category_slug AS category_a, b.category_slug AS category_b, a.products AS products_a,
    b.products AS products_b, count(*) AS shared, shared / (products_a + products_b - shared) AS jaccard
FROM members a JOIN members b ON a.product_id = b.product_id AND a.category_slug < b.category_slug
GROUP BY 1, 2, 3, 4
"""

SIMILAR_LISTING_PAIRS = f"""
WITH titled AS (
    SELECT *, list_distinct([lower(word) FOR word IN regexp_extract_all(title, '[A-Za-z0-9]+')]) AS words
    FROM raw_products WHERE title IS NOT NULL AND category_slug IS NOT NULL {qualify_first_row("product_id")}
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.category_slug,
        a.price_min AS price_a, b.price_min AS price_b, len(list_distinct(a.words || b.words)) AS either,
        len(a.words) + len(b.words) - either AS shared
    FROM titled a JOIN titled b ON a.category_slug = b.category_slug AND a.product_id < b.product_id
)
SELECT product_a, product_b, category_slug, shared / either AS similarity, price_a, price_b
FROM pairs WHERE either > 0 AND 10 * shared >= 7 * either
"""

RELISTED_PRODUCT_FAMILIES = """
WITH RECURSIVE marks AS (SELECT DISTINCT product_id, tsin, offer_id FROM raw_products),
links AS (
    SELECT a.product_id, b.product_id AS other FROM marks a JOIN marks b USING (tsin)
    UNION SELECT a.product_id, b.product_id FROM marks a JOIN marks b USING (offer_id)
),
kin AS (
    SELECT product_id, product_id AS member FROM marks
    UNION SELECT kin.product_id, other FROM kin JOIN links ON links.product_id = member
),
last_seen AS (SELECT product_id AS member, max(scraped_at) AS seen_at FROM raw_products GROUP BY 1)
SELECT product_id, min(member) AS family_id, count(*) AS family_size,
    last(member ORDER BY seen_at, member) AS current_product_id
FROM kin JOIN last_seen USING (member) GROUP BY product_id
"""
