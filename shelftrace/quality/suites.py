"""Data quality rule suites for each model."""

from shelftrace.models.dimension import DIMENSION
from shelftrace.models.facts import PRICE_FACT, REVIEW_FACT, STOCK_FACT
from shelftrace.models.mart import MART
from shelftrace.models.staging import STAGING_VIEW
from shelftrace.quality.rules import (
    Rule,
    in_range,
    foreign_key,
    not_null,
    one_current_version,
    stars_within_reviews,
    is_boolean,
    unique,
)
from shelftrace.schemas import SNAPSHOT_KEY, STAR_COLUMNS

_SNAPSHOT_KEY_RULES = [unique(*SNAPSHOT_KEY), *not_null(*SNAPSHOT_KEY)]
_FACT_RULES = [*_SNAPSHOT_KEY_RULES, foreign_key(DIMENSION, "product_id")]
_DISCOUNT_RANGE_RULES = in_range("discount_pct", high=100)
_PRICE_RANGE_RULES = [
    *in_range("price_min", "price_max", "listing_price"),
    *_DISCOUNT_RANGE_RULES,
]
_REVIEW_RANGE_RULES = [*in_range("rating", high=5), *in_range("reviews", *STAR_COLUMNS)]

SUITES: dict[str, list[Rule]] = {
    STAGING_VIEW: [
        *_SNAPSHOT_KEY_RULES,
        *not_null("tsin", "title", "_source_file", "_loaded_at"),
        *_PRICE_RANGE_RULES,
        *_REVIEW_RANGE_RULES,
        *is_boolean("is_multi_offer", "in_stock", "is_preorder"),
    ],
    DIMENSION: [
        unique("product_id", "valid_from"),
        unique("product_key"),
        *not_null("product_key", "product_id", "title", "valid_from", "is_current"),
        one_current_version(),
    ],
    PRICE_FACT: [*_FACT_RULES, *_PRICE_RANGE_RULES, *is_boolean("is_multi_offer")],
    REVIEW_FACT: [*_FACT_RULES, *_REVIEW_RANGE_RULES, stars_within_reviews()],
    STOCK_FACT: [*_FACT_RULES, *is_boolean("in_stock", "is_preorder")],
    MART: [
        *_SNAPSHOT_KEY_RULES,
        *not_null("title"),
        *in_range("price_min"),
        *_DISCOUNT_RANGE_RULES,
        *is_boolean("is_multi_offer"),
    ],
}
