"""Validate pagination to determine how many pages of each crawl can be read.

Pages are read in order from page 1. Reading stops before a missing or invalid page, and after the page cap
or a page whose next cursor is null or repeated. The cap also bounds the size of every window partition here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.extract.pages import PAGE_KEY, parse_pages
from shelftrace.operators.skew import SkewedGroups

MAX_PAGES = 200


def parse_page_chains(
    pages: DataFrame, fields: Sequence[str] = (), page_cap: int = MAX_PAGES
) -> DataFrame:
    """Parse and deduplicate landed pages up to the page cap, then annotate them with ``mark_chains``."""
    capped_pages = pages.filter(F.col("page_no").between(1, page_cap))
    parsed = parse_pages(capped_pages, fields)
    if not SkewedGroups.find(capped_pages, PAGE_KEY):
        # With no skewed page keys to deduplicate first, one shuffle on crawl_id serves all later steps.
        parsed = parsed.repartition("crawl_id")
    return mark_chains(parsed.dropDuplicates(PAGE_KEY))


def mark_chains(parsed: DataFrame) -> DataFrame:
    """Add ``pages_read``, ``is_read`` and ``repeats_cursor``, and copy page 1's display names across each crawl."""
    crawl_window = Window.partitionBy("crawl_id").orderBy("page_no")
    full_window = crawl_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cursor_window = Window.partitionBy("crawl_id", "next_cursor").orderBy("page_no")
    position = F.col("place")
    numbered = parsed.withColumn(
        "repeats_cursor", F.row_number().over(cursor_window) > 1
    ).withColumn("place", F.row_number().over(crawl_window))
    last_readable = F.when(
        (position != F.col("page_no")) | (F.col("verdict") != "sound"), position - 1
    ).when(F.col("next_cursor").isNull() | F.col("repeats_cursor"), position)
    annotated = numbered.withColumns(
        {
            "pages_read": F.coalesce(
                F.min(last_readable).over(full_window),
                F.max(position).over(full_window),
            ),
            "department_name": F.first("department_name").over(full_window),
            "category_name": F.first("category_name").over(full_window),
        }
    )
    return annotated.withColumn(
        "is_read", F.col("page_no") <= F.col("pages_read")
    ).drop("place")


def audit_chains(pages: DataFrame, page_cap: int = MAX_PAGES) -> DataFrame:
    """Return each crawl's landed and read page counts, end reason and number of cursor mismatches."""
    expected_cursor = F.lag("next_cursor").over(
        Window.partitionBy("crawl_id").orderBy("page_no")
    )
    is_cursor_mismatch = (
        F.col("is_read")
        & (F.col("page_no") > 1)
        & ~F.col("page_cursor").eqNullSafe(expected_cursor)
    )
    page_end_reason = (
        F.when(F.col("next_cursor").isNull(), "complete")
        .when(F.col("repeats_cursor"), "cursor_repeated")
        .when(F.col("page_no") == page_cap, "page_cap")
    )
    offset_from_end = F.col("page_no") - F.col("pages_read")
    chain_stats = (
        parse_page_chains(pages, page_cap=page_cap)
        .withColumn("is_break", is_cursor_mismatch)
        .groupBy("crawl_id")
        .agg(
            F.max("pages_read").alias("pages_read"),
            F.coalesce(
                F.max(F.when(offset_from_end == 0, page_end_reason)),
                F.max(F.when(offset_from_end == 1, "bad_page")),
            ).alias("end_reason"),
            F.count_if("is_break").cast("int").alias("cursor_breaks"),
        )
    )
    landed_counts = pages.groupBy("crawl_id").agg(
        F.count_distinct("page_no").cast("int").alias("pages_landed")
    )
    defaults = {"pages_read": 0, "end_reason": "missing_page", "cursor_breaks": 0}
    return landed_counts.join(chain_stats, "crawl_id", "left").fillna(defaults)
