"""Reconstruct a crawl's page order using only its pagination cursors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.extract.pages import PAGE_KEY, parse_distinct_pages
from shelftrace.functions.keys import fingerprint
from shelftrace.operators.graphs import compute_shortest_hops
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.sources.scratch import materialize


def walk_cursors(pages: DataFrame) -> DataFrame:
    """Return each page's ``step`` on the shortest path from a page with no cursor, or null if unreachable.

    A valid page links to the pages in the same crawl that were requested with its next cursor. No page cap
    applies, and the number of iterations is logarithmic in the length of the longest crawl.
    """
    endpoints = _cursor_node_id("page_cursor").alias("source"), _cursor_node_id(
        "next_cursor"
    ).alias("target")
    edges = materialize(parse_distinct_pages(pages).select(*PAGE_KEY, *endpoints))
    distances = compute_shortest_hops(
        edges.filter(F.col("target").isNotNull())
    ).withColumnRenamed("target", "source")
    step = F.when(F.col("source").isNull(), 0).otherwise(F.col("hops")) + 1
    steps = skew_aware_lookup(edges, distances, "source", "left").select(
        *PAGE_KEY, step.cast("int").alias("step")
    )
    return steps.withColumn("in_order", F.col("step").eqNullSafe(F.col("page_no")))


def _cursor_node_id(cursor_column: str) -> Column:
    return F.when(
        F.col(cursor_column).isNotNull(), fingerprint("crawl_id", cursor_column)
    )
