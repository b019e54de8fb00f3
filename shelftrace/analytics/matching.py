"""Entity resolution for listings, based on title similarity or shared SKUs and offers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import filter_categorised, latest_per_product
from shelftrace.functions.text import words
from shelftrace.operators.graphs import connected_components
from shelftrace.operators.sequences import SequenceWindow, aggregate_sequence
from shelftrace.operators.similarity import find_similar_pairs
from shelftrace.sources.scratch import materialize


def find_similar_titles(
    snapshots: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return all product pairs within a category whose latest titles have a word overlap of at least ``threshold``."""
    with_titles = filter_categorised(snapshots).filter(F.col("title").isNotNull())
    listings = latest_per_product(
        with_titles, "title", "category_slug", "price_min"
    ).select(
        F.struct("product_id", "category_slug", "price_min").alias("item"),
        F.col("category_slug").alias("block"),
        words("title").alias("words"),
    )
    return find_similar_pairs(listings, threshold).select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        "a.category_slug",
        "similarity",
        F.col("a.price_min").alias("price_a"),
        F.col("b.price_min").alias("price_b"),
    )


def group_product_families(snapshots: DataFrame) -> DataFrame:
    """Return each product's family (its connected component by shared SKUs or offers) and the last seen member."""
    identifiers = materialize(
        snapshots.groupBy("product_id", "tsin", "offer_id").agg(
            F.max("scraped_at").alias("last_seen_at")
        )
    )
    components = connected_components(_links(identifiers)).toDF("product_id", "root")
    members = materialize(
        identifiers.groupBy("product_id")
        .agg(F.max("last_seen_at").alias("last_seen_at"))
        .join(components, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("root", "product_id").alias("family_id"),
            "last_seen_at",
        )
    )
    with_family_stats = SequenceWindow.fit(members, ["family_id"], ["product_id"]).scan(
        members,
        family_size=aggregate_sequence(F.sum, F.lit(1)),
        newest=aggregate_sequence(F.max, F.struct("last_seen_at", "product_id")),
    )
    current_product_id = F.col("newest.product_id").alias("current_product_id")
    return with_family_stats.select(
        "product_id", "family_id", "family_size", current_product_id
    )


def _links(identifiers: DataFrame) -> DataFrame:
    """Build star edges from each product to the lowest product id sharing its SKU or offer, avoiding all pairs."""
    product_keys = identifiers.select(
        "product_id", F.posexplode(F.array("tsin", "offer_id")).alias("kind", "mark")
    ).dropna()
    key_window = SequenceWindow.fit(product_keys, ["kind", "mark"], ["product_id"])
    edges = key_window.scan(
        key_window.thinned(product_keys), least=aggregate_sequence(F.min, "product_id")
    )
    return edges.select("product_id", "least").toDF("a", "b")
