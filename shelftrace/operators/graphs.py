"""Connected components and shortest paths, computed with joins in a small number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.sequences import SequenceWindow, aggregate_sequence
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Roots themselves are omitted. Large-star and small-star steps alternate until every component is a star
    (Kiveris et al. 2014), so long chains converge in a few iterations. The edges of a high-degree node are
    distributed across tasks.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    links_df = materialize(
        edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(materialize(_large_star(links_df))))
    return links_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees_df.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _with_least_neighbour(edges_df: DataFrame) -> DataFrame:
    neighbour_window = SequenceWindow.fit(edges_df, ["node"], ["root"])
    return neighbour_window.scan(
        edges_df, least=aggregate_sequence(F.min, F.least("node", "root"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional_df = _with_least_neighbour(
        edges_df.union(edges_df.select("root", "node"))
    )
    return (
        bidirectional_df.filter(F.col("root") > F.col("node"))
        .select("root", "least")
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_least_neighbour(edges_df)
        .select(relinked_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def compute_shortest_hops(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each reachable ``target``, given edges from ``source`` to ``target``.

    A null source marks the start node. Each iteration extends the known paths by one edge and shortcuts sources
    with a single incoming edge (pointer jumping). This doubles their span, so a chain of n edges takes about
    log2(n) iterations.
    """
    edges_df = materialize(
        _keep_shortest_paths(
            edges_df.select("source", "target", F.lit(1).cast("long").alias("hops"))
        )
    )
    max_hops = edges_df.count()
    is_from_start = F.col("source").isNull()
    previous_stats = None
    while previous_stats != (
        current_stats := edges_df.filter(is_from_start)
        .agg(F.count("*"), F.sum("hops"))
        .first()
    ):
        previous_stats = current_stats
        edges_df = materialize(
            _keep_shortest_paths(
                _extend_paths(edges_df).filter(F.col("hops") <= max_hops)
            )
        )
    return edges_df.filter(is_from_start).select("target", "hops")


def _extend_paths(edges_df: DataFrame) -> DataFrame:
    incoming_df = edges_df.groupBy("target").agg(
        F.when(F.count("*") == 1, F.first(F.struct("source", "hops"))).alias(
            "only_way"
        ),
        F.min(F.when(F.col("source").isNull(), F.struct("source", "hops"))).alias(
            "known_way"
        ),
    )
    joined_df = skew_aware_lookup(
        edges_df.filter(F.col("source").isNotNull()),
        incoming_df.withColumnRenamed("target", "source"),
        "source",
    )
    zero_hop_prefix = F.struct("source", F.lit(0).cast("long").alias("hops"))
    path_prefixes = F.array_compact(
        F.array(F.coalesce("only_way", zero_hop_prefix), "known_way")
    )
    extended_df = joined_df.withColumn("way", F.explode(path_prefixes)).select(
        "way.source", "target", (F.col("hops") + F.col("way.hops")).alias("hops")
    )
    return edges_df.filter(F.col("source").isNull()).unionByName(extended_df)


def _keep_shortest_paths(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(~F.col("source").eqNullSafe(F.col("target")))
    return no_self_loops_df.groupBy("source", "target").agg(F.min("hops").alias("hops"))
