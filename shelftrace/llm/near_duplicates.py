"""Near-duplicate document clustering using BagMinHash LSH banding and exact multiset overlap.

1. Exact duplicates are collapsed into one node. Each band of a node's signature is hashed to an LSH bucket.
2. Each bucket is assigned to its most central node, and buckets with the same centre form a neighbourhood. Each
   text is therefore shuffled roughly once, regardless of how many bands it shares.
3. Each neighbourhood is split into blocks of bounded weight, with the centre replicated to every block. A task
   computes exact overlaps within a block and emits one edge per node. This fully resolves single-block
   neighbourhoods, as well as larger ones whose nodes are all connected to the centre.
4. The unresolved neighbourhoods contain texts that share a passage but are not all similar. They are re-bucketed
   by their rarest shingles (prefix filtering, which drops no similar pair), and blocks not already known to be
   connected are compared pairwise.
5. The clusters are the connected components of the resulting graph.

Bucket sizes are never capped, and candidate pairs are never materialized.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.llm.bag_minhash import ShingleBags
from shelftrace.llm.documents import (
    broadcast_if_small,
    identity,
    is_broadcastable,
    pack_row,
    select_texts,
)
from shelftrace.llm.words import split_batches_by_size, expand_run_lengths, mix64
from shelftrace.operators.graphs import connected_components
from shelftrace.operators.skew import (
    SkewedGroups,
    skew_aware_lookup,
    deduplicate_for_join,
    get_shuffle_partitions,
)
from shelftrace.sources.scratch import Stage, materialize, staging_area
from shelftrace.sources.shipping import ship_package_to_executors

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6
_LABEL_SCHEMA = "centre long, tile long, node long, label long"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters texts whose ``shingle_words``-word shingles have a weighted Jaccard similarity >= ``threshold``.

    With the default bands, LSH misses a pair with probability 3e-6 at similarity 0.8, and 4e-13 at 0.9. There are
    no false positives. A block holds at most roughly ``block_weight`` shingles or ``block_texts`` texts; these
    two settings control task size, not which texts are compared.

    A text with too few words becomes a single shingle, so null, empty and blank texts form one cluster. The
    canonical row of a cluster is the one with the lowest id. Null ids sort last, and a text hash breaks ties.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_weight: int = 400_000
    block_texts: int = 500

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its cluster's canonical id) and ``class_size`` in rows."""
        return self._classify(docs).select(
            "identity.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping exactly one unchanged copy of each cluster's canonical row."""
        duplicates = self._classify(docs).filter(F.col("class_size") > 1)
        duplicate_keys = materialize(
            duplicates.groupBy(
                "identity", (F.col("identity") == F.col("first")).alias("is_first")
            )
            .count()
            .filter(~F.col("is_first") | (F.col("count") > 1))
        )
        rows = docs.select(pack_row(), identity())
        deduplicated = rows.join(
            broadcast_if_small(duplicate_keys), "identity", "left_anti"
        )
        if not (repeated_canonical_keys := duplicate_keys.filter("is_first")).isEmpty():
            canonical_rows = rows.join(
                broadcast_if_small(repeated_canonical_keys), "identity", "left_semi"
            )
            deduplicated = deduplicated.unionByName(
                canonical_rows.dropDuplicates(["identity"])
            )
        return deduplicated.select("row.*")

    def _classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``identity``, its cluster's canonical identity (``first``) and the ``class_size``."""
        texts = ship_package_to_executors(select_texts(docs)).select(identity(), "text")
        sort_key = F.struct(F.col("identity.doc_id").isNull(), "identity")
        with staging_area(docs.sparkSession) as stage:
            sketches = stage(self._sketches(texts))
            distinct_sketches = sketches.groupBy("content").agg(
                F.min_by(F.struct("identity", "weight", "buckets"), sort_key).alias(
                    "sketch"
                ),
                F.count("*").alias("copies"),
            )
            # Materialize the nodes so their generated ids stay stable across task retries.
            nodes = stage(
                distinct_sketches.select(
                    "content",
                    "sketch.*",
                    "copies",
                    F.monotonically_increasing_id().alias("node"),
                )
            )
            roots = connected_components(self._links(nodes, texts, stage))
            clustered = nodes.join(broadcast_if_small(roots), "node", "left").select(
                "content",
                "identity",
                "copies",
                F.coalesce("root", "node").alias("root"),
            )
            clusters = clustered.groupBy("root").agg(
                F.min_by("identity", sort_key).alias("first"),
                F.sum("copies").alias("class_size"),
            )
            skewed_roots = SkewedGroups.find(roots, ["root"])
            by_content = skew_aware_lookup(
                clustered.select("content", "root"),
                clusters,
                "root",
                heavy=skewed_roots,
            )
            rows = skew_aware_lookup(
                sketches.select("identity", "content"), by_content, "content"
            )
            return materialize(rows.select("identity", "first", "class_size"))

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, 1 << 19):
                bags = ShingleBags.of(batch["text"], self.shingle_words)
                # Each BagMinHash point belongs to one slot, so the sum identifies both the band and its contents.
                bands = bags.signatures(self.bands * self.band_slots).reshape(
                    -1, self.band_slots
                )
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * self.bands
                buckets = pa.ListArray.from_arrays(
                    offsets, mix64(bands).sum(axis=1).view(np.int64)
                )
                keys = {"identity": batch["identity"], "content": batch["content"]}
                yield pa.record_batch(
                    {**keys, "weight": bags.weights, "buckets": buckets}
                )

        schema = "identity struct<doc_id:long,variant:long>, content binary, weight long, buckets array<long>"
        return texts.withColumn("content", F.unhex(F.sha2("text", 256))).mapInArrow(
            compute_sketches, schema
        )

    def _links(self, nodes: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
        """Return edges (``a``, ``b``) such that any two similar nodes sharing a bucket are connected."""
        banded = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
        shared_buckets = banded.groupBy("bucket").count().filter(F.col("count") > 1)
        members = _build_neighbourhoods(
            skew_aware_lookup(banded, shared_buckets, "bucket"), stage
        )
        candidates = nodes.join(members, "node", "left_semi").select("identity", "node")
        candidates = (
            F.broadcast(candidates) if is_broadcastable(members) else candidates
        )
        texts = stage(
            texts.join(candidates, "identity").select("node", "text")
        ).dropDuplicates(["node"])

        block_counts = members.groupBy("centre").agg(
            self._blocks(F.lit(True)).alias("blocks")
        )
        block_ids = F.when(
            F.col("node") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)
        )
        block_ids = block_ids.otherwise(F.array(_assign_block("blocks")))
        tiles = skew_aware_lookup(members, block_counts, "centre").select(
            "centre", "node", F.explode(block_ids).alias("tile"), "blocks"
        )
        edges = stage(
            _apply_per_tile(
                tiles,
                texts,
                self._label_block,
                f"{_LABEL_SCHEMA}, blocks long, common array<long>",
            )
        )

        unmatched = edges.filter(
            (F.col("blocks") > 1) & (F.col("label") != F.col("centre"))
        )
        if not unmatched.isEmpty():
            unresolved = edges.filter(F.col("blocks") > 1).join(
                _distinct_centres(unmatched), "centre", "left_semi"
            )
            edges = edges.unionByName(
                self._links_in_crowds(unresolved, texts, stage),
                allowMissingColumns=True,
            )
        return edges.select(F.col("node").alias("a"), F.col("label").alias("b"))

    def _links_in_crowds(
        self, unresolved: DataFrame, texts: DataFrame, stage: Stage
    ) -> DataFrame:
        """Compare unresolved neighbourhoods across blocks. Nodes with the same ``label`` are already connected."""
        members = _build_neighbourhoods(
            self._rare_shingle_buckets(unresolved, texts, stage), stage
        )
        is_unmatched = F.col("label") != F.col("centre_label")
        block_counts = members.groupBy("centre").agg(
            self._blocks(is_unmatched).alias("stray_blocks"),
            self._blocks(~is_unmatched).alias("settled_blocks"),
        )
        n_unmatched_blocks = F.col("stray_blocks")
        n_blocks = F.col("stray_blocks") + F.col("settled_blocks")
        block_id = F.when(is_unmatched, _assign_block("stray_blocks")).otherwise(
            n_unmatched_blocks + _assign_block("settled_blocks")
        )
        other_ids = F.array_remove(
            F.sequence(
                F.lit(0),
                F.when(is_unmatched, n_blocks).otherwise(n_unmatched_blocks) - 1,
            ),
            block_id,
        )
        pair_ids = F.transform(
            other_ids,
            lambda other: F.least(block_id, other) * n_blocks
            + F.greatest(block_id, other),
        )
        candidates = skew_aware_lookup(
            members, block_counts.filter(n_unmatched_blocks > 0), "centre"
        )
        tiles = candidates.select("centre", "node", F.explode(pair_ids).alias("tile"))
        return _apply_per_tile(tiles, texts, self._label, _LABEL_SCHEMA)

    def _rare_shingle_buckets(
        self, unresolved: DataFrame, texts: DataFrame, stage: Stage
    ) -> DataFrame:
        """Build prefix-filter buckets, with counts, so any two similar nodes in a neighbourhood share a bucket.

        Under any fixed shingle ordering, the overlap of two texts starts at their first shared shingle. A text
        therefore stays in a shingle's bucket only if its remaining weight is enough to match the lowest-weight
        text in that bucket. The ordering comes from the neighbourhood's first block and puts common shingles last.
        """
        orderings = unresolved.filter(F.col("common").isNotNull()).select(
            "centre", "node", "common"
        )
        tiles = unresolved.drop("common").join(orderings, ["centre", "node"], "left")
        schema = "node long, label long, weight long, left long, bucket long"
        prefixes = stage(_apply_per_tile(tiles, texts, self._prefixes, schema))
        bucket_stats = prefixes.groupBy("bucket").agg(
            F.count("*").alias("count"),
            F.min("weight").alias("lightest"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        min_overlap = (
            self.threshold
            / (1 + self.threshold)
            * (F.col("weight") + F.col("lightest"))
        )
        entries = skew_aware_lookup(
            prefixes, bucket_stats.filter("is_mixed"), "bucket"
        ).filter(F.col("left") + _ROUNDING_TOLERANCE >= min_overlap)
        return entries.select("node", "label", "weight", "bucket", "count")

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for the neighbourhood members that satisfy ``condition``."""
        cost = F.greatest("weight", F.lit(self.block_weight / self.block_texts))
        return F.least(
            F.ceil(F.sum(F.when(condition, cost)) / self.block_weight),
            F.count_if(condition),
        )

    def _label(self, tile: pa.Table) -> pa.Table:
        """Label each node in a tile with the centre if connected to it, otherwise with its component's lowest id."""
        nodes = tile["node"].to_numpy()
        tile = tile.take(np.lexsort((nodes, nodes != tile["centre"].to_numpy())))
        bags = ShingleBags.of(tile["text"].combine_chunks(), self.shingle_words)
        overlaps, weights = bags.overlaps(), bags.weights
        is_similar = overlaps + _ROUNDING_TOLERANCE >= self.threshold * (
            weights[:, None] + weights - overlaps
        )
        labels = tile["node"].take(_connected_components(is_similar))
        return tile.select(["centre", "tile", "node"]).append_column("label", labels)

    def _label_block(self, block: pa.Table) -> pa.Table:
        """Apply ``_label``. In the first of several blocks, add ``common`` shingles (rarest first) to the centre."""
        common = [None] * len(block)
        if block["blocks"][0].as_py() > 1 and block["tile"][0].as_py() == 0:
            _, elements = ShingleBags.of(
                block["text"].combine_chunks(), self.shingle_words
            ).elements()
            elements, counts = np.unique(elements.view(np.int64), return_counts=True)
            common[0] = elements[counts > 1][
                np.argsort(counts[counts > 1], kind="stable")
            ]
        labelled = self._label(block).append_column("blocks", block["blocks"])
        return labelled.append_column("common", pa.array(common, pa.list_(pa.int64())))

    def _prefixes(self, block: pa.Table) -> pa.Table:
        """Return each text's prefix shingles in neighbourhood order, with the remaining weight (``left``) at each."""
        bags = ShingleBags.of(block["text"].combine_chunks(), self.shingle_words)
        rows, elements = bags.elements()
        ranks = (
            pc.index_in(elements.view(np.int64), pc.list_flatten(block["common"]))
            .fill_null(-1)
            .to_numpy()
        )
        elements = elements[np.lexsort((elements, ranks, rows))]
        weights = bags.weights[rows]
        remaining = weights - expand_run_lengths(bags.weights)[1]
        prefix_idx = np.flatnonzero(
            remaining + _ROUNDING_TOLERANCE >= self.threshold * weights
        )
        buckets = mix64(
            elements[prefix_idx] ^ np.uint64(block["centre"][0].as_py())
        ).view(np.int64)
        node_columns = {
            name: block[name].take(rows[prefix_idx]) for name in ("node", "label")
        }
        return pa.table(
            {
                **node_columns,
                "weight": weights[prefix_idx],
                "left": remaining[prefix_idx],
                "bucket": buckets,
            }
        )


def _apply_per_tile(
    tiles: DataFrame,
    texts: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join tile rows to their texts and apply ``func`` to each tile."""
    # Repartition explicitly: Spark would size tasks by input volume, which is a poor proxy for a tile's cost.
    partitioned = tiles.join(texts, "node").repartition(
        get_shuffle_partitions(tiles.sparkSession), "centre", "tile"
    )
    return partitioned.groupBy("centre", "tile").applyInArrow(
        lambda tile: func(tile), schema
    )


def _build_neighbourhoods(entries: DataFrame, stage: Stage) -> DataFrame:
    """Deduplicate bucket entries per ``centre``, the node in each bucket with the highest total bucket ``count``."""
    ranked = stage(
        entries.withColumn("count", F.sum("count").over(Window.partitionBy("node")))
    )
    aliases = {"node": "centre", "label": "centre_label"}
    centrality = F.struct("count", "weight", "node")
    centres = ranked.groupBy("bucket").agg(
        *(
            F.max_by(column, centrality).alias(name)
            for column, name in aliases.items()
            if column in entries.columns
        )
    )
    return stage(
        skew_aware_lookup(ranked, centres, "bucket").drop("bucket", "count").distinct()
    )


def _distinct_centres(staged_df: DataFrame) -> DataFrame:
    centres = staged_df.select("centre")
    return (
        F.broadcast(centres)
        if is_broadcastable(centres)
        else deduplicate_for_join(centres, ["centre"])
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
