"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are finalized. Underfull bins become the items of the next level, which merges several groups, until a
single group remains. Packing shuffles only keys and lengths; one final join attaches each chunk's placement.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm.documents import new_scratch_location, pack_row, select_texts
from shelftrace.llm.tokenizing import SLICE_BYTES, Tokens, library_encoder
from shelftrace.llm.words import (
    split_batches_by_size,
    expand_run_lengths,
    counts_to_offsets,
)
from shelftrace.sources.scratch import materialize, write_and_read_back
from shelftrace.sources.shipping import ship_package_to_executors


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and chunk each row, returning ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    ``end_id`` is appended to every document, so an empty or null text yields one single-token chunk. Only documents
    longer than ``capacity`` tokens are split: the first chunk holds the remainder, and the rest are full.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, SLICE_BYTES):
            tokens = library_encoder(tokenizer_path)(batch["text"]).ended_by(end_id)
            n_chunks = -(-tokens.counts // capacity)
            row_idx, chunk_idx = expand_run_lengths(n_chunks)
            ends = (
                tokens.counts[row_idx] - (n_chunks[row_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": Tokens(tokens.ids, counts_to_offsets(lengths)).column(),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return ship_package_to_executors(select_texts(docs)).mapInArrow(
        tokenize_and_chunk, schema
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using best fit. Return each item's bin (the index of the bin's first item) and offset."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        bin_id, free_size = item_idx, capacity
        if (size_idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[size_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[size_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if remaining := free_size - length:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bins, offsets


@dataclass(frozen=True)
class SequencePacker:
    """Packs chunks into sequences of at most ``capacity`` tokens.

    Each task packs about ``group_items`` items, and ``fan_in`` groups are merged into one at the next level. A bin
    is finalized once its fill ratio reaches ``nearly_full``. Each group promotes as many of its emptiest remaining
    bins as the next level can hold and finalizes the rest: best fit leaves at most one bin half empty, so no two
    of those could be merged.
    """

    capacity: int = 2048
    group_items: int = 50_000
    fan_in: int = 16
    nearly_full: float = 0.995

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must be between 2 and group_items")

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Assign every row, including duplicates, a ``sequence_id`` and contiguous ``offset`` based on ``length``."""
        # Materialize the rows so their keys stay stable across task retries and packing can read only the lengths.
        keyed = chunks.select(pack_row(), F.monotonically_increasing_id().alias("item"))
        keyed = write_and_read_back(
            keyed, new_scratch_location(chunks.sparkSession, "pieces")
        )
        n_groups = max(1, -(-keyed.count() // self.group_items))
        group = F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group")
        placements = self._place(
            keyed.select(
                "item", group, F.col("row.length").cast("long").alias("length")
            ),
            n_groups,
        )
        output_row = (
            F.col("row")
            .withField("sequence_id", F.col("bin"))
            .withField("offset", F.col("offset"))
        )
        return (
            keyed.join(placements, "item")
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _place(self, items: DataFrame, n_groups: int) -> DataFrame:
        """Return the final ``bin`` and ``offset`` of each ``item``. Bins are keyed by their first item."""
        schema = "item long, group long, bin long, offset long, residual long"
        grouped = ship_package_to_executors(items).groupBy("group")
        placements = materialize(
            grouped.applyInArrow(lambda group: self._pack_group(group), schema)
        )
        if n_groups == 1:
            return placements.select("item", "bin", "offset")
        residuals = placements.filter(F.col("residual") > 0).select(
            "item",
            F.floor(F.col("group") / self.fan_in).alias("group"),
            F.col("residual").alias("length"),
        )
        merged = self._place(residuals, -(-n_groups // self.fan_in)).toDF(
            "bin", "outer_bin", "outer_offset"
        )
        return placements.join(merged, "bin", "left").select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("outer_offset", F.lit(0))).alias("offset"),
        )

    def _pack_group(self, group: pa.Table) -> pa.Table:
        """Pack one group, recording each promoted bin's total length as the ``residual`` of its first item."""
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), self.capacity)
        bin_loads = np.bincount(bins, lengths, len(bins)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_loads > 0) & (bin_loads < self.nearly_full * self.capacity)
        )
        promoted = underfull[
            np.argsort(bin_loads[underfull], kind="stable")[
                : self.group_items // self.fan_in
            ]
        ]
        residuals = np.zeros_like(bin_loads)
        residuals[promoted] = bin_loads[promoted]
        placements = {
            "bin": group["item"].take(bins),
            "offset": offsets,
            "residual": residuals,
        }
        return pa.table({"item": group["item"], "group": group["group"], **placements})


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return the concatenated binary ``ids`` and the chunks' ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
