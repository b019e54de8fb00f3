"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every residue modulo a period. For any
two identical windows, some offset smaller than the period therefore aligns both with cover positions. Only the
shorter *anchors* at those positions need to be hashed and shuffled: 6 of every 31 positions by default. Every
duplicate window contains an anchor that also occurs in another document.

Each shared anchor is then extended in both directions to the full windows that contain it, and those are compared
by a 96-bit hash. This gives exact matching without a pairwise comparison of an anchor's occurrences.

Each task resolves duplicates within a batch locally. For each hash, only the batch's earliest document uses it as
the shuffle key, so even a passage that occurs in a third of all documents does not create a hot key.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.llm.documents import (
    NON_SPACE,
    WORD,
    broadcast_if_small,
    identity,
    pack_row,
    select_texts,
    variant,
    unpack_row_with_text,
)
from shelftrace.llm.words import (
    TokenizedTexts,
    split_batches_by_size,
    expand_run_lengths,
    mix64,
    find_run_starts,
    compute_rolling_hashes,
)
from shelftrace.sources.scratch import materialize
from shelftrace.sources.shipping import ship_package_to_executors

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class DuplicateSubstringDetector:
    """Detects sequences of ``window`` words that also occur in a document with a smaller ``doc_id``.

    Words are compared without normalization, and windows are matched against the original input. Rows with the
    same id are not duplicates of each other, and rows with a null id are excluded from matching. Texts shorter
    than one window, including null and empty texts, are left unchanged.
    """

    window: int = 50
    period: int = 31
    # The perfect difference set modulo 31.
    cover: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period or self.period > self.window:
            raise ValueError(
                "the cover must give every difference modulo a period of at most the window's length"
            )

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, duplicate word ``spans`` (start, exclusive end) and deduplicated ``text``."""
        df = self._rows_with_spans(select_texts(docs_df))
        spans = F.coalesce("spans", F.array().cast(df.schema["spans"].dataType))
        return df.select(
            "row.doc_id",
            spans.alias("spans"),
            F.coalesce("rest", "row.text").alias("text"),
        )

    def remove(self, docs_df: DataFrame) -> DataFrame:
        """Remove duplicate passages from each row, dropping rows that consist entirely of duplicates."""
        df = self._rows_with_spans(docs_df)
        return unpack_row_with_text(
            df.filter(F.col("rest").isNull() | F.col("rest").rlike(NON_SPACE)),
            F.col("rest"),
        )

    def _rows_with_spans(self, docs_df: DataFrame) -> DataFrame:
        texts_df = ship_package_to_executors(select_texts(docs_df)).filter(
            F.col("doc_id").isNotNull()
        )
        span_bytes = 32 * F.size("spans").cast("long")
        candidates_df = materialize(self._window_starts_near_shared_anchors(texts_df))
        spans_df = materialize(
            self._repeated_words(
                texts_df.join(broadcast_if_small(candidates_df, span_bytes), "doc_id")
            )
        )
        packed_df = docs_df.select(pack_row(), identity())
        joined_df = packed_df.join(
            broadcast_if_small(spans_df, span_bytes), "identity", "left"
        )
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
        remove_udf = F.arrow_udf(_remove_word_spans, "string").asNondeterministic()
        return joined_df.withColumn(
            "rest",
            remove_udf(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"),
        )

    def _window_starts_near_shared_anchors(self, texts_df: DataFrame) -> DataFrame:
        """Return, per ``doc_id``, the ``spans`` of start positions of windows that contain a shared anchor."""
        anchors_df = texts_df.mapInArrow(
            self._anchors, "doc_id long, position int, key long, is_shared boolean"
        )
        by_hash = Window.partitionBy(_shuffle_key())
        is_shared = F.col("is_shared") | (
            F.min("doc_id").over(by_hash) < F.max("doc_id").over(by_hash)
        )
        shared_df = anchors_df.withColumn("is_shared", is_shared).filter("is_shared")
        return _merge_spans(shared_df, F.col("doc_id"), before=self.period - 1, after=1)

    def _repeated_words(self, candidates_df: DataFrame) -> DataFrame:
        """Return, per ``identity``, the word ``spans`` covered by duplicate windows."""
        windows_df = candidates_df.select(
            "doc_id", variant(), "text", "spans"
        ).mapInArrow(
            self._extensions,
            "doc_id long, variant long, position int, key long, check int",
        )
        by_hash = Window.partitionBy(_shuffle_key(), "check")
        is_repeat = F.col("key").isNull() | (
            F.min("doc_id").over(by_hash) < F.col("doc_id")
        )
        duplicates_df = windows_df.withColumn("is_repeat", is_repeat).filter(
            "is_repeat"
        )
        return _merge_spans(
            duplicates_df,
            F.struct("doc_id", "variant").alias("identity"),
            before=0,
            after=self.window,
        )

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of each text, flagging those shared between documents in the same batch.

        ``key`` is null except in the batch's earliest document that contains the anchor.
        """
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), np.mod(self.cover, self.period))
        for batch in map(
            _deduplicate_batch, split_batches_by_size(batches, _BATCH_BYTES)
        ):
            words = TokenizedTexts.of(batch["text"])
            row, position = expand_run_lengths(
                np.where(words.counts >= self.window, words.counts - width + 1, 0)
            )
            is_anchor = in_cover[position % self.period]
            row = row[is_anchor]
            position = position[is_anchor]
            doc_ids = batch["doc_id"].to_numpy()[row]
            keys = compute_rolling_hashes(words.hashes(), width)[
                words.offsets[row] + position
            ].view(np.int64)
            min_ids, max_ids = _id_range_by_hash(doc_ids, keys)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "position": position.astype(np.int32),
                    "key": pa.array(keys, mask=min_ids < doc_ids),
                    "is_shared": min_ids < max_ids,
                }
            )

    def _extensions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield windows that start in ``spans``, with null hashes if they occur in an earlier document of the batch."""
        for batch in map(
            _deduplicate_batch, split_batches_by_size(batches, _BATCH_BYTES)
        ):
            words = TokenizedTexts.of(batch["text"])
            spans = batch["spans"].flatten()
            span_rows, _ = expand_run_lengths(batch["spans"].value_lengths().to_numpy())
            starts = np.maximum(spans.field("start").to_numpy(), 0)
            ends = np.minimum(
                spans.field("end").to_numpy(), words.counts[span_rows] - self.window + 1
            )
            span_index, offset = expand_run_lengths(np.maximum(ends - starts, 0))
            row = span_rows[span_index]
            position = starts[span_index] + offset
            doc_ids = batch["doc_id"].to_numpy()[row]
            hashes = words.hashes()
            indices = words.offsets[row] + position
            keys = compute_rolling_hashes(hashes, self.window)[indices].view(np.int64)
            checksums = compute_rolling_hashes(mix64(hashes), self.window)[
                indices
            ].astype(np.int32)
            is_local_duplicate = (
                _id_range_by_hash(doc_ids, keys, checksums)[0] < doc_ids
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "variant": batch["variant"].take(row),
                    "position": position.astype(np.int32),
                    "key": pa.array(keys, mask=is_local_duplicate),
                    "check": pa.array(checksums, mask=is_local_duplicate),
                }
            )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows by id and text, since copies would emit identical output under the same hashes."""
    row_keys = np.column_stack(
        [batch["doc_id"], batch["text"].dictionary_encode().indices]
    )
    return batch.take(np.unique(row_keys, axis=0, return_index=True)[1])


def _id_range_by_hash(
    doc_ids: np.ndarray, *hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each element, return the minimum and maximum id among elements with the same hashes."""
    order = np.argsort(hashes[0])
    starts = find_run_starts(*(column[order] for column in hashes))
    sorted_ids = doc_ids[order]
    group_index = np.empty_like(order)
    group_index[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return (
        np.minimum.reduceat(sorted_ids, starts)[group_index],
        np.maximum.reduceat(sorted_ids, starts)[group_index],
    )


def _shuffle_key() -> Column:
    """Return the shuffle key. Locally resolved rows need no comparison, so their null keys are salted to avoid skew."""
    return F.coalesce("key", F.xxhash64("doc_id", F.shiftright("position", 6)))


def _merge_spans(
    positions_df: DataFrame, group_key: Column, before: int, after: int
) -> DataFrame:
    """Merge the ranges ``[position - before, position + after)`` into disjoint ``spans`` for each group."""
    positions = F.col("spans")
    max_gap = before + after
    run_starts = F.filter(
        positions,
        lambda pos, i: F.coalesce(pos - F.get(positions, i - 1) > max_gap, F.lit(True)),
    )
    run_ends = F.filter(
        positions,
        lambda pos, i: F.coalesce(F.get(positions, i + 1) - pos > max_gap, F.lit(True)),
    )
    merged = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(
            (first - before).alias("start"), (last + after).alias("end")
        ),
    )
    grouped_df = positions_df.groupBy(group_key).agg(
        F.sort_array(F.collect_set("position")).alias("spans")
    )
    return grouped_df.withColumn("spans", merged)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans and their trailing whitespace from each non-null text."""

    def remove(text: str, ranges: list[dict]) -> str:
        starts = [*(word.start() for word in re.finditer(WORD, text)), len(text)]
        boundaries = [
            0,
            *(starts[span[field]] for span in ranges for field in ("start", "end")),
            len(text),
        ]
        return "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    rows = zip(texts, spans)
    return pa.array(
        (
            remove(text.as_py(), ranges.as_py()) if text.is_valid else None
            for text, ranges in rows
        ),
        pa.string(),
    )
