"""Test that packing places every chunk exactly once, without gaps, in a near-optimal number of sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelftrace.llm.packing import (
    SequencePacker,
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
)
from shelftrace.llm.queries import packed_pieces
from shelftrace.llm.tokenizing import ID_TYPE
from tests.llm.corpora import (
    make_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    sort_rows,
)


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([6, 8, 2, 4, 10, 1], 10) == (
        [0, 1, 1, 0, 4, 5],
        [0, 0, 8, 6, 0, 0],
    )
    with pytest.raises(ValueError, match="cannot be packed"):
        pack_best_fit([11], 10)


def test_merges_group_residuals_across_multiple_levels(spark):
    chunks_df = spark.createDataFrame([(1, "same")] * 200, "length long, item string")
    packed_chunks = (
        SequencePacker(capacity=256, group_items=12, fan_in=3).pack(chunks_df).collect()
    )
    assert len(packed_chunks) == 200 and {chunk.item for chunk in packed_chunks} == {
        "same"
    }
    assert count_gapless_sequences(packed_chunks, 256) == 1


def test_grouped_packing_is_near_optimal_on_sorted_input(spark):
    lengths = sorted(random.Random(n).randint(1, 300) for n in range(3000))
    chunks_df = spark.createDataFrame([(length,) for length in lengths], "length long")
    packed_chunks = (
        SequencePacker(capacity=512, group_items=300, fan_in=4)
        .pack(chunks_df)
        .collect()
    )
    assert sorted(chunk.length for chunk in packed_chunks) == lengths
    assert count_gapless_sequences(packed_chunks, 512) <= 1.01 * sum(lengths) / 512


def test_splits_only_oversized_documents_with_remainder_first(spark, byte_tokenizer):
    chunks_df = chunk_documents(
        make_documents_df(spark, [(n, " a" * n) for n in (3, 4, 7)]),
        byte_tokenizer,
        end_id=0,
        capacity=4,
    )
    assert sort_rows(chunks_df.drop("ids")) == [
        (3, 0, 0, 4),
        (4, 0, 0, 1),
        (4, 1, 1, 4),
        (7, 0, 0, 4),
        (7, 1, 4, 4),
    ]


def test_assembled_sequences_contain_token_ids_at_chunk_offsets(spark, byte_tokenizer):
    packed_df = SequencePacker(capacity=512).pack(
        chunk_documents(
            make_documents_df(spark, make_edge_case_documents()), byte_tokenizer, 0, 512
        )
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_query_packs_all_reference_token_ids(spark, corpus, documents, byte_tokenizer):
    expected = []
    for (doc_id, _), ids in zip(
        documents,
        encode_with_reference_tokenizer(
            byte_tokenizer, [text or "" for _, text in documents]
        ),
    ):
        ids = np.array([*ids, 0], ID_TYPE)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_chunks = packed_pieces(spark, corpus).collect()
    assert sort_rows(row[:5] for row in packed_chunks) == sort_rows(expected)
    assert (
        count_gapless_sequences(packed_chunks, 2048)
        <= 1.005 * sum(row.length for row in packed_chunks) / 2048 + 1
    )
