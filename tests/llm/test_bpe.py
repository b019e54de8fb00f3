"""Test that per-word encoding and the segment-tree BPE produce the same token IDs as the tokenizers library."""

import json
import random
import sys
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftrace.llm import bpe, tokenizing
from shelftrace.llm.queries import bpe_round_trip
from shelftrace.llm.tokenizing import (
    ID_TYPE,
    Tokens,
    CachedWordEncoder,
    library_encoder,
)
from tests.llm.corpora import (
    make_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)

FRAGMENTS = [
    *"aZ09.,'<|> \n\t\r\x00\x1c\x85\xa0   　́éßΣİ×中क😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(10_000)
    ]


def to_id_lists(tokens: Tokens) -> list[list[int]]:
    return [tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(*[st.integers(0, 6)] * 2), unique=True),
)
def test_segment_tree_merge_matches_brute_force(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = [3 + rank % 4 for rank in range(len(pairs))]
    expected = list(symbols)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(expected)) if pair in ranks
    ]:
        rank, i = min(candidates)
        expected[i : i + 2] = [merged_ids[rank]]
    assert bpe.merge_symbols(symbols, ranks, merged_ids) == expected


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_per_word_encoding_matches_reference(request, tokenizer):
    path = request.getfixturevalue(tokenizer)
    texts = generate_edge_case_texts()
    assert to_id_lists(
        library_encoder(path)(pa.array(["skipped", *texts])[1:])
    ) == encode_with_reference_tokenizer(path, texts)


def test_full_cache_does_not_change_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 9000)
    texts = [generate_text(100, seed % 5) for seed in range(12)]
    actual = [
        to_id_lists(library_encoder(byte_tokenizer)(pa.array([text])))[0]
        for text in texts
    ]
    assert actual == encode_with_reference_tokenizer(byte_tokenizer, texts)


def test_tokenizer_with_cross_word_context_receives_unsplit_texts():
    encoder = CachedWordEncoder(lambda strings: ([len(string)] for string in strings))
    assert to_id_lists(encoder(pa.array(["two words", "", "two words"]))) == [
        [9],
        [0],
        [9],
    ]


def test_encode_matches_reference_on_edge_cases_and_unicode(byte_tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 29)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *generate_edge_case_texts(),
        *(f"a{character}'s 1{character}" for character in characters),
        "ab" * 20_000,
    ]
    assert to_id_lists(
        bpe.load(byte_tokenizer).encode(pa.array(texts))
    ) == encode_with_reference_tokenizer(byte_tokenizer, texts)


def test_decode_matches_reference_on_arbitrary_ids(byte_tokenizer):
    ids = (
        np.random.default_rng(1)
        .choice([*range(256), 50255, 50256, 60000], (500, 6))
        .astype(ID_TYPE)
    )
    decoded = (
        bpe.load(byte_tokenizer)
        .decode(Tokens(ids.ravel(), np.arange(501) * 6))
        .to_pylist()
    )
    assert decoded == Tokenizer.from_file(byte_tokenizer).decode_batch(
        ids.tolist(), skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(json.loads(Path(word_tokenizer).read_text()))


def test_dataframe_encode_decode_round_trip(spark, byte_tokenizer):
    decoded_df = bpe.decode(
        bpe.encode(
            make_documents_df(spark, make_edge_case_documents()), byte_tokenizer
        ),
        byte_tokenizer,
    )
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )


def test_query_digests_match_reference(spark, corpus, documents, byte_tokenizer):
    texts = [text or "" for _, text in documents]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, ID_TYPE)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, _), text, ids in zip(
            documents, texts, encode_with_reference_tokenizer(byte_tokenizer, texts)
        )
    ]
    assert sort_rows(bpe_round_trip(spark, corpus)) == sort_rows(expected)
