"""Byte-level BPE encoding and decoding. Encoding uses a segment tree over the merge ranks of adjacent pairs.

The root identifies the leftmost pair with the lowest rank. Each merge updates three leaves, so an n-byte word
takes O(n log n) steps, however long it is. Both operators work row by row, without a shuffle.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shelftrace.llm.documents import select_texts
from shelftrace.llm.tokenizing import (
    SLICE_BYTES,
    Tokens,
    CachedWordEncoder,
    from_byte_buffers,
    to_byte_buffers,
)
from shelftrace.llm.words import split_batches_by_size
from shelftrace.sources.shipping import ship_package_to_executors

# Bytes that map to their own code point in byte-level tokenizer files.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Repeatedly merge the leftmost lowest-rank pair into ``merged_ids[rank]`` until no ranked pair remains.

    Leaf ``i`` stores ``rank * n + i`` for the pair starting at symbol ``i``; each node stores its subtree's minimum.
    """
    n, default_rank = len(symbols), len(merged_ids)
    if n < 2:
        return symbols
    # The trailing sentinel also serves as the first symbol's predecessor, at index -1.
    symbols = [*symbols, None]
    next_pos = list(range(1, n + 2))
    prev_pos = list(range(-1, n))
    no_merge_key = default_rank * n
    tree = [0] * n + [
        ranks.get(pair, default_rank) * n + pos
        for pos, pair in enumerate(pairwise(symbols))
    ]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_leaf(pos: int, min_key: int) -> None:
        node = n + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] < no_merge_key:
        rank, pos = divmod(tree[1], n)
        predecessor = prev_pos[pos]
        removed_pos = next_pos[pos]
        successor = next_pos[pos] = next_pos[removed_pos]
        prev_pos[successor] = pos
        symbols[pos], symbols[removed_pos] = merged_ids[rank], None
        update_leaf(removed_pos, no_merge_key)
        if predecessor >= 0:
            update_leaf(
                predecessor,
                ranks.get((symbols[predecessor], symbols[pos]), default_rank) * n
                + predecessor,
            )
        update_leaf(
            pos, ranks.get((symbols[pos], symbols[successor]), default_rank) * n + pos
        )
    return [symbol for symbol in symbols if symbol is not None]


class ByteBpe:
    """Byte-level BPE tokenizer built from the vocabulary, merges and added tokens in a ``tokenizers`` file."""

    def __init__(self, description: dict):
        _require_plain_byte_level(description)
        vocabulary = description["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in description["model"]["merges"]
        ]
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(unprintable_bytes)
        }

        # Letter classes vary by Unicode version, so pre-tokenize with the library that produced the file.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._byte_ids = {char: vocabulary[char] for char in char_to_byte}
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.encode = CachedWordEncoder(
            lambda strings: map(self._encode_string, strings)
        )

    def decode(self, tokens: Tokens) -> pa.Array:
        """Decode token ids into strings. Unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = to_byte_buffers(
            self._spellings.take(tokens.ids.clip(max=len(self._spellings) - 1))
        )
        texts = from_byte_buffers(data, offsets[tokens.offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_string(self, text: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids += merge_symbols(
                    [self._byte_ids[char] for char in word], self._ranks, self._merged
                )
        return ids


@lru_cache(maxsize=1)
def load(path: str) -> ByteBpe:
    """Load a tokenizer from a JSON file, cached per worker process."""
    with open(path, encoding="utf-8") as file:
        return ByteBpe(json.load(file))


def encode(
    docs_df: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and binary ``ids``. Null or empty text yields no ids.

    An added token that appears literally in the text maps to its own id. No tokens are inserted, and there is no
    truncation or padding. ``with_decoded`` also decodes the ids in the same pass, into a ``decoded`` column.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, SLICE_BYTES):
            tokenizer = load(tokenizer_path)
            tokens = tokenizer.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "ids": tokens.column(),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": tokenizer.decode(tokens)} if with_decoded else {})
            )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return ship_package_to_executors(select_texts(docs_df)).mapInArrow(
        encode_partition, schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode binary ``ids``, keeping special tokens, and return ``doc_id`` and ``text``. Null ids give empty text."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, SLICE_BYTES, column="ids"):
            texts = load(tokenizer_path).decode(Tokens.from_column(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )
    return ship_package_to_executors(ids_df).mapInArrow(
        decode_partition, "doc_id long, text string"
    )


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        description["normalizer"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in description["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefixes, suffixes or dropout is supported"
        )
