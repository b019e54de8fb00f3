"""Batch tokenization. Each distinct word is encoded once and cached per worker.

In tables, a text's token ids are stored as one binary value of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, ID_TYPE)`` reads without a copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelftrace.llm.words import counts_to_offsets

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 6 << 20

_ID_LISTS = pa.list_(pa.uint32())
_MEMORY_BYTES = 64 << 20
_MEMORY_CHUNKS = 256
_WORDS_PER_CALL = 2000
_PROBE = "It's 12,5 %.  Große Straße,\n\nété... x.y\t'tis \n 中文 end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path on the executors. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data of any element width and its offsets. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Tokens:
    """Token ids for a batch of texts. Text ``i`` maps to ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_column(cls, column: pa.Array) -> Tokens:
        """Deserialize a binary column of token ids."""
        data, offsets = to_byte_buffers(column)
        return cls(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def ended_by(self, end_id: int) -> Tokens:
        """Return a copy with ``end_id`` appended to each text."""
        return Tokens(
            np.insert(self.ids, self.offsets[1:], end_id),
            counts_to_offsets(self.counts + 1),
        )

    def column(self) -> pa.Array:
        """Serialize the token ids as one binary value per text."""
        return from_byte_buffers(self.ids.astype(ID_TYPE, copy=False), self.offsets)


class CachedWordEncoder:
    """Encodes texts word by word with a given encode function, keeping the results in a bounded cache.

    This is valid for tokenizers that pre-tokenize with a pattern like GPT-2's or CLIP's. If word-level and
    whole-text encoding of a probe string produce different ids, it falls back to always encoding whole texts.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._memory = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], _ID_LISTS)}
        )
        probe = pa.array([_PROBE])
        self._by_word = (
            self._encode_all(_pretokenize(probe)[0])
            .flatten()
            .equals(self._encode_all(probe).flatten())
        )

    def __call__(self, texts: pa.Array) -> Tokens:
        words, word_offsets = (
            _pretokenize(texts)
            if self._by_word
            else (texts.cast(pa.binary()), np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return Tokens(
            ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(np.int64)
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._memory["word"], value_set=distinct_words)
        cached_ids = self._memory["ids"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        order = np.full(len(distinct_words), -1)
        order[hit_indices] = np.arange(len(hit_indices))
        miss_indices = np.flatnonzero(order < 0)
        order[miss_indices] = np.arange(len(hit_indices), len(distinct_words))
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_all(new_words)
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _encode_all(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string())
        chunks = [pa.array([], _ID_LISTS)]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = (
                strings.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            chunks.append(pa.array(list(self._encode(batch)), _ID_LISTS))
        return pa.concat_arrays(chunks)

    def _remember(self, entries: pa.Table) -> None:
        """Cache the entries. On overflow, evict the newer half, since frequent words tend to be cached early."""
        chunks = pa.concat_tables([self._memory, entries]).to_batches()
        while (
            len(chunks) > _MEMORY_CHUNKS
            or sum(chunk.nbytes for chunk in chunks) > _MEMORY_BYTES
        ):
            del chunks[len(chunks) // 2 :]
        self._memory = pa.Table.from_batches(chunks, entries.schema)


@lru_cache(maxsize=1)
def library_encoder(path: str) -> CachedWordEncoder:
    """Return this worker's encoder for a Hugging Face tokenizer file, with no special tokens or truncation."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return CachedWordEncoder(
        lambda strings: (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token spans. Return the pieces and the index of each text's first piece.

    Splits occur before a space or line feed that follows a visible character, and before a comma or period
    that follows an ASCII letter.
    """
    data, offsets = to_byte_buffers(texts)
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    ends_visible_char[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    ends_visible_char[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] > 0xE3) & (data[:-2] < 0xF0)
    )
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
