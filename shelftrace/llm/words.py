"""Vectorised work on the words of a batch of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in even slices, each with at most ``max_bytes`` in a column beyond its first row."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64)
        slice_of_row = (ends - 1) * -(-ends[-1] // max_bytes) // ends[-1]
        for start, end in pairwise([*find_run_starts(slice_of_row), len(batch)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive runs of these lengths, its run and its position in the run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and those at which any column differs from the position before."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on that has so many. Each pass doubles the reach."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        reach += step
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts. Text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts, none of them null, at ASCII white space."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten()
        is_word = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.filter(is_word).dictionary_encode()
        offsets = counts_to_offsets(is_word)[
            counts_to_offsets(split.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]
