"""BagMinHash signatures (Ertl 2018) and exact intersection sizes for bags (multisets) of word shingles.

A shingle's weight is its count, so integer weight levels introduce no discretisation error. Each (shingle, level)
pair has a rate-1 Poisson process whose points are assigned to random signature slots, and each slot keeps its
earliest point. Two bags match in a slot with probability equal to their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one process with the sum of their rates,
and is bisected only while its first point is early enough to affect the signature. All randomness is derived by
hashing the shingle and level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelftrace.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    expand_run_lengths,
    mix64,
    counts_to_offsets,
    find_run_starts,
    compute_rolling_hashes,
)

_FIRST_POINT, _SIDE, _SIBLING, _LEVEL = range(4)
_POINTS_PER_PASS = 1 << 15
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleBags:
    """Sparse shingle counts for ``size`` texts: ``shingles[i]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    size: int
    rows: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build one bag per text. A text with fewer than ``shingle_size`` words, or none, yields one shingle."""
        words = TokenizedTexts.of(texts)
        lengths = np.maximum(words.counts, shingle_size)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], lengths - words.counts), 0
        )
        rows, positions = expand_run_lengths(lengths - shingle_size + 1)
        shingles = compute_rolling_hashes(padded_hashes, shingle_size)[
            counts_to_offsets(lengths)[rows] + positions
        ]
        for bag in np.split(shingles, find_run_starts(rows)[1:]):
            bag.sort()
        run_starts = find_run_starts(rows, shingles)
        return cls(
            len(texts),
            rows[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(rows)),
        )

    @property
    def weights(self) -> np.ndarray:
        """The number of shingles in each bag, including duplicates."""
        return np.bincount(self.rows, self.counts, self.size).astype(np.int64)

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets with the same overlaps, returning each shingle occurrence's row and hash."""
        entry_idx, occurrence_idx = expand_run_lengths(self.counts)
        return self.rows[entry_idx], _draw_random_bits(
            self.shingles[entry_idx], occurrence_idx, _LEVEL
        )

    def overlaps(self) -> np.ndarray:
        """Return pairwise intersection sizes: for each pair of bags, the sum of per-shingle minimum counts."""
        rows, elements = self.elements()
        order = np.argsort(elements)
        rows = rows[order]
        run_starts = find_run_starts(elements[order])
        doc_freqs = np.diff(run_starts, append=len(rows))
        # Collapse elements that occur in the same set of bags into one weighted column of the incidence matrix.
        row_set_hashes = np.add.reduceat(
            mix64(rows.astype(np.uint64) + GOLDEN_GAMMA), run_starts
        )
        _, columns, weights = np.unique(
            row_set_hashes, return_index=True, return_counts=True
        )
        overlaps = np.zeros((self.size, self.size))
        chunk_size = max(1, _MATRIX_CELLS // self.size)
        for start in range(0, len(columns), chunk_size):
            chunk = columns[start : start + chunk_size]
            col_idx, offsets = expand_run_lengths(doc_freqs[chunk])
            incidence = np.zeros((self.size, len(chunk)))
            incidence[rows[run_starts[chunk][col_idx] + offsets], col_idx] = 1
            overlaps += (incidence * weights[start : start + chunk_size]) @ incidence.T
        return overlaps

    def signatures(self, slots: int) -> np.ndarray:
        """Compute each bag's signature: the hash of the earliest point in each slot.

        Points are generated up to a time horizon by which a bag has most likely filled every slot. Incomplete bags
        are retried with the horizon doubled, so the result does not depend on the initial estimate.
        """
        signatures = _Signatures(self.size, slots)
        horizons = slots * (np.log(slots) + 2) / self.weights
        rows = self.rows
        shingles = self.shingles
        counts = self.counts
        while len(rows):
            entry_idx, seeds, times = _levels_within_horizon(
                shingles, counts, horizons[rows]
            )
            signatures.run_processes(rows[entry_idx], seeds, times, horizons)
            is_incomplete = (signatures.times.max(axis=1) > horizons)[rows]
            rows = rows[is_incomplete]
            shingles = shingles[is_incomplete]
            counts = counts[is_incomplete]
            horizons = 2 * horizons
        return signatures.points


class _Signatures:
    """Tracks the earliest point seen in each signature slot of each bag."""

    def __init__(self, size: int, slots: int):
        self.times = np.full((size, slots), np.inf)
        self.points = np.zeros((size, slots), np.uint64)

    def run_processes(
        self,
        rows: np.ndarray,
        seeds: np.ndarray,
        times: np.ndarray,
        horizons: np.ndarray,
    ) -> None:
        """Record the points of rate-1 Poisson processes, from first arrival ``times`` up to each bag's horizon."""
        slots, offset = self.times.shape[1], 0
        while len(rows):
            batch_size = min(max(1, _POINTS_PER_PASS // len(rows)), slots)
            points = mix64(
                seeds
                + GOLDEN_GAMMA
                * np.arange(offset, offset + batch_size, dtype=np.uint64)[:, None]
            )
            arrivals = np.cumsum(
                np.vstack([times, _sample_exponential(points)]), axis=0
            )
            flat_idx = (
                rows * slots + ((points & 0xFFFFFF) * slots >> 24).view(np.int64)
            ).ravel()
            np.minimum.at(self.times.ravel(), flat_idx, arrivals[:-1].ravel())
            earliest_idx = np.flatnonzero(
                self.times.take(flat_idx) == arrivals[:-1].ravel()
            )
            self.points.put(flat_idx[earliest_idx], points.take(earliest_idx))
            active_idx = np.flatnonzero(arrivals[-1] <= horizons[rows])
            rows = rows[active_idx]
            seeds = seeds[active_idx]
            times = arrivals[-1][active_idx]
            offset = offset + batch_size


def _levels_within_horizon(
    shingles: np.ndarray, counts: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the entry index, seed and first arrival time of each level within both its count and its horizon.

    The root ranges are (0, 1], (1, 2], (2, 4] and so on. When a range is split, one half inherits its first point.
    The other half's first point follows after an exponential delay, since a Poisson process is memoryless.
    """
    entry_idx, exponent = expand_run_lengths(np.frexp(counts - 1)[1] + 1)
    low = (1 << exponent) >> 1
    width = np.maximum(low, 1)
    times = (
        _sample_exponential(_draw_random_bits(shingles[entry_idx], low, _FIRST_POINT))
        / width
    )
    levels = []
    while len(entry_idx):
        is_active = (times <= horizons[entry_idx]) & (low < counts[entry_idx])
        leaf_idx = np.flatnonzero(is_active & (width == 1))
        split_idx = np.flatnonzero(is_active & (width > 1))
        levels.append(
            (
                entry_idx[leaf_idx],
                _draw_random_bits(shingles[entry_idx[leaf_idx]], low[leaf_idx], _LEVEL),
                times[leaf_idx],
            )
        )
        entry_idx = entry_idx[split_idx]
        low = low[split_idx]
        width = width[split_idx] >> 1
        times = times[split_idx]
        mid = low + width
        in_lower_half = _draw_random_bits(shingles[entry_idx], mid, _SIDE) & 1 == 0
        sibling_times = (
            times
            + _sample_exponential(_draw_random_bits(shingles[entry_idx], mid, _SIBLING))
            / width
        )
        times = np.concatenate(
            [
                np.where(in_lower_half, times, sibling_times),
                np.where(in_lower_half, sibling_times, times),
            ]
        )
        entry_idx = np.tile(entry_idx, 2)
        low = np.concatenate([low, mid])
        width = np.tile(width, 2)
    return tuple(map(np.concatenate, zip(*levels)))


def _draw_random_bits(
    shingles: np.ndarray, levels: np.ndarray, stream_id: int
) -> np.ndarray:
    """Return pseudorandom bits determined only by the shingle, level and random stream id."""
    return mix64(
        shingles + GOLDEN_GAMMA * (4 * levels + stream_id + 1).astype(np.uint64)
    )


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits into exponentially distributed samples with mean 1."""
    return -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
