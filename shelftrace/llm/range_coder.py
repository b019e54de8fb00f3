"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own 64-bit range coder and all lanes share one
model, so each step encodes the next id of every lane in a few vectorized operations. The model is reset for each
block and uses only integer arithmetic, so the encoded data is portable across machines.
"""

import numpy as np

_ID_BITS = 18
MAX_ALPHABET = 1 << _ID_BITS

_IDS_PER_LANE = 512
_FREQUENCY_BITS, _WEIGHT_BITS = 19, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS, _PAIR_MULTIPLIER = 1 << 18, 7919
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_REFRESH_STEPS = 64
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)


class _ContextModel:
    """Models the next id as ``w0 * frequency(id) + w1 * [id is prediction 1] + w2 * [id is prediction 2]``.

    Order 0 counts the ids seen so far. Orders 1 and 2 use the previous one and two ids as context, and track a
    prediction and a confidence per context by majority vote. The mixing weights are selected by both confidences
    and by whether the predictions agree, and adapt to each order's share of the probability of the observed ids.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._alphabet = alphabet_size
        self._step = 0
        self._counts = np.zeros(alphabet_size, np.int64)
        # Pack step, confidence and prediction into one integer, so conflicting updates to a slot resolve by maximum.
        self._votes = np.zeros(alphabet_size + _PAIR_SLOTS, np.int32)
        self._slots = np.zeros((2, num_lanes), np.intp)
        self._credit = np.ones((3, 2 << 2 * _CONFIDENCE_BITS), np.int64)
        self._refresh()
        self._predict()

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains the target, for each lane."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._frequencies
            )
        first_is_lower = self._guesses[0] <= self._guesses[1]
        offsets = targets - self._base_weight * self._starts.take(self._guesses)
        offsets[0] -= self._spikes[1] * ~first_is_lower
        offsets[1] -= self._spikes[0] * first_is_lower
        spike_mass = np.minimum(offsets * (offsets > 0), self._spikes)
        return self._id_at.take(
            (targets - spike_mass[0] - spike_mass[1]) // self._base_weight
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's current interval, and update the model for the next step."""
        indices = ids.astype(np.intp)
        hits = self._guesses == ids
        hit_mass = self._spikes * hits
        lower_mass = self._spikes * (self._guesses < ids)
        base_mass = self._base_weight * self._frequencies.take(indices)
        starts = (
            self._base_weight * self._starts.take(indices)
            + lower_mass[0]
            + lower_mass[1]
        )
        sizes = base_mass + hit_mass[0] + hit_mass[1]

        self._step += 1
        np.add.at(self._counts, indices, 1)
        self._vote(ids, hits)
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._credit -= self._credit >> 1
            for credit, mass in zip(self._credit, (base_mass, *hit_mass)):
                np.add.at(
                    credit,
                    self._situations,
                    (mass.astype(np.int64) << _WEIGHT_BITS) // sizes,
                )
            self._refresh()
        self._slots[1] = (
            (self._slots[0] * _PAIR_MULTIPLIER + indices) & (_PAIR_SLOTS - 1)
        ) + self._alphabet
        self._slots[0] = indices
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        votes = self._votes.take(self._slots)
        self._guesses = votes & (MAX_ALPHABET - 1)
        self._confidence = (votes >> _ID_BITS) & _MAX_CONFIDENCE
        packed_confidence = (
            self._confidence[0] << _CONFIDENCE_BITS
        ) + self._confidence[1]
        self._situations = (
            2 * packed_confidence + (self._guesses[0] == self._guesses[1])
        ).astype(np.intp)
        weights = self._weights.take(self._situations, axis=1)
        self._base_weight, self._spikes = weights[0], weights[1:] << _FREQUENCY_BITS

    def _vote(self, ids: np.ndarray, hits: np.ndarray) -> None:
        is_replaceable = self._confidence == 0
        predictions = self._guesses + (ids - self._guesses) * is_replaceable
        confidence = (
            self._confidence
            + (hits & (self._confidence < _MAX_CONFIDENCE))
            - ~(hits | is_replaceable)
        )
        votes = (
            confidence + (self._step << _CONFIDENCE_BITS) << _ID_BITS
        ) + predictions
        np.maximum.at(self._votes, self._slots.ravel(), votes.ravel())

    def _refresh(self) -> None:
        self._frequencies = _quantize_weights(16 * self._counts + 1, _FREQUENCY_BITS)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._weights = _quantize_weights(
            self._credit + (1 << _WEIGHT_BITS), _WEIGHT_BITS
        )
        self._id_at = None


def encode(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode one or more ids below ``alphabet_size`` as per-lane word counts followed by the 32-bit words."""
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"ids must be less than {MAX_ALPHABET}")
    num_lanes, num_steps = _lane_shape(len(ids))
    model = _ContextModel(alphabet_size, num_lanes)
    # Row r holds word r of every lane, with headroom for carries, which are propagated at the end.
    words = np.zeros((num_steps + 2, num_lanes), np.uint64)
    high_words = words.ravel()
    low_words = words[1:].ravel()
    cursors = np.arange(num_lanes)
    widths = np.full(num_lanes, ~np.uint64(0))
    padded = np.pad(ids, (0, num_lanes * num_steps - len(ids))).reshape(
        num_lanes, num_steps
    )
    for step_ids in np.ascontiguousarray(padded.T, np.int32):
        starts, sizes = model.advance(step_ids)
        units = widths >> _TOTAL_BITS
        range_offsets = units * starts
        np.add.at(high_words, cursors, range_offsets >> _WORD_BITS)
        np.add.at(low_words, cursors, range_offsets & _WORD_MASK)
        widths = units * sizes
        needs_renorm = widths <= _WORD_MASK
        widths <<= needs_renorm * _WORD_BITS
        cursors += needs_renorm * num_lanes
    lengths = cursors // num_lanes + 2
    words = words[: lengths.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    return (
        lengths.astype("<u2").tobytes()
        + words.astype("<u4")[np.arange(len(words))[:, None] < lengths].tobytes()
    )


def decode(encoded: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decode the ``count`` ids that were passed to ``encode``."""
    num_lanes, num_steps = _lane_shape(count)
    model = _ContextModel(alphabet_size, num_lanes)
    lengths = np.frombuffer(encoded, "<u2", num_lanes)
    words = np.zeros((lengths.max() + 1, num_lanes), np.uint64)
    words[np.arange(len(words))[:, None] < lengths] = np.frombuffer(
        encoded, "<u4", offset=lengths.nbytes
    )
    remainders = words[0] << _WORD_BITS | words[1]
    cursors = np.arange(num_lanes) + 2 * num_lanes
    widths = np.full(num_lanes, ~np.uint64(0))
    ids = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        units = widths >> _TOTAL_BITS
        ids[step] = model.find((remainders // units).astype(np.int32))
        starts, sizes = model.advance(ids[step])
        widths = units * sizes
        needs_renorm = widths <= _WORD_MASK
        shifts = needs_renorm * _WORD_BITS
        remainders = (remainders - units * starts) << shifts | words.take(
            cursors
        ) * needs_renorm
        widths <<= shifts
        cursors += needs_renorm * num_lanes
    return ids.T.ravel()[:count].view(np.uint32)


def _lane_shape(count: int) -> tuple[int, int]:
    num_lanes = -(-count // _IDS_PER_LANE)
    return num_lanes, -(-count // num_lanes)


def _quantize_weights(weights: np.ndarray, bits: int) -> np.ndarray:
    """Scale weights to positive integers that sum to at most ``2 ** bits`` along the first axis."""
    return (weights * ((1 << bits) - len(weights)) // weights.sum(axis=0) + 1).astype(
        np.int32
    )
