"""A small convolutional text classifier (based on Kim 2014) in NumPy.

A word's vector is the sum of the embeddings of the hashed word and its hashed prefixes, so the model generalizes
to unseen forms of a known stem. Filters of several widths are convolved over the whole text, k-max pooling keeps
the top activations of each, and a logistic output layer combines them. A single matching word therefore
contributes less than several.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelftrace.llm.words import (
    TokenizedTexts,
    split_batches_by_size,
    expand_run_lengths,
    hash_strings,
    mix64,
    counts_to_offsets,
    find_run_starts,
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"
# Size of the feature hashing space, in bits. Only buckets seen in training are stored. The others have a zero
# embedding, as does bucket 0, which is used when a word is too short for a stem length.
_BUCKET_BITS = 40
# Standard deviation of the initial embeddings.
_INIT_NOISE_SCALE = 0.005
# For initialization: additive smoothing of feature counts, and the fraction of a text's top feature score that a
# feature must exceed to be selected.
_PRIOR_WORDS, _NEAR_BEST = 10, 0.7


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network architecture and stochastic gradient descent."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    maxima: int = 3
    epochs: int = 3
    min_steps: int = 400
    batch_size: int = 16
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class _EncodedTexts:
    """``codes[i]`` holds text ``i``'s word ids, and ``features[w]`` holds word ``w``'s buckets or embedding rows."""

    features: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        words = TokenizedTexts.of(texts)
        normalized = pc.utf8_lower(
            pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION)
        ).dictionary_encode()
        hashes = [hash_strings(normalized.dictionary)]
        lengths = pc.utf8_length(normalized.dictionary).to_numpy()
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                normalized.dictionary, 0, length
            ).dictionary_encode()
            hashes.append(
                mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
                * (lengths > length)
            )
        buckets = (np.column_stack(hashes) >> (64 - _BUCKET_BITS)).view(np.int64)
        return cls(
            buckets,
            np.split(normalized.indices.to_numpy()[words.codes], words.offsets[1:-1]),
        )

    @classmethod
    def joined(cls, chunks: Iterable[_EncodedTexts]) -> _EncodedTexts:
        features, codes = [], []
        for chunk in chunks:
            vocab_offset = sum(map(len, features))
            codes += [word_ids + vocab_offset for word_ids in chunk.codes]
            features.append(chunk.features)
        return cls(np.concatenate(features), codes)


class TextCnn:
    """A binary CNN text classifier. Embedding row 0 is always zero, and row ``i + 1`` corresponds to ``buckets[i]``."""

    def __init__(
        self, buckets: np.ndarray, training: TrainingConfig, rng: np.random.Generator
    ):
        widths = np.repeat(training.widths, training.filters_per_width)
        self.buckets = buckets
        self.embeddings = _INIT_NOISE_SCALE * rng.standard_normal(
            (len(buckets) + 1, training.dimensions), np.float32
        )
        self.embeddings[0] = 0
        # Indexed by tap, filter and dimension. The taps beyond a filter's width stay zero.
        self._taps = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        shape = (*self._taps.shape[:2], training.dimensions)
        self.filters = (rng.normal(0, 0.3, shape) * self._taps).astype(np.float32)
        self.weights = np.full((len(widths), training.maxima), 0.3)
        self.bias = 0.0

    @classmethod
    def fit(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        labels: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
    ) -> TextCnn:
        """Train on texts labeled 0 or 1. With only one class the model always predicts it, or 0 if there is no data."""
        rng = np.random.default_rng(training.seed)
        buckets = np.zeros(1, np.int64)
        # Hash the texts twice, one chunk at a time, which uses far less memory than keeping all hashes.
        chunks = [
            batch["text"]
            for batch in split_batches_by_size(pa.table({"text": texts}).to_batches())
        ]
        for chunk in chunks:
            buckets = np.sort(np.append(buckets, _EncodedTexts.of(chunk).features))
            buckets = buckets[find_run_starts(buckets)]
        model = cls(buckets[1:], training, rng)
        if labels.all() or not labels.any():
            model.weights[:], model.bias = 0, 10.0 if labels.any() else -10.0
            return model
        dataset = _EncodedTexts.joined(
            model._embedding_rows(_EncodedTexts.of(chunk)) for chunk in chunks
        )
        model._start_from_evidence(dataset, labels)
        epochs = max(
            training.epochs, -(-training.min_steps * training.batch_size // len(labels))
        )
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        for start in range(0, len(order), training.batch_size):
            batch = order[start : start + training.batch_size]
            learning_rate = training.learning_rate * (1 - start / len(order))
            model._descend(
                dataset.features,
                [dataset.codes[i] for i in batch],
                labels[batch],
                learning_rate,
            )
        model._drop_unlearned()
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each of one or more texts. Texts with no known words score lowest."""
        encoded = self._embedding_rows(_EncodedTexts.of(texts))
        vectors = self._word_vectors(encoded.features).take(
            np.concatenate(encoded.codes), axis=0
        )
        inputs, _, offsets = self._padded(vectors, encoded.codes)
        return self._probabilities(self._pool(inputs, offsets)[0])

    def _drop_unlearned(self) -> None:
        """Prune embeddings that are still within the initialization noise after training, which is most of them."""
        learned_rows = np.flatnonzero(
            np.abs(self.embeddings).max(axis=1) > 3 * _INIT_NOISE_SCALE
        )
        self.buckets, self.embeddings = (
            self.buckets[learned_rows - 1],
            self.embeddings[[0, *learned_rows]],
        )

    def _embedding_rows(self, hashed: _EncodedTexts) -> _EncodedTexts:
        encoded = pa.array(hashed.features.ravel()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().reshape(hashed.features.shape)
        order = np.argsort(distinct)
        rows = np.empty(len(distinct), np.int32)
        left, right = (
            np.searchsorted(self.buckets, distinct[order], side)
            for side in ("left", "right")
        )
        rows[order] = np.where(right > left, right, 0)
        return _EncodedTexts(rows[inverse], hashed.codes)

    def _word_vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _padded(
        self, vectors: np.ndarray, codes: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad each text on both sides and return the padded vectors, word positions and text offsets."""
        counts = np.array([len(word_ids) for word_ids in codes])
        padding = len(self.filters)
        positions = np.arange(len(vectors)) + padding * (
            2 * expand_run_lengths(counts)[0] + 1
        )
        offsets = counts_to_offsets(counts + 2 * padding)
        inputs = np.zeros((offsets[-1] + padding, vectors.shape[1]), np.float32)
        inputs[positions] = vectors
        return inputs, positions, offsets

    def _pool(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k activations and their positions per text and filter. Padding yields 0, acting as a ReLU."""
        activations = sum(
            tap @ inputs[shift : shift + offsets[-1]].T
            for shift, tap in enumerate(self.filters)
        )
        shape = (len(offsets) - 1, *self.weights.shape)
        filter_indices = np.arange(len(activations))
        pooled = np.empty(shape)
        peaks = np.empty(shape, np.intp)
        for rank in range(shape[-1]):
            peaks[..., rank] = [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
            pooled[..., rank] = activations[filter_indices, peaks[..., rank]]
            activations[filter_indices, peaks[..., rank]] = 0
        return pooled, peaks

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -((pooled * self.weights).sum(axis=(1, 2)) + self.bias))
        )

    def _descend(
        self,
        features: np.ndarray,
        codes: list[np.ndarray],
        labels: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one gradient descent step on the log loss. Gradients flow only through the pooled windows."""
        word_rows = features.take(np.concatenate(codes), axis=0)
        inputs, positions, offsets = self._padded(self._word_vectors(word_rows), codes)
        rows = np.zeros((len(inputs), word_rows.shape[1]), np.int32)
        rows[positions] = word_rows
        pooled, peaks = self._pool(inputs, offsets)
        errors = learning_rate * (self._probabilities(pooled) - labels) / len(labels)
        pooled_grads = (errors[:, None, None] * self.weights)[..., None].astype(
            np.float32
        )
        for shift, tap in enumerate(self.filters):
            np.subtract.at(
                self.embeddings,
                rows[peaks + shift],
                (pooled_grads * tap[:, None])[..., None, :],
            )
            tap -= (pooled_grads * inputs[peaks + shift]).sum(axis=(0, 2)) * self._taps[
                shift
            ]
        self.embeddings[0] = 0
        self.weights -= np.tensordot(errors, pooled, 1)
        self.bias -= errors.sum()

    def _start_from_evidence(self, dataset: _EncodedTexts, labels: np.ndarray) -> None:
        """Initialize the first embedding dimension from the most discriminative features of each positive text.

        Max pooling propagates gradients only to the windows it selects. With random initialization it would rarely
        select the few informative words in a long text, and the model would overfit to rare words instead.
        """
        counts = np.zeros((2, len(self.embeddings)))
        for codes, label in zip(dataset.codes, labels):
            np.add.at(counts[label], dataset.features[np.unique(codes)].ravel(), 1.0)
        pos_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
        log_ratios = np.log(counts[1] / pos_rate + _PRIOR_WORDS) - np.log(
            counts[0] / (1 - pos_rate) + _PRIOR_WORDS
        )
        log_ratios[0] = 0
        self.embeddings[:, 0] = 0
        for codes in compress(dataset.codes, labels):
            rows = dataset.features[codes].ravel()
            top_rows = rows[
                log_ratios[rows] > _NEAR_BEST * log_ratios[rows].max(initial=0)
            ]
            self.embeddings[top_rows, 0] = np.tanh(log_ratios[top_rows] / 2)
        self.filters[:, :, 0] = 0
        self.filters[0, :, 0] = 1
        self.bias = -self.weights.sum() / 2
