"""A convolutional text classifier (Kim, 2014) with hashed word embeddings, in numpy.

A word's embedding is the sum of the rows that the word and its prefixes hash to, so inflected forms share weights.
Filters of several widths are convolved over the embeddings and max-pooled within each passage. A logistic layer takes
the max and mean across passages, which distinguishes an isolated word in a long text from sustained abuse.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tideload.llm.arrays import (
    counts_to_offsets,
    find_in_sorted,
    owners,
    concat_ranges,
    mix64,
)
from tideload.llm.training import Adam
from tideload.llm.words import NOT_ALPHANUMERIC, Words, split_words

# Each word is hashed in full and by its prefixes of these byte lengths.
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
HASH_SLOTS = 1 << 28

# Only the slots with the highest document frequency in training get a row. The rest are zero and are not stored.
EMBEDDING_ROWS = 1 << 16
DIMENSIONS = 12

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
PASSAGE_WORDS = 64

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_PASSAGES_PER_BATCH = 128
_BATCH_TEXTS = 32
_DENSE_RATE, _EMBEDDING_RATE = 0.02, 0.3

# Noisy-OR leak probability (no word causes the positive label) and count discount (a word may fit one text by chance).
_UNEXPLAINED_CHANCE, _COINCIDENCES = 1e-3, 1.0

# Initial output weights for the max-pooled and mean-pooled features of the keyword filter.
_PRIOR_WEIGHTS = (1.5, 6.0)


@dataclass(frozen=True)
class TextCnn:
    """Text CNN parameters. `embeddings[i]` is the row for `slots[i]`; unknown slots and padding use a final zero row.

    `filters[k]` holds each filter's weights for the `k`-th word of a window, which are zero beyond its kernel width.
    """

    slots: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        words = _tokenize(texts)
        vectors = self.embeddings[_lookup_embedding_rows(self.slots, words)].sum(axis=1)
        sequence, offsets = _build_padded_sequence(words)
        passage_max = np.empty((len(self.filter_bias), offsets[-1]), np.float32)
        for start in range(0, offsets[-1], _PASSAGES_PER_BATCH):
            stop = start + _PASSAGES_PER_BATCH
            chunk = sequence[
                start * PASSAGE_WORDS : stop * PASSAGE_WORDS + _MAX_KERNEL_WIDTH - 1
            ]
            passage_max[:, start:stop] = self._responses(
                vectors.take(chunk, axis=0)
            ).max(axis=2)
        return self._output(self._pooled(passage_max, offsets))

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (filters, passages, windows)."""
        num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
        responses = sum(
            self.filters[k] @ vectors[k : k + num_windows].T
            for k in range(_MAX_KERNEL_WIDTH)
        )
        return responses.reshape(len(responses), -1, PASSAGE_WORDS)

    def _active(self, passage_max: np.ndarray) -> np.ndarray:
        return np.maximum(passage_max + self.filter_bias[:, None], 0)

    def _pooled(self, passage_max: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pool over each text's passages. Returns shape (features, texts): all filter maxima, then all filter means."""
        activations = self._active(passage_max)
        starts = offsets[:-1]
        mean = np.add.reduceat(activations, starts, axis=1) / np.diff(offsets).astype(
            activations.dtype
        )
        return np.vstack([np.maximum.reduceat(activations, starts, axis=1), mean])

    def _output(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self.weights @ features + self.bias).astype(np.float64) / 2
        )

    def gradients(
        self, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of a batch's mean log loss with respect to the dense parameters and `vectors`."""
        responses = self._responses(vectors)
        passage_counts = np.diff(offsets)
        max_idx = responses.argmax(axis=2, keepdims=True)
        text_idx = owners(passage_counts)
        passage_max = np.take_along_axis(responses, max_idx, axis=2)[..., 0]
        activations = self._active(passage_max)
        features = self._pooled(passage_max, offsets)
        d_logit = ((self._output(features) - labels) / len(labels)).astype(
            vectors.dtype
        )

        d_max, d_mean = np.split(np.outer(self.weights, d_logit), 2)
        is_max = activations == features[: len(activations), text_idx]
        ties = np.add.reduceat(is_max, offsets[:-1], axis=1)
        d_passage = (
            is_max * (d_max / ties)[:, text_idx]
            + (d_mean / passage_counts)[:, text_idx]
        ) * (activations > 0)
        d_responses = np.zeros_like(responses)
        np.put_along_axis(d_responses, max_idx, d_passage[..., None], axis=2)
        d_responses = d_responses.reshape(len(activations), -1)

        d_filters = np.empty_like(self.filters)
        d_vectors = np.zeros_like(vectors)
        for k in range(_MAX_KERNEL_WIDTH):
            input_slice = slice(k, k + d_responses.shape[1])
            d_filters[k] = d_responses @ vectors[input_slice]
            d_vectors[input_slice] += d_responses.T @ self.filters[k]
        d_dense = {
            "filters": d_filters * _build_kernel_mask(),
            "filter_bias": d_responses.sum(axis=1),
            "weights": features @ d_logit,
            "bias": d_logit.sum(keepdims=True),
        }
        return d_dense, d_vectors


def train_text_cnn(
    texts: pa.Array, labels: np.ndarray, steps: int = 400, seed: int = 0
) -> TextCnn:
    """Train on texts with boolean labels. Unless both classes are present, every text gets the same score."""
    rng = np.random.default_rng(seed)
    words = _tokenize(texts)
    model = _initialize_model(words, labels, rng)
    if labels.all() or not labels.any():
        model.weights[:] = 0
        return model

    rows, (sequence, offsets) = _lookup_embedding_rows(
        model.slots, words
    ), _build_padded_sequence(words)
    dense_params = {
        name: getattr(model, name)
        for name in ("filters", "filter_bias", "weights", "bias")
    }
    optimizer = Adam(dense_params, rate=_DENSE_RATE, steps=steps, epsilon=1e-3)
    for _ in range(steps):
        batch = rng.integers(len(labels), size=_BATCH_TEXTS)
        lengths = np.diff(offsets)[batch]
        positions = concat_ranges(
            offsets[batch] * PASSAGE_WORDS, lengths * PASSAGE_WORDS
        )
        batch_rows = rows[
            np.append(sequence[positions], sequence[: _MAX_KERNEL_WIDTH - 1])
        ]
        vectors = sum(
            model.embeddings.take(row_ids, axis=0) for row_ids in batch_rows.T
        )
        d_dense, d_vectors = model.gradients(
            vectors, counts_to_offsets(lengths), labels[batch]
        )
        optimizer.step(d_dense)
        # Plain SGD keeps a rare word's updates proportional to its few examples; Adam would overfit to them.
        has_gradient = d_vectors.any(axis=1)
        updated_rows = batch_rows[has_gradient].ravel()
        for dimension, update in zip(
            model.embeddings.T, _EMBEDDING_RATE * d_vectors[has_gradient].T
        ):
            np.subtract.at(dimension, updated_rows, update.repeat(rows.shape[1]))
        model.embeddings[-1] = 0
    return model


def _initialize_model(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize small random weights, with noisy-OR scores in dimension 0 and a keyword filter that reads them.

    Max pooling only backpropagates through the window with the highest response, and a random filter would rarely
    select the few informative words.
    """
    slots, slot_indices = np.unique(_hash_to_slots(words), return_inverse=True)
    doc_freqs = np.zeros(len(slots), np.int64)
    positive_slots = []
    for is_positive, (start, stop) in zip(labels, pairwise(words.bounds)):
        text_slots = _sorted_unique(slot_indices[words.ids[start:stop]])
        text_slots = text_slots[slots[text_slots] != 0]
        doc_freqs[text_slots] += 1
        if is_positive:
            positive_slots.append(text_slots)
    top_idx = np.sort(
        np.argsort(-doc_freqs, kind="stable")[
            : min(EMBEDDING_ROWS, np.count_nonzero(doc_freqs > 1))
        ]
    )

    embeddings = rng.normal(0, 0.03, (len(top_idx) + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:-1, 0], embeddings[-1] = (
        _fit_noisy_or(positive_slots, doc_freqs)[top_idx],
        0,
    )
    filters = (
        rng.normal(
            0,
            0.3,
            (_MAX_KERNEL_WIDTH, len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH, DIMENSIONS),
        )
        * _build_kernel_mask()
    )
    weights = rng.normal(0, 0.3, (2, filters.shape[1]))
    filters[0, 0], weights[:, 0] = 4 * np.eye(DIMENSIONS)[0], _PRIOR_WEIGHTS
    dense_params = (
        filters,
        np.zeros(filters.shape[1]),
        weights.ravel(),
        np.array([-4.0]),
    )
    return TextCnn(
        slots[top_idx],
        embeddings,
        *(param.astype(np.float32) for param in dense_params),
    )


def _fit_noisy_or(
    positive_slots: list[np.ndarray], doc_freqs: np.ndarray
) -> np.ndarray:
    """Fit a noisy-OR model by EM and return the probability that each slot alone makes a text positive.

    A word that accounts for a text's label explains away its other words, however often the text is duplicated.
    """
    if not positive_slots:
        return np.zeros(len(doc_freqs))
    text_idx = owners([len(text_slots) for text_slots in positive_slots])
    slot_idx = np.concatenate(positive_slots)
    slot_probs = np.full(len(doc_freqs), _UNEXPLAINED_CHANCE)
    for _ in range(30):
        text_probs = -np.expm1(
            np.bincount(text_idx, np.log1p(-slot_probs[slot_idx])) - _UNEXPLAINED_CHANCE
        )
        expected_counts = slot_probs * np.bincount(
            slot_idx, 1 / text_probs[text_idx], len(doc_freqs)
        )
        slot_probs = expected_counts / (doc_freqs + 2)
    return np.maximum(expected_counts - _COINCIDENCES, 0) / np.maximum(
        doc_freqs - _COINCIDENCES + 1, 1
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _hash_to_slots(words: Words) -> np.ndarray:
    """Return slots with shape (distinct words, hashes). Prefixes longer than the word get slot 0, which has no row."""
    hashes = np.column_stack(
        [words.vocabulary_hashes(), mix64(words.beginnings(PREFIX_LENGTHS))]
    )
    return (hashes % np.uint64(HASH_SLOTS)).astype(np.int32)


def _lookup_embedding_rows(slots: np.ndarray, words: Words) -> np.ndarray:
    """Return the embedding row indices for each distinct word, followed by those for padding."""
    return np.vstack(
        [
            find_in_sorted(slots, _hash_to_slots(words)),
            np.full(1 + len(PREFIX_LENGTHS), -1),
        ]
    )


def _build_padded_sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids, with each text padded on both sides to whole passages, and the text offsets in passages."""
    offsets = counts_to_offsets(
        -(-(words.counts + _MAX_KERNEL_WIDTH - 1) // PASSAGE_WORDS)
    )
    sequence = np.full(
        offsets[-1] * PASSAGE_WORDS + _MAX_KERNEL_WIDTH - 1,
        len(words.vocabulary),
        np.int32,
    )
    sequence[
        concat_ranges(
            offsets[:-1] * PASSAGE_WORDS + _MAX_KERNEL_WIDTH - 1, words.counts
        )
    ] = words.ids
    return sequence, offsets


def _build_kernel_mask() -> np.ndarray:
    return (
        np.arange(_MAX_KERNEL_WIDTH)[:, None]
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    )[..., None]
