"""A convolutional text classifier in numpy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
word embeddings, filters of several widths, max pooling over the text, and a logistic output. A
word's embedding is the sum of the hashed embeddings of the word and its stems. Pooling keeps each
filter's top two activations to distinguish a single occurrence of a word from repeated ones.

Output weights are non-negative, so no amount of benign text can cancel out a positive passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cupel.llm.ragged import (
    Ragged,
    iter_slices_with_cleanup,
    concat_ranges,
    mark_run_starts,
)
from cupel.llm.words import to_code_points, mix_hashes, split_words

DIMENSIONS = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOL_TOP_K = 2
STEM_LENGTHS = (3, 5, 7)

BATCH_SIZE = 32
MIN_STEPS = 200
EPOCHS = 3
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.02
NOISY_OR_ITERATIONS = 12
# Pseudocount of negative texts per hash, which shrinks the probabilities of rare hashes toward 0.
PRIOR_TEXTS = 5

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TextCnn:
    """A text CNN. ``embeddings`` has one row for each of the sorted ``hashes``, then a zero row.

    The zero row is used for padding and for hashes seen in fewer than two training texts.
    ``filters`` has one row per filter, zero-padded beyond the filter's width.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of label 1 for each full text."""
        return np.concatenate(
            [
                self._logits(chunk)
                for chunk in iter_slices_with_cleanup(texts, _CHUNK_BYTES)
            ]
        )

    def _logits(self, texts: pa.Array) -> np.ndarray:
        vocabulary, words = split_words(texts)
        windows = self.windows(
            self.padded(words.expand(self.rows(_hash_words(vocabulary))))
        )
        _, pooled = self.pooled(windows)
        return (pooled * self.output).sum(axis=(1, 2)) + self.output_bias

    def pooled(self, windows: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Apply k-max pooling. Return window indices and activations, shaped (text, k, filter)."""
        responses = self.filters @ windows.values.T
        filter_ids = np.arange(len(self.filters))
        top_indices = np.empty((len(windows), POOL_TOP_K, len(filter_ids)), np.int64)
        for text_top_indices, (start, end) in zip(
            top_indices, pairwise(windows.offsets)
        ):
            for indices in text_top_indices:
                indices[:] = start + responses[:, start:end].argmax(axis=1)
                responses[filter_ids, indices] = -np.inf
        top_responses = (windows.values[top_indices] * self.filters).sum(axis=3)
        return top_indices, np.maximum(top_responses + self.filter_biases, 0)

    def rows(self, word_hashes: Ragged) -> Ragged:
        """Map each hash to its row index in ``embeddings``."""
        return word_hashes.holding(_lookup_indices(self.hashes, word_hashes.values))

    def padded(self, texts: Ragged) -> Ragged:
        """Insert padding before each text and after the last, so no window spans two texts."""
        pad_positions = np.repeat(texts.offsets, _MAX_KERNEL_WIDTH - 1)
        values = np.insert(texts.values, pad_positions, len(self.hashes), axis=0)
        return Ragged.of_lengths(
            values, np.append(texts.lengths, 0) + _MAX_KERNEL_WIDTH - 1
        )

    def windows(self, padded: Ragged) -> Ragged:
        """Return each text's sliding windows of concatenated word embeddings."""
        embedded = sum(self.embeddings.take(rows, axis=0) for rows in padded.values.T)
        window_view = sliding_window_view(
            embedded.ravel(), _MAX_KERNEL_WIDTH * DIMENSIONS
        )[::DIMENSIONS]
        return Ragged(np.ascontiguousarray(window_view), padded.offsets[:-1])


def fit_text_cnn(texts: pa.ChunkedArray, labels: np.ndarray, seed: int) -> TextCnn:
    """Train a classifier on texts with 0/1 labels. With no training data, every logit is 0."""
    rng = np.random.default_rng(seed)
    tokenized = map(split_words, iter_slices_with_cleanup(texts, _CHUNK_BYTES))
    chunks = [(words, _hash_words(vocabulary)) for vocabulary, words in tokenized]
    network = _init_network(*_fit_noisy_or(chunks, labels), rng)
    if not len(labels):
        return network

    chunks = [(words, network.rows(hashes)) for words, hashes in chunks]
    samples = [(words[i], rows) for words, rows in chunks for i in range(len(words))]
    optimizer = _Adam(
        [network.filters, network.filter_biases, network.output, network.output_bias]
    )
    n_steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_SIZE)
    for lr_scale in np.linspace(1, 0, n_steps):
        batch_indices = rng.choice(
            len(labels), min(BATCH_SIZE, len(labels)), replace=False
        )
        sequences = [
            rows.take(words).values
            for words, rows in (samples[i] for i in batch_indices)
        ]
        batch = Ragged.of_lengths(np.concatenate(sequences), list(map(len, sequences)))
        dense_grads, embedding_rows, embedding_grads = _compute_gradients(
            network, batch, labels[batch_indices]
        )
        optimizer.step(dense_grads, lr_scale * LEARNING_RATE)
        np.subtract.at(
            network.embeddings,
            embedding_rows,
            lr_scale * EMBEDDING_LEARNING_RATE * embedding_grads,
        )
        network.embeddings[-1] = 0
        np.maximum(network.output, 0, out=network.output)
    return network


def _hash_words(tokens: pa.Array) -> Ragged:
    """Return the stem hashes and full-word hash for each run of letters in each token."""
    code_points = to_code_points(tokens)
    boundaries = np.flatnonzero(np.diff(code_points.values > 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    positions = concat_ranges(np.zeros_like(starts), ends - starts).astype(np.uint64)
    terms = mix_hashes(
        code_points.values[code_points.values > 0] + (positions << np.uint64(21))
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), terms))
    offsets = np.flatnonzero(positions == 0)[:, None]
    lengths = (ends - starts)[:, None]
    max_lengths = np.array([*STEM_LENGTHS, np.iinfo(np.int32).max])
    prefix_hashes = (
        prefix_sums[offsets + np.minimum(lengths, max_lengths)] - prefix_sums[offsets]
    )
    # Salt the hashes to distinguish a complete word from the same prefix of a longer word.
    salts = (2 * max_lengths + (lengths > max_lengths)).astype(np.uint64)
    hashes = mix_hashes(prefix_hashes + salts) >> np.uint64(32)
    return Ragged(
        hashes.astype(np.uint32), np.searchsorted(starts, code_points.offsets)
    )


def _get_distinct_hashes(words: Ragged, hashes: Ragged) -> Ragged:
    text_hashes = words.expand(hashes)
    rows = (np.sort(text_hashes[i], axis=None) for i in range(len(text_hashes)))
    return Ragged.of_rows([row[mark_run_starts(row)] for row in rows], np.uint32)


def _find_repeated_hashes(
    chunks: list[tuple[Ragged, Ragged]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that occur in at least two texts, and their document frequencies."""
    hashes = np.concatenate([_get_distinct_hashes(*chunk).values for chunk in chunks])
    hashes.sort()
    boundaries = np.flatnonzero(
        np.diff(hashes[1:] == hashes[:-1], prepend=False, append=False)
    )
    return hashes[boundaries[::2]], boundaries[1::2] - boundaries[::2] + 1


def _fit_noisy_or(
    chunks: list[tuple[Ragged, Ragged]], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the repeated hashes and the noisy-OR probability that each alone causes label 1.

    Max pooling propagates gradients to only a few words per text, so a randomly initialized network
    is slow to find rare predictive words and overfits instead. Initializing one embedding dimension
    from these probabilities steers it toward the few words that explain many labels.
    """
    hashes, doc_freqs = _find_repeated_hashes(chunks)
    positive_chunks, offset = [], 0
    for chunk in chunks:
        text_hashes = _get_distinct_hashes(*chunk)
        positive_hashes = text_hashes.take(
            np.flatnonzero(labels[offset : offset + len(text_hashes)])
        )
        indices = _lookup_indices(hashes, positive_hashes.values)
        positive_chunks.append(
            positive_hashes.holding(indices).where(indices < len(hashes))
        )
        offset += len(text_hashes)

    hash_probs = np.full(len(hashes), 1e-3)
    for _ in range(NOISY_OR_ITERATIONS):
        log_inactive_probs = np.log1p(-hash_probs)
        weight_sums = np.zeros(len(hashes))
        for texts in positive_chunks:
            text_probs = -np.expm1(
                texts.holding(log_inactive_probs[texts.values]).reduce(np.add)
            )
            weights = np.repeat(1 / np.maximum(text_probs, 1e-9), texts.lengths)
            np.add.at(weight_sums, texts.values, weights)
        hash_probs *= weight_sums / (doc_freqs + PRIOR_TEXTS)
    return hashes, hash_probs


def _lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, values).astype(np.int32)
    indices[np.append(sorted_keys, np.uint32(0))[indices] != values] = len(sorted_keys)
    return indices


def _init_network(
    hashes: np.ndarray, hash_probs: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    embeddings = rng.normal(0, 0.01, (len(hashes) + 1, DIMENSIONS)).astype(np.float32)
    embeddings[:-1, 0] = DIMENSIONS * hash_probs
    embeddings[-1] = 0
    filters = (
        rng.normal(0, 0.2, _build_filter_mask().shape) * _build_filter_mask()
    ).astype(np.float32)
    biases = np.full(len(filters), 0.1, np.float32)
    output = np.zeros((POOL_TOP_K, len(filters)))
    return TextCnn(hashes, embeddings, filters, biases, output, np.zeros(1))


def _build_filter_mask() -> np.ndarray:
    """Return a mask of the window values within each filter's kernel width."""
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(_MAX_KERNEL_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS


def _compute_gradients(
    network: TextCnn, texts: Ragged, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the log loss. Return dense gradients, embedding indices and their gradients."""
    padded = network.padded(texts)
    windows = network.windows(padded)
    top_indices, pooled = network.pooled(windows)
    errors = (
        sigmoid((pooled * network.output).sum(axis=(1, 2)) + network.output_bias)
        - labels
    )
    conv_grads = errors[:, None, None] * network.output * (pooled > 0)
    dense_grads = [
        np.einsum("tpf,tpfi->fi", conv_grads, windows.values[top_indices])
        * _build_filter_mask(),
        conv_grads.sum(axis=(0, 1)),
        np.tensordot(errors, pooled, 1),
        errors.sum(keepdims=True),
    ]
    embedding_grads = (conv_grads[..., None] * network.filters).reshape(
        -1, 1, DIMENSIONS
    )
    return (
        dense_grads,
        padded.values[(top_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()],
        embedding_grads,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2014). Updates the given weight arrays in place."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self._weights, self._n_steps = weights, 0
        self._moments = [np.zeros((2, *array.shape)) for array in weights]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        for weights, (mean, mean_square), gradient in zip(
            self._weights, self._moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            weights -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
