"""Identify the language of a text from averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained by stochastic gradient descent on a bounded sample. Spark then scores held-out labelled
texts, and the accuracy observed at each confidence level becomes the calibrated score.
Inference is a map over the corpus with a fixed-size model and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.bm25 import count_terms
from cupel.llm.documents import sanitize_utf8
from cupel.llm.model_files import read_arrays, write_arrays
from cupel.llm.ragged import (
    Ragged,
    iter_slices_with_cleanup,
    release_memory,
    iter_slices,
)
from cupel.llm.training import (
    SampleBound,
    draw_balanced_sample,
    get_calibration_fold,
    fit_isotonic_regression,
    text_fingerprint,
)
from cupel.llm.words import MULTIPLIER, to_code_points, split_words

UNDETERMINED = "und"
SAMPLE_BOUND = SampleBound(n_rows=20_000, n_bytes=16 << 20)

BUCKET_BITS = 18
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4
BATCH_SIZE = 32
MIN_STEPS = 300
EPOCHS = 3
LEARNING_RATE = 0.1
# A text's gradient is divided among all its subwords, so embeddings need a higher learning rate.
EMBEDDING_LR_MULTIPLIER = 256
CONFIDENCE_LEVELS = np.linspace(0, 1, 51)
# Calibration prior: the raw softmax confidence is weighted as this many texts per level.
PRIOR_TEXTS = 2

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``embeddings`` has one column per hash bucket and ``softmax`` one per language.
    ``reliability`` is the accuracy at each of the ``CONFIDENCE_LEVELS``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    reliability: np.ndarray = field(default_factory=CONFIDENCE_LEVELS.copy)

    def identify(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return a struct of ``lang``, ``score`` (its calibrated probability) and ``rejected``.

        A text is rejected if its score is below ``min_score``. A text that is null, empty or has
        no letters gets ``und`` with score 0 and is always rejected, as is every text if the model
        learned no languages. Texts are never truncated, and ties are broken by language name.
        """

        @F.arrow_udf("lang string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = [
                self._verdicts(chunk, min_score)
                for chunk in iter_slices_with_cleanup(texts, _CHUNK_BYTES)
            ]
            return pa.concat_arrays(predictions)

        return predict_language(sanitize_utf8(text))

    def _verdicts(self, texts: pa.Array, min_score: float) -> pa.Array:
        probabilities = _softmax(self._averages(texts) @ self.softmax)
        languages = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        languages[~_has_letter(texts)] = UNDETERMINED
        scores = np.interp(
            probabilities.max(axis=1), CONFIDENCE_LEVELS, self.reliability
        )
        scores[languages == UNDETERMINED] = 0
        rejected = (scores < min_score) | (languages == UNDETERMINED)
        columns = [pa.array(languages, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def _averages(self, texts: pa.Array) -> np.ndarray:
        vocabulary, words = split_words(texts)
        subwords = _hash_subwords(vocabulary)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return words.holding(word_values.astype(np.float64)[words.values]).reduce(
                np.add
            )

        sums = [
            sum_per_text(subwords.holding(dimension[subwords.values]).reduce(np.add))
            for dimension in self.embeddings
        ]
        return (np.array(sums) / np.maximum(sum_per_text(subwords.lengths), 1)).T


def train_language_model(
    documents: DataFrame, bound: SampleBound = SAMPLE_BOUND, seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    The training sample is deduplicated by text and limited by ``bound``. The model depends only
    on the rows and ``seed``, not on row order.
    """
    label = F.col("lang").cast("string").alias("label")
    labelled = documents.where(F.isnotnull("lang")).select("text", label)
    sample = draw_balanced_sample(
        labelled, labelled.select(text_fingerprint(), "label"), bound
    )
    sample = sample.filter(_has_letter(sample["text"]))
    release_memory()
    model = _fit(sample, np.random.default_rng(seed))
    del sample
    release_memory()
    return replace(
        model, reliability=_calibrate_confidence(model, get_calibration_fold(labelled))
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory, so that later deliveries are classified consistently."""
    write_arrays(spark, path, vars(model))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    arrays = read_arrays(spark, path)
    languages = tuple(arrays.pop("languages").tolist())
    return LanguageModel(languages, **arrays)


def _hash_subwords(words: pa.Array) -> Ragged:
    """Hash each word's character n-grams into buckets, counting word boundaries as characters."""
    code_points = to_code_points(words)
    n_chars = len(code_points.values)
    padded = np.append(code_points.values, np.zeros(MAX_SUBWORD_LENGTH, np.uint64))
    is_letter = padded > 0
    buckets = np.empty((n_chars, MAX_SUBWORD_LENGTH), np.int32)
    is_subword = np.empty((n_chars, MAX_SUBWORD_LENGTH), bool)
    hashes = np.uint64(1)
    any_letter = False
    within_word = True
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes + padded[offset : offset + n_chars]) * MULTIPLIER
        any_letter = any_letter | is_letter[offset : offset + n_chars]
        buckets[:, offset] = hashes >> np.uint64(64 - BUCKET_BITS)
        is_subword[:, offset] = any_letter & within_word
        if offset:
            within_word = within_word & is_letter[offset : offset + n_chars]
    return Ragged(buckets.ravel(), code_points.offsets * MAX_SUBWORD_LENGTH).where(
        is_subword.ravel()
    )


def _compute_subword_frequencies(
    texts: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct subword buckets and their relative frequencies."""
    vocabulary, words = split_words(texts)
    word_buckets = _hash_subwords(vocabulary)
    subwords = words.expand(word_buckets.holding(word_buckets.values.astype(np.uint32)))
    buckets, counts = count_terms(subwords, 1 << BUCKET_BITS)
    frequencies = buckets.holding(
        (counts / subwords.lengths[buckets.owners()]).astype(np.float32)
    )
    return [(buckets[i], frequencies[i]) for i in range(len(texts))]


def _fit(sample: pa.Table, rng: np.random.Generator) -> LanguageModel:
    """Fit an uncalibrated model with mini-batch SGD.

    Subwords use many times the memory of their text, so they are computed per batch.
    """
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1, 1 << BUCKET_BITS)), np.zeros((1, 1))
        )
    languages, labels = np.unique(
        np.array(sample["label"], object), return_inverse=True
    )
    texts = sample.combine_chunks()["text"].chunk(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )

    n_steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_SIZE)
    for lr in np.linspace(LEARNING_RATE, 0, n_steps, dtype=np.float32):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        chunks = iter_slices(texts.take(batch_indices), 1 << 17)
        features = [
            row for chunk in chunks for row in _compute_subword_frequencies(chunk)
        ]
        mean_embeddings = np.column_stack(
            [
                embeddings.take(buckets, axis=0).T.copy() @ frequencies
                for buckets, frequencies in features
            ]
        )
        errors = _softmax(mean_embeddings.T @ weights)
        errors[np.arange(BATCH_SIZE), labels[batch_indices]] -= 1
        for (buckets, frequencies), gradient in zip(features, (weights @ errors.T).T):
            updates = np.dot(
                (lr * EMBEDDING_LR_MULTIPLIER * frequencies)[:, None], gradient[None]
            )
            embeddings[buckets] = embeddings.take(buckets, axis=0) - updates
        weights -= lr * mean_embeddings @ errors / BATCH_SIZE

    # The softmax uses at most one direction per language; drop the others to shrink the model.
    basis, reduced_weights = np.linalg.qr(weights)
    return LanguageModel(tuple(languages), basis.T @ embeddings.T, reduced_weights)


def _calibrate_confidence(model: LanguageModel, holdout: DataFrame) -> np.ndarray:
    predictions = holdout.select("label", model.identify("text").alias("verdict"))
    level = F.round(F.col("verdict.score") * (len(CONFIDENCE_LEVELS) - 1)).cast("int")
    correct_count = F.count_if(F.col("verdict.lang") == F.col("label"))
    n_texts = np.full(len(CONFIDENCE_LEVELS), float(PRIOR_TEXTS))
    n_correct = n_texts * CONFIDENCE_LEVELS
    for index, total, correct in (
        predictions.groupBy(level).agg(F.count("*"), correct_count).collect()
    ):
        n_texts[index] += total
        n_correct[index] += correct
    return fit_isotonic_regression(n_correct, n_texts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(pc.match_substring_regex(texts, r"\pL"), bool)
