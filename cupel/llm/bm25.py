"""One shard of a BM25 inverted index whose terms are token ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cupel.llm.ragged import Ragged, concat_ranges, group_runs

# Standard term frequency saturation and length normalization (Robertson and Zaragoza, 2009).
K1, B = 1.2, 0.75


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics that keep term weights consistent across shards."""

    n_documents: int
    mean_length: float
    document_frequencies: np.ndarray

    def rarities(self) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term."""
        return np.log((self.n_documents + 1) / (self.document_frequencies + 0.5))

    def dampings(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the count that gives a term half its max weight."""
        return K1 * (1 - B + B * lengths / self.mean_length)


def count_terms(documents: Ragged, n_terms: int) -> tuple[Ragged, np.ndarray]:
    """Return each document's distinct terms and their frequencies."""
    key_type = np.min_scalar_type((len(documents) + 1) * n_terms)
    bases = np.repeat(
        np.arange(len(documents), dtype=key_type) * n_terms, documents.lengths
    )
    keys = group_runs(np.sort(bases + documents.values))
    run_starts = keys.offsets[:-1]
    terms = (keys.values[run_starts] - bases[run_starts]).astype(documents.values.dtype)
    return Ragged(terms, np.searchsorted(run_starts, documents.offsets)), keys.lengths


def compute_bm25_weights(
    counts: np.ndarray, idf: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    """Compute each term's contribution to its document's BM25 score.

    Weights are single precision and summed in double, so that identical texts get identical scores.
    """
    return (idf * counts * (K1 + 1) / (counts + length_norms)).astype(np.float32)


def compute_term_weights(
    documents: Ragged, statistics: CorpusStatistics
) -> tuple[Ragged, np.ndarray]:
    """Return each document's distinct terms and their BM25 weights."""
    idf = statistics.rarities()
    length_norms = statistics.dampings(documents.lengths)
    terms, counts = count_terms(documents, len(idf))
    return terms, compute_bm25_weights(
        counts, idf[terms.values], length_norms[terms.owners()]
    )


class Bm25Index:
    """Maps each term to a posting list of the shard's documents and the term's weight in each."""

    def __init__(self, documents: Ragged, statistics: CorpusStatistics) -> None:
        self._terms, weights = compute_term_weights(documents, statistics)
        terms = self._terms.values
        doc_idx = self._terms.owners()
        term_order = np.argsort(terms, kind="stable")
        self._n_postings = np.bincount(
            terms, minlength=len(statistics.document_frequencies)
        )
        self._postings = Ragged.of_lengths(doc_idx[term_order], self._n_postings)
        self._posting_weights = weights[term_order]

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of ``seed`` as the query."""
        terms = self._terms[seed]
        indices = concat_ranges(self._postings.offsets[terms], self._n_postings[terms])
        return np.bincount(
            self._postings.values[indices],
            self._posting_weights[indices],
            len(self._terms),
        )
