"""Batched BM25 scoring of one block: approximate for all pairs, exact for selected candidates."""

from __future__ import annotations

import math

import numpy as np

from cupel.llm.block_index import Block, select_frequent_terms, build_term_positions
from cupel.llm.bm25 import compute_bm25_weights
from cupel.llm.ragged import Ragged, concat_ranges, factorize

_PAIR_BATCH_SIZE = 64
# Scoring one pair individually costs about as much as this many cells of a matrix product.
_PAIR_COST = 24
# Adding one term match to a score costs about as much as this many multiplies in a matrix product.
_MATCH_COST = 800
# Building a matrix column costs about as much as multiplying it with this many documents.
_COLUMN_COST = 64
_MATCH_BATCH_SIZE = 1 << 16


class QueryTerms:
    """A bitmap index from each query term to the queries that contain it."""

    def __init__(self, queries: Ragged, n_terms: int) -> None:
        unique_terms, indices = factorize(queries.values, n_terms)
        self.n_terms = n_terms
        self._rows = build_term_positions(unique_terms, n_terms)
        query_idx = np.arange(len(queries))
        row_bytes = 8 * math.ceil(len(queries) / 64)
        self._bits = np.zeros((len(unique_terms) + 1, row_bytes), np.uint8)
        indices *= row_bytes
        indices += np.repeat((query_idx >> 3).astype(np.int32), queries.lengths)
        bits = np.repeat((128 >> (query_idx & 7)).astype(np.uint8), queries.lengths)
        np.add.at(self._bits.reshape(-1), indices, bits)

    def held(self, terms: np.ndarray) -> np.ndarray:
        """Return a mask of the ``terms`` in each query, possibly padded with all-false rows."""
        packed = self._bits[self._rows[terms]].T.copy()
        mask = (
            packed[:, None] & (np.uint8(128) >> np.arange(8, dtype=np.uint8))[:, None]
            != 0
        )
        return mask.reshape(8 * len(packed), len(terms))

    def count(self, terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Count how many of ``queries`` contain each term."""
        return np.bitwise_count(self._among(terms, queries).view(np.uint64)).sum(
            axis=1, dtype=int
        )

    def holders(self, terms: np.ndarray, queries: np.ndarray) -> Ragged:
        """Return, for each term, the positions of the ``queries`` that contain it."""
        packed = self._among(terms, queries).ravel()
        n_bits = 8 * self._bits.shape[1]
        nonzero_bytes = np.flatnonzero(packed != 0)
        set_bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
        cells = nonzero_bytes[set_bits >> 3] << 3 | set_bits & 7
        offsets = np.searchsorted(cells, np.arange(len(terms) + 1) * n_bits)
        return Ragged(
            build_term_positions(queries, n_bits)[cells - cells // n_bits * n_bits],
            offsets,
        )

    def _among(self, terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        query_mask = np.bincount(queries, minlength=8 * self._bits.shape[1]) > 0
        return self._bits[self._rows[terms]] & np.packbits(query_mask)


class Scorer:
    """Scores selected ``rows`` of a block against ``queries``, addressing both by position.

    ``term_mask`` flags each query's common terms. Those, and rare terms that match many
    query-document pairs, are scored by matrix product. The rest are scored one match at a time.
    """

    def __init__(
        self,
        block: Block,
        rows: np.ndarray,
        terms: QueryTerms,
        queries: np.ndarray,
        term_mask: np.ndarray,
    ) -> None:
        self.queries = queries
        self.numbers = block.numbers[rows]
        self._block, self._rows = block, rows
        self._holds = term_mask
        self._weighted = block.weighted(term_mask)
        rare, self._rare_weights = block.rare_of(rows)
        unique_terms, codes = factorize(rare.values, terms.n_terms)
        n_matches = terms.count(unique_terms, queries) * np.bincount(codes)
        dense_idx = select_frequent_terms(
            n_matches, len(queries) * (len(rows) + _COLUMN_COST) / _MATCH_COST
        )
        if (
            n_matches[dense_idx].sum() * _MATCH_COST
            < len(queries) * len(rows) * _COLUMN_COST
        ):
            dense_idx = dense_idx[:0]
        self._rare = rare.holding(codes)
        self._columns = build_term_positions(dense_idx, len(unique_terms))
        self._holds_busy = terms.held(unique_terms[dense_idx])[queries].astype(
            np.float32
        )
        is_sparse = (n_matches > 0) & (self._columns < 0)
        lengths = np.zeros(len(unique_terms), np.int64)
        postings = terms.holders(unique_terms[is_sparse], queries)
        lengths[is_sparse] = postings.lengths
        self._holders = Ragged.of_lengths(postings.values, lengths)

    def rough(self, n_queries: int, documents: np.ndarray) -> np.ndarray:
        """Score the documents against the first ``n_queries`` queries, in single precision."""
        scores = self._block.rough_scores(
            self._weighted[:n_queries], self._rows[documents]
        )
        self._add_rare(scores, documents)
        return scores

    def exact(
        self, query_idx: np.ndarray, documents: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Score ``documents[doc_idx[i]]`` against query ``query_idx[i]``, in double precision."""
        block, rows = self._block, self._rows[documents]
        weights = compute_bm25_weights(
            block.counts_of(rows), block.rarities, block.dampings[rows, None]
        )
        rare_scores = np.zeros((query_idx.max() + 1, len(documents)))
        self._add_rare(rare_scores, documents)
        return (
            _compute_dot_products(self._holds, query_idx, weights, doc_idx)
            + rare_scores[query_idx, doc_idx]
        )

    def _add_rare(self, scores: np.ndarray, documents: np.ndarray) -> None:
        terms = self._rare.take(documents)
        indices = concat_ranges(self._rare.offsets[documents], terms.lengths)
        doc_idx = terms.owners()
        weights = self._rare_weights[indices].astype(scores.dtype)
        if n_dense := self._holds_busy.shape[1]:
            matrix = np.zeros((n_dense + 1, len(documents)), scores.dtype)
            matrix[self._columns[terms.values], doc_idx] = weights
            scores += (
                self._holds_busy[: len(scores)].astype(scores.dtype, copy=False)
                @ matrix[:-1]
            )
        postings = self._holders.where(self._holders.values < len(scores))
        row_starts = postings.holding(postings.values * len(documents))
        n_matches = postings.lengths
        splits = (
            np.flatnonzero(
                np.diff(np.cumsum(n_matches[terms.values]) // _MATCH_BATCH_SIZE)
            )
            + 1
        )
        for batch in np.split(np.arange(len(weights)), splits):
            cells = row_starts.take(terms.values[batch])
            increments = np.repeat(weights[batch], cells.lengths)
            np.add.at(
                scores.ravel(),
                cells.values + np.repeat(doc_idx[batch], cells.lengths),
                increments,
            )


def _compute_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute ``(left @ right.T)[rows, columns]``, accumulating in double precision.

    Only columns requested by many rows use a full matrix product; the rest are computed per pair.
    """
    unique_rows, rows = factorize(rows, len(left))
    left = left[unique_rows]
    sums = np.empty(len(rows))
    dense_cols = np.flatnonzero(np.bincount(columns) * _PAIR_COST > len(left))
    positions = build_term_positions(dense_cols, len(right))[columns]
    if len(dense_cols):
        sums = (left.astype(np.float64) @ right[dense_cols].astype(np.float64).T)[
            rows, positions
        ]
    sparse_pairs = np.flatnonzero(positions < 0)
    for start in range(0, len(sparse_pairs), _PAIR_BATCH_SIZE):
        batch = sparse_pairs[start : start + _PAIR_BATCH_SIZE]
        sums[batch] = np.einsum(
            "pt,pt->p", left[rows[batch]], right[columns[batch]], dtype=np.float64
        )
    return sums
