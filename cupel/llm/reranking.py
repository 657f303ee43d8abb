"""Compute exact scores for queries against their probed buckets, one index cell at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from cupel.llm.ragged import Ragged, concat_ranges, mark_run_starts, group_runs

RESULTS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_QUERY_BATCH_SIZE = 256


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncated or zero-padded to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def search_cells(
    batches: Iterator[pa.RecordBatch], count: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` matches for each query in each cell, as ``RESULTS_SCHEMA``.

    Rows must be sorted by ``cell``, with a cell's members (``id``, ``vector``, ``part``) before its
    queries (``id``, ``vector``, ``parts``). Only members are kept in memory; queries are streamed.
    """
    cell = None
    for (cell_id, is_query), keyed_slices in groupby(
        _iter_cell_slices(batches), itemgetter(0)
    ):
        slices = map(itemgetter(1), keyed_slices)
        if not is_query:
            cell = _Cell(pa.concat_batches(list(slices)), dimensions)
            continue
        for queries in slices:
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                yield cell.search(queries.slice(start, _QUERY_BATCH_SIZE), count)


def _iter_cell_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * batch["cell"].to_numpy() + np.array(batch["parts"].is_valid())
        for start, end in pairwise(group_runs(keys).offsets):
            yield divmod(keys[start], 2), batch[start:end]


class _Cell:
    """An index cell holding the vectors of a set of bucket parts, sorted by part."""

    def __init__(self, members: pa.RecordBatch, dimensions: int) -> None:
        members = members.sort_by("part")
        self._parts = members["part"].to_numpy()
        self._ids = members["id"].to_numpy()
        self._vectors = as_matrix(members["vector"], dimensions)
        self._largest = np.abs(self._vectors).max()

    def search(self, query_batch: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return each query's top ``count`` members by exact score, breaking ties by smaller id."""
        queries = as_matrix(query_batch["vector"], self._vectors.shape[1])
        query_indices, member_indices = self._shortlist(query_batch, queries, count)
        # Sum in a fixed order so that a pair gets the same floating-point score in every cell.
        scores = np.zeros(len(query_indices))
        for query_column, member_column in zip(queries.T, self._vectors.T):
            scores += query_column[query_indices] * member_column[member_indices]

        ids = self._ids[member_indices]
        order = np.lexsort((ids, -scores, query_indices))
        order = order[
            mark_run_starts(query_indices[order]) | mark_run_starts(ids[order])
        ]
        ranked = Ragged.of_lengths(
            order, np.bincount(query_indices[order], minlength=len(query_batch))
        )
        lengths = np.minimum(ranked.lengths, count)
        top_k = order[concat_ranges(ranked.offsets[:-1], lengths)]
        list_columns = [
            Ragged.of_lengths(values[top_k], lengths).to_lists()
            for values in (ids, scores)
        ]
        return pa.record_batch(
            [query_batch["id"], *list_columns], ["query_id", "vec_ids", "scores"]
        )

    def _shortlist(
        self, query_batch: pa.RecordBatch, queries: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidate (query, member) pairs from the probed parts by matrix multiplication.

        A pair is kept if it scores within rounding error of the query's top ``count``.
        """
        query_ids = query_batch["id"].to_numpy()
        probed_parts = query_batch["parts"].flatten().to_numpy()
        part_order = np.argsort(probed_parts, kind="stable")
        probe_query_indices = np.repeat(
            np.arange(len(query_batch)), query_batch["parts"].value_lengths()
        )[part_order]
        probes_by_part = group_runs(probed_parts[part_order])
        parts = probes_by_part.values[probes_by_part.offsets[:-1]]
        starts, ends = (
            np.searchsorted(self._parts, parts, side) for side in ("left", "right")
        )

        tolerances = 1e-12 * np.abs(queries).sum(axis=1) * self._largest
        thresholds = np.full(len(query_batch), np.finfo(float).min)
        candidates = []
        for part_index, (start, end) in enumerate(zip(starts, ends)):
            query_rows = probes_by_part.holding(probe_query_indices)[part_index]
            scores = queries[query_rows] @ self._vectors[start:end].T
            scores[query_ids[query_rows, None] == self._ids[start:end]] = -np.inf
            if end - start >= count:
                kth_scores = np.partition(scores, -count, axis=1)[:, -count]
                thresholds[query_rows] = np.maximum(
                    thresholds[query_rows], kth_scores - tolerances[query_rows]
                )
            row, column = np.nonzero(scores >= thresholds[query_rows, None])
            candidates.append((query_rows[row], start + column, scores[row, column]))
        query_indices, member_indices, scores = map(np.concatenate, zip(*candidates))
        meets_threshold = scores >= thresholds[query_indices]
        return query_indices[meets_threshold], member_indices[meets_threshold]
