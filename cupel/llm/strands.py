"""Pack documents into context windows using their lengths and corpus-wide search rankings.

A strand is a sequence of documents that is split into windows. Many strands are built together so
that one corpus scan serves all their seed documents. Strands are filled in turn, each greedily
taking its highest-ranked unused documents. A strand that runs out of candidates retries in the
next pass. Search depth increases only when many run out, because long rankings are expensive to
compute and merge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from cupel.llm.corpus_search import SearchRequest, Search
from cupel.llm.ragged import group_runs

# Limits the results per request. Affects the number of passes, not which documents can be found.
_CANDIDATE_BATCH_SIZE = 1 << 22
_MIN_DEPTH = 256


@dataclass
class _Strand:
    number: int
    n_tokens: int = 0
    seed: int = 0
    originals_in_window: set[int] = field(default_factory=set)


class Layout:
    """Assigns each document a strand and a starting token offset within it.

    ``original_ids`` holds sorted, consecutive ids from 0. Copies of a document share the same id.
    """

    def __init__(
        self, lengths: np.ndarray, original_ids: np.ndarray, window_size: int
    ) -> None:
        self.strands = np.zeros(len(lengths), np.int64)
        self.positions = np.zeros(len(lengths), np.int64)
        self._lengths = lengths
        self._originals = original_ids
        self._window = window_size
        self._copies = group_runs(original_ids)
        self._unused_copies = self._copies.lengths
        self._unused = np.ones(len(lengths), bool)
        self._n_unused = len(lengths)

    def grow(self, n_strands: int, search: Search) -> None:
        """Assign every document to a strand."""
        strands = [_Strand(strand_id) for strand_id in range(n_strands)]
        docs_per_pass = n_strands * math.ceil(1 + self._window / self._lengths.mean())
        max_depth = max(
            _MIN_DEPTH, min(2 * docs_per_pass, _CANDIDATE_BATCH_SIZE // n_strands)
        )
        depth = _MIN_DEPTH
        while True:
            for strand in strands:
                while self._n_unused and strand.n_tokens % self._window == 0:
                    self._append(strand, int(self._unused.argmax()))
            if not self._n_unused:
                return
            excluded_ranges = [
                (strand.number, *self._copies.offsets[original_id : original_id + 2])
                for strand in strands
                for original_id in strand.originals_in_window
                if self._unused_copies[original_id]
            ]
            seeds = np.array([strand.seed for strand in strands])
            request = SearchRequest(
                seeds,
                np.array(excluded_ranges, np.int64).reshape(-1, 3),
                self._unused,
                depth,
            )
            n_unfilled = n_strands - sum(map(self._fill, strands, search(request)))
            if n_unfilled > n_strands / 8:
                depth = min(4 * depth, max_depth)
            elif n_unfilled < n_strands / 32:
                depth = max(3 * depth // 4, _MIN_DEPTH)

    def _fill(self, strand: _Strand, ranking: np.ndarray) -> bool:
        """Append unused documents in rank order and return whether the current window is full."""
        window_end = strand.n_tokens + -strand.n_tokens % self._window
        for doc_index in map(int, ranking[self._unused[ranking]]):
            if self._originals[doc_index] not in strand.originals_in_window:
                self._append(strand, doc_index)
                if strand.n_tokens >= window_end:
                    return True
        if (
            self._n_unused
            == self._unused_copies[list(strand.originals_in_window)].sum()
        ):
            while self._n_unused and strand.n_tokens < window_end:
                self._append(strand, int(self._unused.argmax()))
        return strand.n_tokens >= window_end

    def _append(self, strand: _Strand, doc_index: int) -> None:
        start = strand.n_tokens
        original_id = int(self._originals[doc_index])
        self.strands[doc_index], self.positions[doc_index] = strand.number, start
        self._unused[doc_index] = False
        self._unused_copies[original_id] -= 1
        self._n_unused -= 1
        strand.n_tokens += int(self._lengths[doc_index])
        if start <= strand.n_tokens - strand.n_tokens % self._window:
            strand.seed, strand.originals_in_window = doc_index, set()
        strand.originals_in_window.add(original_id)
