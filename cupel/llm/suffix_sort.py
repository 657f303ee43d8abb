"""Sort suffixes with mergesort, using polynomial prefix hashes for comparisons.

A binary search over prefix hashes finds the longest common prefix (LCP) of two suffixes in
logarithmic time, and the next symbol determines their order. A hash collision can give a wrong
LCP, so adjacent suffixes in the result are verified symbol by symbol, and the sort is retried with
another base on failure. All comparisons at each merge level are vectorized with numpy.
"""

from __future__ import annotations

import numpy as np

from cupel.llm.ragged import group_runs

MODULUS = 2**31 - 1
# Sorting a full bucket hits a hash collision in about 1% of attempts.
MAX_ATTEMPTS = 40


def sort_suffixes(
    suffixes: np.ndarray, group_ids: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each entry's LCP length with the previous entry.

    ``suffixes`` has one row of positive symbols per suffix, terminated by at least one 0. Each run
    of equal ``group_ids`` is sorted independently, and its first entry has an LCP length of -1.
    """
    by_group = group_runs(group_ids)
    ranks = np.arange(len(group_ids)) - np.repeat(
        by_group.offsets[:-1], by_group.lengths
    )
    non_first_rows = np.flatnonzero(ranks)
    for base in np.random.default_rng(0).integers(2, modulus, MAX_ATTEMPTS).tolist():
        hashed = _HashedSuffixes(suffixes, base, modulus)
        order = _mergesort(hashed, ranks)
        previous = order[non_first_rows - 1]
        current = order[non_first_rows]
        lcp_lengths = hashed.common_extension(previous, current)
        if _verified(suffixes[previous], suffixes[current], lcp_lengths):
            lcp_array = np.full(len(group_ids), -1)
            lcp_array[non_first_rows] = np.minimum(
                lcp_lengths, suffixes.argmin(axis=1)[current]
            )
            return order, lcp_array
    raise ArithmeticError(
        f"Hashes modulo {modulus} collide too often for {len(group_ids)} suffixes"
    )


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int, modulus: int) -> None:
        self._symbols = suffixes
        self._last = suffixes.shape[1] - 1
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(self._last)]
        )
        self._hashes = np.zeros(suffixes.shape, np.int32)
        for start in range(0, len(suffixes), 1024):
            terms = suffixes[start : start + 1024, :-1] * powers
            self._hashes[start : start + 1024, 1:] = terms.cumsum(axis=1) % modulus

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP lengths of rows ``a`` and ``b``, excluding the last column."""
        length = np.zeros(len(a), np.int64)
        for bit in reversed(range(self._last.bit_length())):
            candidate = np.minimum(length + (1 << bit), self._last)
            length = np.where(
                self._hashes[a, candidate] == self._hashes[b, candidate],
                candidate,
                length,
            )
        return length

    def at_most(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``a`` is lexicographically <= its counterpart in ``b``."""
        lcp_lengths = self.common_extension(a, b)
        return self._symbols[a, lcp_lengths] <= self._symbols[b, lcp_lengths]


def _mergesort(suffixes: _HashedSuffixes, ranks: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort per group. ``ranks`` is each row's 0-based index in its group.

    Each entry of a right run is inserted into the left run by binary search.
    """
    order, width = np.arange(len(ranks)), 1
    while len(right := np.flatnonzero(ranks & width)):
        run_offsets = ranks[right] % width
        high = right - run_offsets
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_after_mid = suffixes.at_most(order[mid], order[right[active]])
            low[active[is_after_mid]] = mid[is_after_mid] + 1
            high[active[~is_after_mid]] = mid[~is_after_mid]
        # Force increasing positions so the result stays a permutation even after a hash collision.
        positions = np.maximum.accumulate(low) + run_offsets
        merged = np.full(len(order), -1)
        merged[positions] = order[right]
        merged[merged < 0] = np.delete(order, right)
        order, width = merged, 2 * width
    return order


def _verified(
    previous: np.ndarray, current: np.ndarray, lcp_lengths: np.ndarray
) -> bool:
    """Return whether every pair of rows has exactly the given LCP length and is in sorted order."""
    mismatches = previous != current
    mismatches[:, -1] = True
    rows = np.arange(len(lcp_lengths))
    in_order = previous[rows, lcp_lengths] <= current[rows, lcp_lengths]
    return np.array_equal(mismatches.argmax(axis=1), lcp_lengths) and bool(
        in_order.all()
    )
