"""Query-directed multi-probe LSH with p-stable hashes, for maximum inner product search.

A table's bucket is a tuple of slots ``floor((a . v + b) / width)`` along Gaussian directions (Datar
et al., 2004). A neighbour outside the query's bucket most likely lies just across the slot
boundaries closest to the query, so those buckets are probed first (Lv et al., 2007). An extra
coordinate gives all indexed vectors the same norm, which reduces maximum inner product search to
nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class StableHashes:
    """LSH tables. All arrays except ``perturbations`` are indexed by table, then hash function."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    n_probes: int
    max_norm: float
    width: float = 1.0

    @classmethod
    def drawn(
        cls,
        dimensions: int,
        max_norm: float,
        n_tables: int,
        n_functions: int,
        n_probes: int,
        seed: int,
    ) -> StableHashes:
        """Create random tables for vectors of size ``dimensions`` and norm at most ``max_norm``."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_functions)
        return cls(
            directions=rng.normal(size=(*shape, dimensions + 1)),
            shifts=rng.random(shape),
            multipliers=rng.integers(-(2**63), 2**63, shape),
            perturbations=_generate_perturbations(
                n_functions, -(-4 * n_probes // n_tables)
            ),
            n_probes=n_probes,
            max_norm=max_norm,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._keys(np.floor(self._slots(np.column_stack([scaled, extra_coord]))))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the top ``n_probes`` bucket keys across all tables for each query, best first."""
        normalized = queries / np.hypot.reduce(
            queries, axis=1, keepdims=True, initial=0
        )
        slots = self._slots(np.column_stack([normalized, np.zeros(len(normalized))]))
        slot_offsets = slots - np.floor(slots)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        steps = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        boundary_order = distances.argsort(axis=2)
        costs = (
            np.take_along_axis(distances, boundary_order, 2) ** 2 @ self.perturbations.T
        )
        key_deltas = np.take_along_axis(steps, boundary_order, 2) @ self.perturbations.T
        keys = self._keys(np.floor(slots))[:, :, None] + key_deltas
        top_indices = costs.reshape(len(queries), -1).argsort(axis=1)[
            :, : self.n_probes
        ]
        return np.take_along_axis(keys.reshape(len(queries), -1), top_indices, 1)

    def recall(
        self, queries: np.ndarray, query_indices: np.ndarray, neighbours: np.ndarray
    ) -> float:
        """Return the fraction of ``neighbours`` in buckets probed by ``queries[query_indices]``."""
        probe_keys = self.probes(queries)[query_indices]
        hits = [
            (probe_keys == keys[:, None]).any(axis=1)
            for keys in self.buckets(neighbours).T
        ]
        return float(np.any(hits, axis=0).mean())

    def narrowed(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
        target_recall: float,
    ) -> StableHashes:
        """Return a copy with the smallest (cheapest) slot width that reaches ``target_recall``."""
        low, high = -10.0, 20.0
        while high - low > 0.02:
            mid = (low + high) / 2
            if (
                replace(self, width=2**mid).recall(queries, query_indices, neighbours)
                >= target_recall
            ):
                high = mid
            else:
                low = mid
        return replace(self, width=2**high)

    def _slots(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) / self.width + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Hash the table id and slots linearly, so moving to the next slot adds one multiplier."""
        table_ids = np.arange(len(self.multipliers))
        return (slots.astype(np.int64) * self.multipliers).sum(axis=2) + table_ids


def _generate_perturbations(n_functions: int, count: int) -> np.ndarray:
    """Return perturbation sets as 0/1 masks over the slot boundaries, from nearest to farthest.

    Rows are ordered by expected squared distance. Boundary ``i`` and the ``i``-th from the end
    are opposite sides of the same slot, so no set contains both.
    """
    n_boundaries = 2 * n_functions
    heap: list[tuple[int, tuple[int, ...]]] = [(1, (0,))]
    sets: list[tuple[int, ...]] = [()]
    while heap and len(sets) < count:
        _, boundaries = heapq.heappop(heap)
        if all(
            n_boundaries - 1 - boundary not in boundaries for boundary in boundaries
        ):
            sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for successor in (*boundaries[:-1], next_boundary), (
                *boundaries,
                next_boundary,
            ):
                heapq.heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
    return np.array(
        [np.isin(np.arange(n_boundaries), boundaries) for boundaries in sets], np.int64
    )
