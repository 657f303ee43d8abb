"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest.

Spark computes each document's cumulative offset in group order. A binary search then finds the
smallest capacity at which greedy filling stays within the number of shards. Each iteration fetches
only the groups near its split points, so the full list of groups stays on the cluster.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import scratch, checkpoint_to_parquet
from cupel.llm.documents import deduplicate_by_id
from cupel.llm.ordering import add_running_totals

# Group boundaries are fetched in pages of this many size units, which caps the groups per page.
PAGE_SIZE = 1 << 20


class Boundary(NamedTuple):
    """A boundary between two groups: the total size and count of the preceding documents."""

    position: int
    n_documents: int


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard`` and ``slot``, the 0-based index within the shard.

    Documents are ordered by ``group_key``, then id, and a group is never split. Null keys form a
    regular group. A group that exceeds the capacity gets its own shard, and the other shards stay
    balanced. With fewer groups than shards, trailing shards are empty; empty input returns no rows.
    A size that is null or below 1 counts as 1. For null and duplicate ids, see
    ``deduplicate_by_id``.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    clamped_size = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    with scratch(documents.sparkSession, "sharding") as materialize:
        doc_sizes = deduplicate_by_id(
            materialize(
                documents.select("doc_id", group_key.alias("group"), clamped_size)
            )
        )
        amounts = {"position": F.col("size"), "n_before": F.lit(1)}
        with_offsets = materialize(
            add_running_totals(doc_sizes, ["group", "doc_id"], amounts, materialize)
        )
        splits = _GroupBoundaries(
            materialize(_extents(with_offsets)), page_size
        ).minimax_cuts(n_shards)

        shard = _find_floor_index(
            [split.position for split in splits], F.col("position")
        )
        shard_start_index = F.get(
            _long_array_literal([split.n_documents for split in splits]), "shard"
        )
        slot = (F.col("n_before") - shard_start_index).alias("slot")
        assignments = with_offsets.withColumn("shard", shard).select(
            "doc_id", "size", "shard", slot
        )
        return checkpoint_to_parquet(assignments, "shards")


def write_shards(documents: DataFrame, assignments: DataFrame, folder: str) -> None:
    """Write each shard from ``assign_shards`` to ``folder/shard=N``, in slot order.

    Each row has ``slot`` and ``document``, a struct of all the document's columns. A large shard
    is written by multiple tasks, with one contiguous range of slots per file.
    """
    doc_structs = deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    sharded = doc_structs.join(assignments, "doc_id").select(
        "shard", "slot", "document"
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _extents(with_offsets: DataFrame) -> DataFrame:
    extents = with_offsets.groupBy("group").agg(
        F.min("position").alias("start"),
        F.min("n_before").alias("n_before"),
        F.max(F.col("position") + F.col("size")).alias("end"),
        F.max(F.col("n_before") + 1).alias("n_through"),
    )
    return extents.drop("group")


class _GroupBoundaries:
    """Group boundaries, loaded lazily in pages around candidate split points."""

    def __init__(self, extents: DataFrame, page_size: int) -> None:
        total_size, max_group_size = extents.agg(
            F.max("end"), F.max(F.col("end") - F.col("start"))
        ).first()
        self._extents = extents
        self._page_size = page_size
        self._total = total_size or 0
        self._largest = max_group_size or 0
        self._pages: set[int] = set()
        self._borders = [Boundary(0, 0)]

    def minimax_cuts(self, n_shards: int) -> list[Boundary]:
        """Return the start boundary of each shard at the smallest feasible capacity."""
        ideal_size = -(-self._total // n_shards)
        low = ideal_size if self._largest <= ideal_size else 1
        high = ideal_size + self._largest
        while low < high:
            capacity = (low + high) // 2
            if self._greedy_cuts(capacity, n_shards):
                high = capacity
            else:
                low = capacity + 1
        return self._greedy_cuts(high, n_shards)

    def _greedy_cuts(self, capacity: int, n_shards: int) -> list[Boundary]:
        """Greedily fill shards to ``capacity`` and return their starts, or ``[]`` if infeasible."""
        splits = [Boundary(0, 0)]
        while len(splits) <= n_shards:
            limit = splits[-1].position + capacity
            if limit >= self._total:
                return splits
            if limit // self._page_size not in self._pages:
                self._fetch(
                    range(limit, self._total, capacity)[: n_shards + 1 - len(splits)]
                )
            next_index = bisect_right(self._borders, limit, key=attrgetter("position"))
            is_oversized = self._borders[next_index - 1] == splits[-1]
            split = self._borders[next_index if is_oversized else next_index - 1]
            if split.position == self._total:
                return splits
            splits.append(split)
        return []

    def _fetch(self, positions: Sequence[int]) -> None:
        """Load the page for the next split point and prefetch likely pages for later ones."""
        pages = {position // self._page_size for position in positions} - self._pages
        page_starts = sorted(page * self._page_size for page in pages)
        last_page_start = F.get(
            _long_array_literal(page_starts),
            _find_floor_index(page_starts, F.col("end") - 1),
        )
        overlaps = (F.col("end") > page_starts[0]) & (
            F.col("start") < last_page_start + self._page_size
        )
        boundaries = set(self._borders)
        for extent in self._extents.where(overlaps).collect():
            boundaries |= {
                Boundary(extent.start, extent.n_before),
                Boundary(extent.end, extent.n_through),
            }
        self._borders = sorted(boundaries)
        self._pages |= pages


def _find_floor_index(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search for the index of the last element <= ``value``, or 0 if there is none."""
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    array = _long_array_literal(sorted_values)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(array, index + step) <= value, index + step
        ).otherwise(index),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
