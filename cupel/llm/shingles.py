"""Build each document's set of word shingles, sorted by ascending document frequency.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents
are hash-partitioned into blocks. Each block pre-aggregates its shingles and sends the four-byte
keys and counts to their reducers (the ``tally`` column), which return the corpus-wide counts in
the same order. This limits skew: even a shingle found in a third of all documents reaches its
reducer only once per block.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.ragged import (
    Ragged,
    iter_slices_with_cleanup,
    concat_ranges,
    release_memory,
    mark_run_starts,
    group_runs,
)
from cupel.llm.words import mix_hashes, split_words

BLOCK_BYTES = 4 << 20
# Number of 64-bit words per suffix signature. Each bit is the parity of a bucket's shingle count.
SIGNATURE_WORDS = 4

_COUNTS_SCHEMA = "tally long, block long, keys binary, counts binary"
_TOTALS_SCHEMA = "tally long, block long, totals binary"
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, shared array<long>, signatures array<long>"
)
_RESULT_BYTES = 1 << 20
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def build_ordered_sets(
    texts_df: DataFrame,
    excluded_df: DataFrame,
    n_bytes: int,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build frequency-ordered shingle sets for ``texts_df``, skipping the ids in ``excluded_df``.

    ``n_bytes`` is the total size of the texts.

    Returns ``doc_id``, ``n_shingles``, ``shared`` and ``signatures``. Shingles unique to one
    document sort first and cannot match, so ``shared`` omits them. It is empty if no shared
    shingle falls in the prefix, the part of the set that any match at ``threshold`` must overlap.
    For each shared shingle in the prefix, ``signatures`` holds ``SIGNATURE_WORDS`` values that
    summarise the shingles after it.
    """
    n_blocks = n_bytes // block_bytes + 1
    shingler = _Shingler(shingle_words, threshold, n_blocks)
    # Add excluded ids as tombstone rows with null text to avoid a join against the texts.
    combined_df = texts_df.unionByName(
        excluded_df.select("doc_id"), allowMissingColumns=True
    )
    blocked_df = combined_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    )
    blocks = blocked_df.groupBy("block")
    counts_df = blocks.applyInArrow(
        lambda block: _rebatch_and_release_memory(shingler.count(block)), _COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("tally").applyInArrow(
        _sum_shingle_counts, _TOTALS_SCHEMA
    )
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        lambda block, global_counts: _rebatch_and_release_memory(
            shingler.order(block, global_counts)
        ),
        _SETS_SCHEMA,
    )


def build_shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``size`` words.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.values
    ]
    pad_positions = np.repeat(words.offsets[1:], size - 1)
    padded = Ragged.of_lengths(
        np.insert(word_hashes, pad_positions, 0), words.lengths + size - 1
    )
    n_windows = np.where(words.lengths > 0, np.maximum(words.lengths - size + 1, 1), 0)
    starts = concat_ranges(padded.offsets[:-1], n_windows)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        shingle_hashes = mix_hashes(shingle_hashes + padded.values[offset:][starts])

    shingles = Ragged.of_lengths(shingle_hashes, n_windows)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = mark_run_starts(shingle_hashes)
    is_first_occurrence[shingles.offsets[:-1][n_windows > 0]] = True
    return shingles.where(is_first_occurrence)


@dataclass(frozen=True)
class _Shingler:
    shingle_words: int
    threshold: Fraction
    n_tallies: int

    def count(self, block: pa.Table) -> pa.Table:
        """Return the block's shingle keys and their document counts, one row per reducer."""
        _, sets = self._sets(block)
        packed_keys, counts = np.unique(self._addresses(sets), return_counts=True)
        by_reducer = group_runs(packed_keys >> np.uint64(32))
        return pa.table(
            {
                "tally": by_reducer.values[by_reducer.offsets[:-1]].astype(np.int64),
                "block": np.full(len(by_reducer), block["block"][0].as_py()),
                "keys": by_reducer.holding(packed_keys.astype(np.uint32)).to_binary(),
                "counts": by_reducer.holding(counts.astype(np.uint32)).to_binary(),
            }
        )

    def order(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Return the block's shingle sets, sorted by global document frequency, then by hash."""
        doc_ids, sets = self._sets(block)
        _, key_indices = np.unique(self._addresses(sets), return_inverse=True)
        totals = Ragged.of_binary(
            global_counts.sort_by("tally")["totals"], np.uint32
        ).values
        doc_freqs = sets.holding(totals[key_indices])
        unshared_counts = sets.where(doc_freqs.values == 1).lengths

        shared = [np.empty(0, np.int64)] * len(sets)
        signatures = list(shared)
        for row, (size, n_unshared) in enumerate(
            zip(sets.lengths.tolist(), unshared_counts.tolist())
        ):
            n_probes = min(size - ceil(size * self.threshold) + 1, size) - n_unshared
            if n_probes > 0:
                shared[row] = sets[row][
                    doc_freqs[row].argsort(kind="stable")[n_unshared:]
                ].view(np.int64)
                signatures[row] = _compute_suffix_signatures(shared[row])[
                    :n_probes
                ].ravel()
        list_columns = [
            Ragged.of_rows(rows, np.int64).to_lists() for rows in (shared, signatures)
        ]
        column_names = ["doc_id", "n_shingles", "shared", "signatures"]
        return pa.table([doc_ids, sets.lengths, *list_columns], column_names)

    def _sets(self, block: pa.Table) -> tuple[pa.ChunkedArray, Ragged]:
        excluded_ids = block["doc_id"].filter(block["text"].is_null())
        included_docs = block.filter(pc.invert(pc.is_in(block["doc_id"], excluded_ids)))
        chunks = iter_slices_with_cleanup(included_docs["text"], 1 << 20)
        sets = [build_shingle_sets(texts, self.shingle_words) for texts in chunks]
        return included_docs["doc_id"], Ragged.stacked(sets)

    def _addresses(self, sets: Ragged) -> np.ndarray:
        """Pack each shingle's reducer id into the high 32 bits and its key into the low 32 bits.

        Collisions are rare, and colliding shingles are counted together. This inflates their
        frequency equally in every block, and prefix filtering is exact under any consistent order.
        """
        reducer_bits = (sets.values >> np.uint64(32)) * np.uint64(self.n_tallies)
        return reducer_bits & ~_LOW_32_BITS_MASK | sets.values & _LOW_32_BITS_MASK


def _rebatch_and_release_memory(result: pa.Table) -> pa.Table:
    """Split a block's result into small batches and release the memory used to compute it."""
    release_memory()
    rows_per_batch = len(result) // (result.nbytes // _RESULT_BYTES + 1) + 1
    return pa.Table.from_batches(result.to_batches(rows_per_batch), result.schema)


def _sum_shingle_counts(requests: pa.Table) -> pa.Table:
    keys = Ragged.of_binary(requests["keys"], np.uint32)
    _, key_indices = np.unique(keys.values, return_inverse=True)
    sums = np.bincount(
        key_indices, Ragged.of_binary(requests["counts"], np.uint32).values
    )
    totals = keys.holding(
        np.minimum(sums, _LOW_32_BITS_MASK).astype(np.uint32)[key_indices]
    )
    return requests.select(["tally", "block"]).append_column(
        "totals", totals.to_binary()
    )


def _compute_suffix_signatures(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap per shingle with the parity of the count of later shingles in each bucket."""
    word, bit = np.divmod((shingles >> 40) % (64 * SIGNATURE_WORDS), 64)
    bitmasks = np.zeros((len(shingles), SIGNATURE_WORDS), np.int64)
    bitmasks[np.arange(len(shingles)), word] = 1 << bit
    prefix_xor = np.bitwise_xor.accumulate(bitmasks)
    return prefix_xor ^ prefix_xor[-1]
