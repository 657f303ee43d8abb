"""A corpus-wide BM25 index, stored as a table with one row per block of similar documents.

Documents are partitioned evenly across tasks, then sorted within each partition by topic and total
weight. Each block therefore has few common terms, whose counts are stored as a dense matrix; its
other terms are stored sparsely with their weights. Topics only affect search speed: every term of
every document is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.execution import Materializer, configured
from cupel.llm.bm25 import K1, CorpusStatistics, count_terms, compute_bm25_weights
from cupel.llm.ragged import (
    Ragged,
    iter_batch_slices,
    concat_ranges,
    release_memory,
    group_runs,
)

# Score the most frequent terms by matrix product, which is faster than scanning long posting lists.
_DENSE_TERMS, _DENSE_SHARE = 1024, 1 / 32
_BLOCK_POSTINGS = 1 << 19
# Each document counts as at least this many postings, which bounds the size of a block's matrix.
_MIN_POSTINGS = 128
# Topics are fitted on a sample of about this many documents.
_TOPIC_SAMPLE, _MAX_TOPICS = 1024, 32

_TERM_COUNTS_SCHEMA = (
    "number long, damping double, total double, terms binary, counts binary"
)
# Write one row group per block, so that a scan reads only the requested blocks.
_WRITE_OPTIONS = {
    "parquet.block.size": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.bloom.filter.enabled#block": "true",
    "parquet.bloom.filter.expected.ndv#block": 1,
    "parquet.statistics.truncate.length": 8,
    "spark.sql.parquet.compression.codec": "none",
}
# Use one task per file, each loading one block at a time.
_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
}


class Block(NamedTuple):
    """A group of documents, with dense ``counts`` of common terms and sparse lists of rare terms.

    ``peaks`` holds the maximum weight of each common term, ``totals`` the sum of each document's
    weights, and ``rare_totals`` the same sum over its rare terms only.
    """

    numbers: np.ndarray
    dampings: np.ndarray
    totals: np.ndarray
    common: np.ndarray
    rarities: np.ndarray
    peaks: np.ndarray
    counts: np.ndarray
    rare_offsets: np.ndarray
    rare_terms: np.ndarray
    rare_weights: np.ndarray
    rare_totals: np.ndarray

    def counts_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the frequency of each common term in each of the given documents."""
        return self.counts.reshape(len(self.numbers), len(self.common))[rows]

    def weighted(self, term_mask: np.ndarray) -> np.ndarray:
        """Scale a mask of common terms by each term's maximum possible score contribution."""
        return term_mask * (self.rarities * (K1 + 1)).astype(np.float32)

    def rough_scores(self, query_weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Score the documents' common terms against ``weighted`` queries, in single precision."""
        saturated_tf = self.counts_of(rows).astype(np.float32)
        saturated_tf /= saturated_tf + self.dampings[rows, None].astype(np.float32)
        return query_weights @ saturated_tf.T

    def margin(self) -> np.float32:
        """Return a tolerance factor above twice the float32 error of any document's weight sum."""
        return np.float32(
            1 + (len(self.common) + np.diff(self.rare_offsets).max() + 8) * 2.0**-22
        )

    def rare_of(self, rows: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the rare terms of the given documents, and their weights."""
        lengths = self.rare_offsets[rows + 1] - self.rare_offsets[rows]
        indices = concat_ranges(self.rare_offsets[rows], lengths)
        return (
            Ragged.of_lengths(self.rare_terms[indices], lengths),
            self.rare_weights[indices],
        )

    def terms_of(self, rows: np.ndarray) -> Ragged:
        """Return all distinct terms of each of the given documents."""
        mask, (rare, _) = self.counts_of(rows) > 0, self.rare_of(rows)
        common = Ragged.of_lengths(
            np.broadcast_to(self.common, mask.shape)[mask], mask.sum(axis=1)
        )
        terms = np.insert(common.values, common.offsets[rare.owners()], rare.values)
        return Ragged(terms, common.offsets + rare.offsets)


_BLOCK_DTYPES = Block("u4", "f8", "f8", "u4", "f8", "f4", "u1", "i8", "u4", "f4", "f8")
_BLOCK_SCHEMA = ", ".join(["block long", *(f"{name} binary" for name in Block._fields)])


class BlockIndex:
    """Indexes documents with ``number`` (contiguous from 0) and ``ids``, in one file per task."""

    def __init__(
        self,
        documents: DataFrame,
        id_type: np.dtype,
        statistics: CorpusStatistics,
        n_tasks: int,
        materialize: Materializer,
    ) -> None:
        self._spark = documents.sparkSession
        self._n_tasks = n_tasks
        builder = _BlockBuilder(id_type, statistics)
        counts_df = materialize(
            documents.mapInArrow(builder.count, _TERM_COUNTS_SCHEMA)
        )
        n_topics = min(
            _MAX_TOPICS, math.ceil(math.sqrt(statistics.n_documents / n_tasks / 512))
        )
        topics_df = _assign_topics(counts_df, builder, n_topics).repartition(
            n_tasks, "number"
        )
        sorted_df = topics_df.sortWithinPartitions(
            "topic", "total", "number", ascending=False
        )
        with configured(self._spark, _WRITE_OPTIONS):
            self._blocks = materialize(
                sorted_df.mapInArrow(builder.blocks, _BLOCK_SCHEMA)
            )
        with configured(self._spark, _READ_CONF):
            members = Ragged.of_binary(
                self._blocks.select("numbers").toArrow()[0], _BLOCK_DTYPES.numbers
            )
        self._block_of = np.empty_like(members.values)
        self._block_of[members.values] = np.repeat(
            members.reduce(np.minimum), members.lengths
        )

    def scan(
        self,
        doc_numbers: np.ndarray,
        process_blocks: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> pa.Table:
        """Run ``process_blocks`` on each partition's blocks that contain any of ``doc_numbers``."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from process_blocks(_decode_blocks(batches))
            release_memory()

        block_ids = ",".join(map(str, np.unique(self._block_of[doc_numbers])))
        with configured(self._spark, _READ_CONF):
            blocks_df = self._blocks.where(f"block in ({block_ids})").coalesce(
                self._n_tasks
            )
            return blocks_df.mapInArrow(scan_partition, schema).toArrow()


class _BlockBuilder:
    """Executor-side steps that convert token ids into index blocks."""

    def __init__(self, id_type: np.dtype, statistics: CorpusStatistics) -> None:
        self.statistics = statistics
        self._id_type = id_type
        self._rarities = statistics.rarities()
        self._commonest = select_frequent_terms(statistics.document_frequencies, 1)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's distinct terms, term counts and total BM25 weight."""
        for batch in iter_batch_slices(batches, "ids", 1 << 19):
            token_ids = Ragged.of_binary(batch["ids"], self._id_type)
            terms, counts = count_terms(token_ids, len(self._rarities))
            length_norms = self.statistics.dampings(token_ids.lengths)
            weights = compute_bm25_weights(
                counts, self._rarities[terms.values], length_norms[terms.owners()]
            )
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "damping": length_norms,
                    "total": terms.holding(weights.astype(np.float64)).reduce(np.add),
                    "terms": terms.to_binary(),
                    "counts": terms.holding(counts.astype(np.uint32)).to_binary(),
                }
            )

    def profiles(self, term_counts: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return each document's IDF-weighted vector over the corpus's most frequent terms."""
        terms = Ragged.of_binary(term_counts["terms"], self._id_type)
        matrix = np.zeros((len(terms), len(self._commonest) + 1), np.float32)
        columns = build_term_positions(self._commonest, len(self._rarities))
        matrix[terms.owners(), columns[terms.values]] = 1
        return matrix[:, :-1] * self._rarities[self._commonest].astype(np.float32)

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split per-document term counts, already sorted by topic, into blocks."""
        pending, n_postings, current_key = [], 0, None
        for batch in filter(len, batches):
            lengths = Ragged.of_binary(batch["terms"], self._id_type).lengths
            cumulative = n_postings + np.cumsum(np.maximum(lengths, _MIN_POSTINGS))
            block_keys = group_runs(
                cumulative // _BLOCK_POSTINGS * _MAX_TOPICS + batch["topic"].to_numpy()
            )
            for start, length in zip(block_keys.offsets, block_keys.lengths):
                if pending and block_keys.values[start] != current_key:
                    yield self._block(pa.Table.from_batches(pending))
                    pending = []
                pending.append(batch.slice(start, length))
                current_key = block_keys.values[start]
            n_postings = cumulative[-1]
        if pending:
            yield self._block(pa.Table.from_batches(pending))
        release_memory()

    def _block(self, term_counts: pa.Table) -> pa.RecordBatch:
        terms = Ragged.of_binary(term_counts["terms"], self._id_type)
        counts = Ragged.of_binary(term_counts["counts"], np.uint32).values
        rows = terms.owners()
        length_norms = term_counts["damping"].to_numpy()
        weights = compute_bm25_weights(
            counts, self._rarities[terms.values], length_norms[rows]
        )
        common = select_frequent_terms(
            np.bincount(terms.values), _DENSE_SHARE * len(terms)
        )
        columns = build_term_positions(common, len(self._rarities))[terms.values]
        # Counts that would overflow a byte are stored with the rare terms.
        is_dense = (columns >= 0) & (counts < 256)
        matrix = np.zeros((len(terms), len(common)), np.uint8)
        matrix[rows[is_dense], columns[is_dense]] = counts[is_dense]
        max_weights = np.zeros(len(common), np.float32)
        rare = terms.where(~is_dense)
        np.maximum.at(max_weights, columns[is_dense], weights[is_dense])
        block = Block(
            numbers=term_counts["number"].to_numpy(),
            dampings=length_norms,
            totals=term_counts["total"].to_numpy(),
            common=common,
            rarities=self._rarities[common],
            peaks=max_weights,
            counts=matrix,
            rare_offsets=rare.offsets,
            rare_terms=rare.values,
            rare_weights=weights[~is_dense],
            rare_totals=rare.holding(weights[~is_dense].astype(np.float64)).reduce(
                np.add
            ),
        )
        fields = [
            [field.astype(dtype).tobytes()]
            for field, dtype in zip(block, _BLOCK_DTYPES)
        ]
        return pa.record_batch(
            [[block.numbers.min()], *fields], ["block", *Block._fields]
        )


def select_frequent_terms(frequencies: np.ndarray, min_frequency: float) -> np.ndarray:
    """Return up to ``_DENSE_TERMS`` of the most frequent terms that meet ``min_frequency``."""
    terms = np.flatnonzero(frequencies >= min_frequency)
    return terms[np.argsort(-frequencies[terms], kind="stable")[:_DENSE_TERMS]]


def build_term_positions(selected_terms: np.ndarray, n_terms: int) -> np.ndarray:
    """Map each term to its position in ``selected_terms``, or -1 if absent."""
    positions = np.full(n_terms, -1)
    positions[selected_terms] = np.arange(len(selected_terms))
    return positions


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        fields = list(
            map(Ragged.of_binary, batch.select(Block._fields).columns, _BLOCK_DTYPES)
        )
        for row in range(len(batch)):
            yield Block(*(field[row] for field in fields))


def _assign_topics(
    counts_df: DataFrame, builder: _BlockBuilder, n_topics: int
) -> DataFrame:
    """Add a ``topic`` column with the index of each document's nearest centroid."""
    step = math.ceil(builder.statistics.n_documents / _TOPIC_SAMPLE)
    sample_df = counts_df.where(f"xxhash64(number) % {step} = 0").select(
        "number", "terms"
    )
    centroids = _compute_centroids(
        builder.profiles(sample_df.toArrow().sort_by("number")), n_topics
    )

    def add_topic_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "terms", 1 << 17):
            topics = (builder.profiles(batch) @ centroids.T).argmax(axis=1)
            yield batch.append_column("topic", pa.array(topics))

    return counts_df.mapInArrow(add_topic_column, f"{_TERM_COUNTS_SCHEMA}, topic long")


def _compute_centroids(vectors: np.ndarray, n_topics: int) -> np.ndarray:
    """Greedily select medoids by cosine similarity and return each cluster's normalized mean."""
    vectors = _l2_normalize(vectors)
    similarity = vectors @ vectors.T
    max_similarity = 0
    medoids = []
    for _ in range(n_topics):
        medoids.append(np.maximum(similarity, max_similarity).sum(axis=1).argmax())
        max_similarity = similarity[medoids].max(axis=0)
    return _l2_normalize((similarity[medoids] == max_similarity) @ vectors)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-20)
