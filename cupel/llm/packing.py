"""Pack documents into training sequences together with their lexical neighbours.

The corpus is tokenized once. Each sequence starts with a seed document. All unused documents are
ranked against the seed by BM25, and the top matches fill the context window. The document that
overflows is split, and its remainder seeds the next window of the same strand (a chain of
consecutive sequences), so only the last sequence of a strand needs padding. Computing the
placements keeps a few numbers per document in driver memory.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import (
    configured,
    scratch,
    use_small_batches,
    checkpoint_to_parquet,
)
from cupel.llm.bm25 import CorpusStatistics, count_terms
from cupel.llm.corpus_search import search_in_memory, search_on_cluster
from cupel.llm.documents import sanitize_utf8
from cupel.llm.ragged import (
    Ragged,
    iter_batch_slices,
    iter_slices_with_cleanup,
    concat_ranges,
    release_memory,
)
from cupel.llm.strands import Layout
from cupel.llm.tokenizing import CachingTokenizer

SHARD_TOKENS = 1 << 21
# Each document counts as at least this many tokens, which caps the documents per shard.
MIN_LOAD = 128
# Longer strands need less padding, but more passes over a multi-shard corpus.
STRAND_WINDOWS = 64
MAX_STRANDS = 2048
# A broadcast hash table of this many document numbers takes about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

PIECES_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_TOKENS_SCHEMA = "doc_id long, ids binary, n_tokens long"
_CHUNK_BYTES = 1 << 19


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window_size: int = 2048,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them as pieces into sequences of ``window_size`` tokens.

    Each text is encoded with ``tokenizer_file`` (a local ``tokenizers`` JSON file) and terminated
    with ``eos_id``. A piece has ``doc_id``, ``row_id``, ``start`` (within the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and ``ids``,
    encoded as little-endian uint32. Sequence ids are not consecutive.

    Rows are not deduplicated: a document that a mix upsamples is packed once per copy, and
    ``row_id`` distinguishes the copies. Copies share a window only when no other documents remain.
    A null or empty text yields only ``eos_id``, and a long text spans as many sequences as it
    needs. Score ties are broken by the smaller id. Empty input returns an empty DataFrame.

    A corpus of up to ``shard_tokens`` is searched on the driver and a larger one on the cluster.
    Every unused document is ranked for every seed. Exact bounds prune most of the scoring, but the
    cost is still quadratic in the number of documents. When two seeds compete for a document, the
    result can depend on the number of cores.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = CachingTokenizer(tokenizer_json)
    vocab_size = tokenizer.vocabulary_size
    id_type = tokenizer.id_type
    del tokenizer
    if not 0 <= eos_id < vocab_size:
        raise ValueError(f"The tokenizer has no id {eos_id}")
    with use_small_batches(documents.sparkSession):
        tokens = checkpoint_to_parquet(
            _tokenize(documents, tokenizer_json, eos_id), "tokens"
        )
        statistics = _compute_corpus_statistics(tokens, vocab_size, id_type)
        if not statistics.n_documents:
            return documents.sparkSession.createDataFrame([], PIECES_SCHEMA)
        placements = _compute_placements(
            tokens, id_type, statistics, window_size, shard_tokens
        )
    release_memory()
    return _split_at_windows(tokens.join(placements, "row_id"), id_type, window_size)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window_size: int = 2048
) -> DataFrame:
    """Concatenate and pad each sequence's pieces into ``sequence_id``, ``n_tokens`` and ``ids``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window_size, F.lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _tokenize(documents: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    # Python workers reuse broadcast values across tasks, which preserves the tokenizer's cache.
    worker_cache = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "tokenizer" not in worker_cache.value:
            worker_cache.value["tokenizer"] = CachingTokenizer(
                worker_cache.value["definition"]
            )
        tokenizer = worker_cache.value["tokenizer"]
        for batch in batches:
            ids = tokenizer.encode(batch["text"])
            values = np.insert(ids.values, ids.offsets[1:], eos_id)
            ids_with_eos = Ragged.of_lengths(values, ids.lengths + 1)
            columns = [batch["doc_id"], ids_with_eos.to_binary(), ids_with_eos.lengths]
            release_memory()
            yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens"])

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _TOKENS_SCHEMA).withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def _compute_corpus_statistics(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> CorpusStatistics:
    """Compute BM25 statistics. Partial and final aggregates have at most one row per token id."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in iter_slices_with_cleanup(batch["ids"], 1 << 17):
                terms, _ = count_terms(Ragged.of_binary(ids, id_type), vocab_size)
                doc_counts += np.bincount(terms.values, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_doc_frequencies, "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_frequencies = np.zeros(vocab_size, np.int64)
    doc_frequencies[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    n_documents, mean_length = tokens.agg(F.count("*"), F.avg("n_tokens")).first()
    return CorpusStatistics(n_documents, mean_length, doc_frequencies)


def _compute_placements(
    tokens: DataFrame,
    id_type: np.dtype,
    statistics: CorpusStatistics,
    window_size: int,
    shard_tokens: int,
) -> DataFrame:
    """Assign each ``row_id`` a ``strand`` and a ``position`` within that strand."""
    spark = tokens.sparkSession
    sort_keys = [("doc_id", "ascending"), ("row_id", "ascending")]
    rows = tokens.select("doc_id", "row_id", "n_tokens").toArrow().sort_by(sort_keys)
    lengths = rows["n_tokens"].to_numpy()
    doc_id_codes = (
        rows["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    layout = Layout(lengths, doc_id_codes, window_size)
    n_shards = math.ceil(np.maximum(lengths, MIN_LOAD).sum() / shard_tokens)
    if n_shards == 1:
        ids = Ragged.of_binary(tokens.toArrow().sort_by(sort_keys)["ids"], id_type)
        layout.grow(1, search_in_memory(ids, statistics))
    else:
        doc_numbers = pa.table(
            {"row_id": rows["row_id"], "number": np.arange(len(rows))}
        )
        n_tasks = min(n_shards, spark.sparkContext.defaultParallelism)
        n_seeds = min(len(rows), lengths.sum() / window_size)
        n_strands = min(MAX_STRANDS, math.ceil(n_seeds / STRAND_WINDOWS))
        with scratch(spark, "bm25") as materialize:
            numbered = _join_document_numbers(
                tokens, materialize(_arrow_to_dataframe(spark, doc_numbers)), len(rows)
            )
            layout.grow(
                n_strands,
                search_on_cluster(numbered, id_type, statistics, n_tasks, materialize),
            )
    placements = {
        "row_id": rows["row_id"],
        "strand": layout.strands,
        "position": layout.positions,
    }
    return checkpoint_to_parquet(
        _arrow_to_dataframe(spark, pa.table(placements)), "places"
    )


def _join_document_numbers(
    tokens: DataFrame, doc_numbers: DataFrame, n_rows: int
) -> DataFrame:
    """Up to ``MAX_BROADCAST_ROWS`` numbers travel to the tokens; for more, those are shuffled."""
    if n_rows <= MAX_BROADCAST_ROWS:
        doc_numbers = F.broadcast(doc_numbers)
    return tokens.join(doc_numbers, "row_id").select("number", "ids")


def _arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame backed by Arrow batches, avoiding a local relation's per-row objects."""
    with configured(spark, {"spark.sql.execution.arrow.localRelationThreshold": 0}):
        return spark.createDataFrame(table)


def _split_at_windows(
    placed_tokens: DataFrame, id_type: np.dtype, window_size: int
) -> DataFrame:
    """Split each document into pieces at the window boundaries of its strand."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "ids", _CHUNK_BYTES):
            ids = Ragged.of_binary(batch["ids"], id_type)
            positions = batch["position"].to_numpy()
            n_pieces = (positions % window_size + ids.lengths - 1) // window_size + 1
            rows = np.repeat(np.arange(len(ids)), n_pieces)
            window_indices = concat_ranges(positions // window_size, n_pieces)
            starts = np.maximum(window_indices * window_size - positions[rows], 0)
            piece_offsets = np.append(ids.offsets[rows] + starts, len(ids.values))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "row_id": batch["row_id"].take(rows),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": ids.lengths[rows],
                    "sequence_id": (batch["strand"].to_numpy()[rows] << 32)
                    + window_indices,
                    "offset": (positions[rows] + starts) % window_size,
                    "ids": Ragged(ids.values.astype("<u4"), piece_offsets).to_binary(),
                }
            )

    return placed_tokens.mapInArrow(split_documents, PIECES_SCHEMA)
