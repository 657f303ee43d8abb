"""Remove long duplicate substrings from a corpus using sparse suffix arrays.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Instead of building a full suffix array, only suffixes at anchors are sorted (see ``anchors``), and
only if their prefix also occurs elsewhere. Spark hash-partitions them into buckets by that prefix,
and each task sorts one bucket using hash-based comparisons (see ``suffix_sort``).

A passage shared by very many documents would skew its bucket. Its contexts are searched recursively
as a separate corpus, with identical contexts deduplicated and longer n-grams for the anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.execution import Materializer, scratch, checkpoint_to_parquet
from cupel.llm.anchors import (
    ANCHORS_TYPE,
    SPANS_SCHEMA,
    find_anchors,
    find_repeated_spans,
)
from cupel.llm.documents import get_texts_by_id
from cupel.operators.joins import lookup_join

_CHUNK_KEY = ["doc_id", "start"]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for finding repeated substrings of at least ``min_bytes``.

    Texts are searched in overlapping chunks of ``piece_bytes``, and a task sorts about
    ``bucket_suffixes`` suffixes at a time; neither affects the result.
    """

    min_bytes: int = 200
    piece_bytes: int = 1 << 17
    bucket_suffixes: int = 1 << 15


def remove_repeats(
    documents: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Remove repeated substrings from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    at another position in any document. All occurrences are removed, including overlapping ones,
    and substrings never cross document boundaries. Spans are maximal, sorted and end-exclusive.
    They may split a multi-byte character; use ``make_valid_utf8`` to convert ``kept`` back to text.

    Texts are never truncated, and null text is treated as empty. Empty input returns no rows. For
    null and duplicate ids, see ``deduplicate_by_id``.
    """
    texts = get_texts_by_id(documents).select(
        "doc_id", F.col("text").cast("binary").alias("content")
    )
    with scratch(documents.sparkSession, "repeats") as materialize:
        search = _RepeatSearch(settings, materialize)
        span_dfs = search.spans(
            _split_into_chunks(texts, settings), slack=settings.min_bytes // 2
        )
        spans = checkpoint_to_parquet(
            _merged(reduce(DataFrame.unionByName, span_dfs)), "repeats"
        )
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
    n_bytes = F.length("content").cast("long").alias("n_bytes")
    return with_spans.select(
        "doc_id", n_bytes, "spans", _content_outside_spans().alias("kept")
    )


def _split_into_chunks(texts: DataFrame, settings: SearchSettings) -> DataFrame:
    """Split texts into overlapping chunks with ``doc_id``, ``start`` and ``content``.

    Each window of ``min_bytes`` is fully contained in exactly one chunk.
    """
    last_start = (F.length("content") - settings.min_bytes).cast("long")
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(settings.piece_bytes)))
    length = F.lit(settings.piece_bytes + settings.min_bytes - 1)
    exploded = texts.where(last_start >= 0).withColumn("start", starts)
    return exploded.select(
        "doc_id", "start", _slice_content(F.col("start"), length).alias("content")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    settings: SearchSettings
    store: Materializer

    def spans(self, chunks: DataFrame, slack: int) -> list[DataFrame]:
        """Return ``SPANS_SCHEMA`` DataFrames that together cover all repeated windows.

        Anchor n-grams are ``slack`` bytes shorter than the window.
        """
        window_size = self.settings.min_bytes
        bucket_size = self.settings.bucket_suffixes
        summaries = self._outlines(chunks, window_size - slack)
        duplicates = self.store(_find_duplicate_chunks(summaries))
        anchors = summaries.select(*_CHUNK_KEY, "digest", F.inline("anchors"))
        span_dfs = [
            _select_span(duplicates, F.col("start"), F.col("n_bytes")),
            _select_span(
                anchors.where("echo > 0"),
                F.col("start") + F.col("offset"),
                F.col("echo"),
            ),
        ]

        shared_anchors = self.store(
            _filter_shared_anchors(anchors).join(
                duplicates.where("is_later"), _CHUNK_KEY, "left_anti"
            )
        )
        if not (n_shared := shared_anchors.count()):
            return span_dfs
        hot_ngrams = self.store(
            shared_anchors.groupBy("gram")
            .count()
            .where(F.col("count") > bucket_size // 2)
        )
        contexts = _extract_contexts(
            chunks, lookup_join(shared_anchors, hot_ngrams, ["gram"])
        )
        if not hot_ngrams.isEmpty():
            contexts = self.store(contexts)
            span_dfs += self.spans(self.store(contexts.where("crowded")), slack // 8)
        bucket = F.pmod(F.xxhash64("gram"), F.lit(n_shared // bucket_size + 1))
        buckets = (
            contexts.where("not crowded").withColumn("bucket", bucket).groupBy("bucket")
        )
        return [
            *span_dfs,
            buckets.applyInArrow(
                lambda table: find_repeated_spans(table, window_size), SPANS_SCHEMA
            ),
        ]

    def _outlines(self, chunks: DataFrame, ngram_size: int) -> DataFrame:
        """Materialize each chunk's size, digest and anchors, which suffice for most chunks."""
        window_size = self.settings.min_bytes

        @F.arrow_udf(ANCHORS_TYPE)
        def find_anchors_udf(contents: pa.Array) -> pa.Array:
            return find_anchors(contents, window_size, ngram_size)

        n_bytes = F.length("content").alias("n_bytes")
        digest = F.unhex(F.sha2("content", 256)).alias("digest")
        anchor_list = find_anchors_udf("content").alias("anchors")
        return self.store(chunks.select(*_CHUNK_KEY, n_bytes, digest, anchor_list))


def _find_duplicate_chunks(summaries: DataFrame) -> DataFrame:
    """Find chunks with identical content. Only the first of each group needs to be searched."""
    chunks = summaries.drop("anchors").withColumn("piece", F.struct(*_CHUNK_KEY))
    digest_groups = chunks.groupBy("digest").agg(
        F.min("piece").alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup_join(chunks, digest_groups.where("n > 1"), ["digest"], "inner")
    return duplicates.select(
        *_CHUNK_KEY, "n_bytes", (F.col("piece") != F.col("first")).alias("is_later")
    )


def _filter_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Keep anchors whose n-gram occurs elsewhere, ignoring the same offset in duplicate chunks."""
    location_hash = F.xxhash64("digest", "offset")
    ngrams = anchors.groupBy("gram").agg(
        (F.min(location_hash) != F.max(location_hash)).alias("is_shared")
    )
    return lookup_join(
        anchors.drop("digest", "echo"), ngrams.where("is_shared"), ["gram"], "semi"
    )


def _extract_contexts(chunks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Extract each anchor's context as a chunk with ``gram``, ``lead`` and ``crowded`` added."""
    is_hot = F.isnotnull("count").alias("crowded")
    anchor_list = F.collect_list(
        F.struct("gram", "offset", "length", "lead", is_hot)
    ).alias("anchors")
    with_anchors = chunks.join(
        anchors.groupBy(*_CHUNK_KEY).agg(anchor_list), _CHUNK_KEY
    )
    return with_anchors.select(*_CHUNK_KEY, "content", F.inline("anchors")).select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        _slice_content(F.col("offset"), F.col("length")).alias("content"),
        "gram",
        "lead",
        "crowded",
    )


def _select_span(df: DataFrame, start: Column, length: Column) -> DataFrame:
    return df.select("doc_id", start.alias("start"), (start + length).alias("end"))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    with_run_ids = with_run_starts.withColumn("run", F.sum("opens").over(doc_window))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged = with_run_ids.groupBy("doc_id", "run").agg(span)
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _content_outside_spans() -> Column:
    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start"), F.length("content").cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: _slice_content(start, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _slice_content(start: Column, length: Column) -> Column:
    return F.substring("content", (start + 1).cast("int"), length.cast("int"))
