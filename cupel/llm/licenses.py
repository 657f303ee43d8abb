"""Detect license text in documents by diagonal voting.

Word n-grams are hashed and joined with the templates' n-grams. A hit at word ``i`` of a document
and word ``j`` of a template votes for the diagonal ``i - j``. An exact match puts all its votes on
one diagonal; an inserted or deleted word shifts later votes to an adjacent diagonal. Adjacent
diagonals are merged into a span, which is a match if it covers enough of the template.

The templates are broadcast and only hits are shuffled, so texts are read once and never shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.llm.documents import get_texts_by_id
from cupel.llm.license_templates import TEMPLATES, Template

# Runs of ASCII digits, lower-case ASCII letters and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum total word count across all templates, which bounds the broadcast size.
MAX_TEMPLATE_WORDS = 1_000_000

_DOC_TEMPLATE_COLUMNS = (
    "doc_id",
    "n_words",
    "template",
    "label",
    "length",
    "min_score",
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches``, the verified license spans in text order.

    A match has ``first_word`` and ``last_word`` (zero-based), ``template`` (its index in
    ``templates``), ``label`` and ``score``: the number of matched template words divided by the
    length of the template or the span, whichever is longer. Diagonals up to ``max_shift`` words
    apart are merged, but each complete occurrence is a separate match, even if several overlap.

    Case is ignored for A to Z, and ASCII punctuation separates words. Texts are never truncated;
    a null or empty text has no words and no matches. Empty input returns no rows. For null and
    duplicate ids see ``deduplicate_by_id``.
    """
    template_ngrams = _build_template_ngrams(
        documents.sparkSession, templates, ngram_size
    )
    hits = _verify_ngram_hits(get_texts_by_id(documents), template_ngrams, ngram_size)
    spans = _merge_adjacent_diagonals(_group_by_diagonal(hits, ngram_size), max_shift)

    max_length = F.greatest("length", F.col("last_word") - F.col("first_word") + 1)
    score = (F.size("covered") / max_length).alias("score")
    match = F.struct("first_word", "last_word", "template", "label", score)
    matches = F.collect_list(F.when(score >= F.col("min_score"), match))
    return spans.groupBy("doc_id", "n_words").agg(
        F.sort_array(matches).alias("matches")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], size: int
) -> DataFrame:
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if min(lengths, default=0) < size or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need {size} words each, at most {MAX_TEMPLATE_WORDS} in all"
        )
    columns = (
        F.lit(values).alias(name) for name, *values in zip(Template._fields, *templates)
    )
    templates_df = spark.range(1).select(
        F.posexplode(F.arrays_zip(*columns)).alias("template", "entry")
    )
    return _explode_ngrams(templates_df.select("template", "entry.*"), size).select(
        "template",
        "label",
        "min_score",
        "gram_hash",
        F.col("n_words").alias("length"),
        F.col("word").alias("template_word"),
        _ngram_text(size).alias("template_gram"),
    )


def _explode_ngrams(texts: DataFrame, size: int) -> DataFrame:
    """Return one row per n-gram, with its start index in ``word``. Index 0 is always emitted."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    ).drop("text")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return tokenized.withColumn("word", F.explode(starts)).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "gram_hash": F.xxhash64(*_ngram_words(size)),
        }
    )


def _ngram_words(size: int) -> list[Column]:
    return [F.get("words", F.col("word") + offset) for offset in range(size)]


def _ngram_text(size: int) -> Column:
    return F.concat_ws(" ", *_ngram_words(size))


def _verify_ngram_hits(
    texts: DataFrame, template_ngrams: DataFrame, size: int
) -> DataFrame:
    """Join on n-gram hash and compare the text to rule out hash collisions.

    Word 0 is always kept so that documents without hits remain in the output.
    """
    joined = _explode_ngrams(texts, size).join(
        F.broadcast(template_ngrams), "gram_hash", "left"
    )
    is_match = F.col("template").isNotNull() & (
        _ngram_text(size) == F.col("template_gram")
    )
    return joined.where(is_match | (F.col("word") == 0)).select(
        *_DOC_TEMPLATE_COLUMNS,
        F.col("word").cast("long"),
        F.when(is_match, F.col("template_word")).alias("template_word"),
    )


def _group_by_diagonal(hits: DataFrame, size: int) -> DataFrame:
    diagonal = (F.col("word") - F.col("template_word")).alias("diagonal")
    covered_ranges = F.collect_list(
        F.sequence("template_word", F.col("template_word") + size - 1)
    )
    return (
        hits.repartition("doc_id")
        .groupBy(*_DOC_TEMPLATE_COLUMNS, diagonal)
        .agg(
            F.min("word").alias("first_word"),
            (F.max("word") + size - 1).alias("last_word"),
            F.array_distinct(F.flatten(covered_ranges)).alias("covered"),
        )
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_complete = F.size("covered") == F.col("length")
    is_adjacent = F.col("diagonal") - F.lag("diagonal").over(window) <= max_shift
    continues_span = is_adjacent & ~is_complete & ~F.lag(is_complete).over(window)
    return (
        diagonals.withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*_DOC_TEMPLATE_COLUMNS, "span")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"),
        )
    )
