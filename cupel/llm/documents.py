"""Shared helpers that give all operators consistent handling of document ids and text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import use_small_batches, checkpoint_to_parquet
from cupel.operators.ranking import top_n_per_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A hash table of this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000
# A hash table of this many digests also takes about 100 MB.
MAX_BROADCAST_DIGESTS = 700_000


def deduplicate_by_id(df: DataFrame, *order_by: str, key: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among duplicates, the first row is kept, ordered by
    ``order_by`` and then by all columns. If there are no duplicates, only the ids are shuffled.
    """
    valid_df = df.where(F.col(key).isNotNull())
    if valid_df.groupBy(key).count().where("count > 1").isEmpty():
        return valid_df
    rank_col = f"rank_{uuid.uuid4().hex}"
    tiebreaker = F.to_json(F.struct(valid_df["*"]))
    return top_n_per_group(valid_df, [key], [*order_by, tiebreaker], 1, rank_col).drop(
        rank_col
    )


def exclude_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those whose ``doc_id`` is in ``excluded_df``.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast; above that, the texts are shuffled by id.
    """
    ids_df = excluded_df.select("doc_id")
    if ids_df.count() <= MAX_BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    deduped_df = deduplicate_by_id(documents, "text")
    return deduped_df.join(
        ids_df, deduped_df["doc_id"] == ids_df["doc_id"], "left_anti"
    )


def exclude_texts(documents: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows matching ``predicate``, a condition on ``text`` only. Null text equals empty text.

    The predicate is evaluated eagerly in small batches, and only the digests of matching texts are
    stored. Up to ``MAX_BROADCAST_DIGESTS`` are broadcast; above that, the texts are shuffled.
    """
    digest = F.unhex(F.sha2(F.coalesce(documents["text"], F.lit("")), 256))
    with use_small_batches(documents.sparkSession):
        matched_df = documents.where(predicate).select(digest.alias("digest"))
        digests_df = checkpoint_to_parquet(matched_df.distinct(), "unwanted-texts")
    if digests_df.count() <= MAX_BROADCAST_DIGESTS:
        digests_df = F.broadcast(digests_df)
    return documents.join(digests_df, digest == digests_df["digest"], "left_anti")


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by id, with null text as an empty string."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), text), "text"
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")
