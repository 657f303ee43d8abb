"""Exact deduplication against a persistent index of SHA-256 digests.

The index is a Parquet table that is bucketed and sorted by digest. Each incoming batch is reduced
to its distinct digests and sort-merge anti-joined with the index, and the new digests are appended.
Only the batch's digests are shuffled, never the index or the document text.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import make_unique_path, scratch, checkpoint_to_parquet
from cupel.llm.documents import get_texts_by_id
from cupel.operators.joins import lookup_join
from cupel.sources import filesystem

# A bucket of this many digests is a file of about 150 MB.
DIGESTS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8

_BUCKETS_FILE = "_buckets"


@dataclass(frozen=True)
class DigestIndex:
    """The ``digest`` and ``keep_id`` of every text seen so far. Not safe for concurrent writers."""

    spark: SparkSession
    table: str
    n_buckets: int

    def entries(self) -> DataFrame:
        """Return the index table with a sort-merge join hint, so that joins use its buckets."""
        return self.spark.table(self.table).hint("merge")

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return each ``digest`` not yet indexed, with its largest ``doc_id`` as ``keep_id``."""
        distinct_df = digests_df.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        return distinct_df.join(self.entries(), "digest", "left_anti")

    def admit(self, digests_df: DataFrame) -> None:
        """Idempotently append the ``unseen`` digests, writing one sorted file per bucket."""
        bucket = F.pmod(F.hash("digest"), F.lit(self.n_buckets))
        self.unseen(digests_df).repartition(bucket).write.insertInto(self.table)


@contextmanager
def open_index(
    spark: SparkSession, folder: str, n_buckets: int
) -> Iterator[DigestIndex]:
    """Open or create the index in ``folder``. ``n_buckets`` only applies to a new index.

    Spark reads bucketing metadata only from its catalog, so the folder is registered as a table
    until the context exits.
    """
    marker = f"{folder}/{_BUCKETS_FILE}"
    if not filesystem.exists(spark, marker):
        filesystem.write_line(spark, marker, str(n_buckets))
    table = f"digests_{uuid.uuid4().hex}"
    n_buckets = int(filesystem.read_first_line(spark, marker))
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION {{folder}}",
        folder=filesystem.qualify_path(spark, folder),
    )
    try:
        yield DigestIndex(spark, table, n_buckets)
    finally:
        spark.sql(f"DROP TABLE {table}")


def compact_index(
    spark: SparkSession, folder: str, target: str, n_buckets: int
) -> None:
    """Copy the index in ``folder`` to a new one in ``target``, with one file per bucket.

    Every batch adds a file to each bucket, and the buckets grow with the corpus. Compact
    periodically, into more buckets if needed, and then switch to ``target``. The source index is
    left unchanged. An interrupted compaction is safe to rerun.
    """
    if not filesystem.exists(spark, f"{folder}/{_BUCKETS_FILE}"):
        raise FileNotFoundError(f"There is no digest index in {folder}")
    with open_index(spark, folder, n_buckets) as old, open_index(
        spark, target, n_buckets
    ) as new:
        new.admit(old.entries().withColumnRenamed("keep_id", "doc_id"))


def deduplicate(
    documents: DataFrame,
    index_folder: str | None = None,
    n_buckets: int | None = None,
    n_steps: int = 1,
) -> DataFrame:
    """Add a batch of documents to the index and flag which ones to keep.

    Returns ``doc_id``, ``keep_id`` (the document retained for that text), ``group_size`` (the
    number of documents in the batch with that text), ``kept`` and ``digest``. A text indexed by an
    earlier batch retains its ``keep_id``; within a batch the largest id is kept. Rerunning a batch
    gives the same result.

    Without ``index_folder``, a new index is created in the shared folder. Set ``n_buckets`` if the
    index will grow far beyond its first batch. ``n_steps`` appends the batch in that many id
    ranges, highest first, so that an interruption loses only one; it does not change the result.

    Full texts are compared without normalization, and null equals empty. Empty input returns no
    rows. For null and duplicate ids, see ``deduplicate_by_id``.
    """
    spark = documents.sparkSession
    with scratch(spark, "exact-dedup") as materialize:
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        digests_df = materialize(get_texts_by_id(documents).select("doc_id", digest))
        n_rows, min_id, max_id = digests_df.agg(
            F.count("*"), F.min("doc_id"), F.max("doc_id")
        ).first()
        n_buckets = n_buckets or max(
            MIN_BUCKETS, math.ceil(n_rows / DIGESTS_PER_BUCKET)
        )
        with open_index(
            spark, index_folder or make_unique_path(spark, "digests"), n_buckets
        ) as index:
            for first_id, last_id in _split_range_descending(
                min_id or 0, max_id or 0, n_steps
            ):
                index.admit(
                    digests_df.where(F.col("doc_id").between(first_id, last_id))
                )
            sizes_df = digests_df.groupBy("digest").agg(
                F.count("*").alias("group_size")
            )
            groups_df = sizes_df.join(index.entries(), "digest")
            is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
            joined_df = lookup_join(digests_df, groups_df, ["digest"], "inner")
            result_df = joined_df.select(
                "doc_id", "keep_id", "group_size", is_kept, "digest"
            )
            return checkpoint_to_parquet(result_df, "verdicts")


def _split_range_descending(
    min_id: int, max_id: int, count: int
) -> list[tuple[int, int]]:
    boundaries = [
        min_id + (max_id + 1 - min_id) * step // count for step in range(count, -1, -1)
    ]
    return [(start, end - 1) for end, start in pairwise(boundaries) if start < end]
