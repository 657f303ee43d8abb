"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each vector is assigned to one bucket per hash table. Large buckets are split into parts, which are
distributed across cells of bounded size. A query is sent only to the cells that contain a bucket it
probes and is scored exactly against those buckets. The top results of all cells are then merged.

The bucket width is tuned automatically: a bounded sample of the queries is searched exhaustively,
and the smallest width that reaches the target recall on that sample is chosen.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.execution import Materializer, scratch, checkpoint_to_parquet
from cupel.llm.documents import deduplicate_by_id
from cupel.llm.ragged import Ragged
from cupel.llm.reranking import RESULTS_SCHEMA, as_matrix, search_cells
from cupel.llm.stable_hashing import StableHashes
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the LSH index.

    ``n_probes`` is the total number of buckets a query probes across all tables. The bucket width
    is tuned on at most ``tuning_queries`` queries to reach the target ``recall``. A task holds
    about ``cell_vectors`` vectors at a time.
    """

    n_tables: int = 8
    n_functions: int = 12
    n_probes: int = 256
    recall: float = 0.96
    tuning_queries: int = 256
    cell_vectors: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate top ``count`` neighbours of each query.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double
    precision, ties go to the smaller id, and a query never matches its own id. A query whose probes
    yield too few vectors falls back to exhaustive search, so each gets ``count`` results, or all
    available vectors if there are fewer.

    Vectors that are null, empty or zero, or have a null or non-finite component, are ignored.
    Shorter vectors are zero-padded. If either input is empty, no rows are returned. For null and
    duplicate ids see ``deduplicate_by_id``.
    """
    with scratch(vectors.sparkSession, "neighbours") as materialize:
        collection = _VectorCollection(
            materialize(_filter_valid_vectors(vectors)),
            count,
            settings.cell_vectors,
            materialize,
        )
        valid_queries = materialize(_filter_valid_vectors(queries))
        hashes = _tune_hashes(collection, valid_queries, settings)
        index_buckets, probe_buckets = (
            collection.keys(hash_fn) for hash_fn in (hashes.buckets, hashes.probes)
        )
        results = materialize(
            collection.search(valid_queries, index_buckets, probe_buckets)
        )

        complete_ids = results.where(F.col("rank") == count).select(
            F.col("query_id").alias("id")
        )
        incomplete_queries = materialize(
            valid_queries.join(complete_ids, "id", "left_anti")
        )
        if not incomplete_queries.isEmpty():
            complete_results = results.join(
                complete_ids.toDF("query_id"), "query_id", "left_semi"
            )
            results = complete_results.unionByName(
                collection.search_all(incomplete_queries)
            )
        return checkpoint_to_parquet(results, "neighbours")


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    """Compute by brute force the exact result that ``find_nearest_neighbours`` approximates."""
    with scratch(vectors.sparkSession, "neighbours") as materialize:
        collection = _VectorCollection(
            materialize(_filter_valid_vectors(vectors)),
            count,
            IndexSettings.cell_vectors,
            materialize,
        )
        return checkpoint_to_parquet(
            collection.search_all(materialize(_filter_valid_vectors(queries))),
            "neighbours",
        )


def measure_recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours present in ``results``, or 1 if there are none."""
    missed = exact.join(results, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact.count(), 1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(F.col("vec_id").cast("long"), "embedding").toDF("id", "vector")
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    with_norm = deduplicate_by_id(vectors, key="id").withColumn("norm", norm)
    return with_norm.where((F.col("norm") > 0) & (F.col("norm") < float("inf")))


class _VectorCollection:
    """Materialized vectors (``id``, ``vector``, ``norm``) that can be searched by hash bucket."""

    def __init__(
        self,
        vectors: DataFrame,
        count: int,
        cell_vectors: int,
        materialize: Materializer,
    ) -> None:
        dimensions, max_norm = vectors.agg(
            F.max(F.size("vector")), F.max("norm")
        ).first()
        self.vectors = vectors
        self.dimensions = dimensions or 1
        self.max_norm = max_norm or 1.0
        self._count = count
        self._cell_vectors = cell_vectors
        self._store = materialize

    def keys(self, hash_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Return an array column of the bucket keys that ``hash_fn`` assigns to each ``vector``."""
        dimensions = self.dimensions

        @F.arrow_udf("array<long>")
        def compute_buckets(vectors: pa.Array) -> pa.Array:
            blocks = np.array_split(
                as_matrix(vectors, dimensions), -(-len(vectors) // 1024)
            )
            keys = np.concatenate([hash_fn(block) for block in blocks])
            return Ragged.of_lengths(
                keys.ravel(), [keys.shape[1]] * len(keys)
            ).to_lists()

        return compute_buckets("vector")

    def search_all(self, queries: DataFrame) -> DataFrame:
        """Search exhaustively by placing all vectors in a single bucket."""
        single_bucket = F.array(F.lit(0).cast("long"))
        return self.search(queries, single_bucket, single_bucket)

    def search(
        self, queries: DataFrame, index_buckets: Column, probe_buckets: Column
    ) -> DataFrame:
        """For each query, rank the vectors whose ``index_buckets`` overlap its ``probe_buckets``."""
        hashed = self._store(
            self.vectors.select("id", "vector", index_buckets.alias("buckets"))
        )
        entries = hashed.select("id", "vector", F.explode("buckets").alias("bucket"))
        bucket_sizes = self._store(entries.groupBy("bucket").count())
        n_cells = (
            bucket_sizes.agg(F.sum("count")).first()[0] or 0
        ) // self._cell_vectors + 1
        n_parts = F.ceil(4 * F.col("count") / self._cell_vectors).alias("n_parts")
        part_counts = bucket_sizes.select("bucket", n_parts)
        cell = F.pmod("part", F.lit(n_cells)).alias("cell")

        part_key = F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "n_parts"))
        indexed_vectors = lookup_join(
            entries, part_counts, ["bucket"], "inner"
        ).withColumn("part", part_key)
        probes = queries.select("id", F.explode(probe_buckets).alias("bucket"))
        routed_queries = (
            lookup_join(probes, part_counts, ["bucket"], "inner")
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
            .withColumn("part", F.xxhash64("bucket", "share"))
            .groupBy("id", cell)
            .agg(F.collect_list("part").alias("parts"))
            .join(queries.select("id", "vector"), "id")
        )
        partitioned = (
            indexed_vectors.select("id", "vector", "part", cell)
            .unionByName(routed_queries, allowMissingColumns=True)
            .repartition("cell")
            .sortWithinPartitions("cell", F.isnull("part"))
        )
        search_fn = partial(search_cells, count=self._count, dimensions=self.dimensions)
        return self._merged(partitioned.mapInArrow(search_fn, RESULTS_SCHEMA))

    def _merged(self, cell_results: DataFrame) -> DataFrame:
        """Merge the per-cell results into each query's top k.

        Candidates scoring below any cell's k-th result for the same query are pruned first.
        """
        query_window = Window.partitionBy("query_id")
        min_score = F.max(F.get("scores", self._count - 1)).over(query_window)
        pairs = F.arrays_zip(
            F.col("vec_ids").alias("vec_id"), F.col("scores").alias("score")
        )
        candidates = F.filter(pairs, lambda pair: pair["score"] >= F.col("floor"))
        with_min_score = cell_results.withColumn(
            "floor", F.coalesce(min_score, F.lit(float("-inf")))
        )
        deduplicated = with_min_score.select(
            "query_id", F.inline(candidates)
        ).distinct()
        order_by = [F.desc("score"), "vec_id"]
        top_k = top_n_per_group(
            deduplicated, ["query_id"], order_by, self._count, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def _tune_hashes(
    collection: _VectorCollection, queries: DataFrame, settings: IndexSettings
) -> StableHashes:
    hashes = StableHashes.drawn(
        collection.dimensions,
        collection.max_norm,
        settings.n_tables,
        settings.n_functions,
        settings.n_probes,
        settings.seed,
    )
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(settings.tuning_queries)
    ground_truth = collection.search_all(sample).select(
        "query_id", F.col("vec_id").alias("id")
    )
    pairs = (
        collection.vectors.join(F.broadcast(ground_truth), "id")
        .toArrow()
        .combine_chunks()
    )
    if not len(pairs):
        return hashes
    query_table = sample.toArrow().sort_by("id").combine_chunks()
    tuning_data = (
        as_matrix(query_table["vector"].chunk(0), collection.dimensions),
        np.searchsorted(query_table["id"].to_numpy(), pairs["query_id"].to_numpy()),
        as_matrix(pairs["vector"].chunk(0), collection.dimensions),
    )
    tuned = hashes.narrowed(*tuning_data, settings.recall)
    log.info(
        "Bucket width %.3g gives the sample recall %.3f",
        tuned.width,
        tuned.recall(*tuning_data),
    )
    return tuned
