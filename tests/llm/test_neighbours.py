"""Tests for multiprobe LSH nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm.neighbours import (
    IndexSettings,
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from cupel.llm.queries import similar_embeddings
from cupel.llm.stable_hashing import StableHashes
from tests.llm.corpus import read_sample_rows
from tests.support import assert_rows_equal, collect_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(matrix: np.ndarray, query_ids: range, count: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank + 1, i, float(scores[i]))
            for rank, i in enumerate(ranked_ids[:count])
        ]
    return rows


def test_search_handles_unequal_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(900, 12)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[np.linalg.norm(matrix, axis=1).argmax()]
    vectors_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist()))
    queries_df = vectors_df.where("vec_id % 10 = 0")
    exact_df = find_exact_neighbours(vectors_df, queries_df, 10)
    assert_rows_equal(exact_df, brute_force(matrix, range(0, 900, 10), 10))

    settings = IndexSettings(tuning_queries=45, cell_vectors=200)
    approximate_df = find_nearest_neighbours(vectors_df, queries_df, 10, settings)
    assert (
        approximate_df.count() == 900
        and measure_recall(approximate_df, exact_df) >= 0.9
    )
    assert_rows_equal(
        approximate_df.where("query_id = 30"), exact_df.where("query_id = 30")
    )


def test_probes_start_at_query_buckets_and_rarely_hit_other_clusters():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 24)), 10, axis=0)
    points += rng.normal(0, 0.1, points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = points[::10]
    cluster_ids = np.arange(2000) // 10
    hashes = StableHashes.drawn(24, 1.0, 4, 10, 64, 0).narrowed(
        queries, cluster_ids, points, 0.95
    )

    assert hashes.recall(queries, cluster_ids, points) >= 0.95
    assert hashes.recall(queries, cluster_ids[::-1], points) < 0.01
    assert replace(hashes, n_probes=4).recall(queries, cluster_ids, points) < 0.8
    assert np.array_equal(
        np.sort(hashes.probes(queries)[:, :4]), np.sort(hashes.buckets(queries))
    )


def test_search_handles_edge_cases(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0, 1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)]
    vectors_df = create_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {"id": F.lit(0), "vector": F.lit("x")}
    )
    actual_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 or vec_id >= 10"), 20
    )
    assert_rows_equal(actual_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("indexed, asking", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates(spark, indexed, asking):
    single_vector_df = create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0])])
    assert (
        collect_rows(
            find_nearest_neighbours(
                single_vector_df.limit(indexed), single_vector_df.limit(asking), 3
            )
        )
        == []
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    matrix = np.array(
        [row["embedding"] for row in read_sample_rows(sample_dir, "embeddings")]
    )
    exact_pairs = {
        (row[0], row[2]) for row in brute_force(matrix, range(0, len(matrix), 20), 20)
    }
    actual = collect_rows(similar_embeddings(spark, sample_dir))
    assert len(actual) == len(exact_pairs)
    assert len({(row[0], row[2]) for row in actual} & exact_pairs) >= 0.9 * len(
        exact_pairs
    )
    assert all(
        score == pytest.approx(matrix[query_id] @ matrix[neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )
