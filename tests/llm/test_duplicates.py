"""Tests for exact and near-duplicate detection against brute-force and SQL references."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import functions as F

from cupel.llm import jaccard, sql
from cupel.llm.exact_dedup import compact_index, deduplicate, open_index
from cupel.llm.jaccard import JoinSettings, find_similar_pairs, find_similarity_groups
from cupel.llm.queries import exact_duplicates, near_duplicates
from tests.llm.corpus import (
    documents,
    replace_random_words,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    "job, statement",
    [(exact_duplicates, sql.EXACT_DUPLICATES), (near_duplicates, sql.NEAR_DUPLICATES)],
    ids=["exact", "near"],
)
def test_matches_reference_sql_on_sample_corpus(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        actual_df = job(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


@pytest.mark.parametrize("n_steps", [1, 3])
def test_deduplicate_keeps_largest_id_per_text(spark, n_steps):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (None, "a"),
        (9, "a"),
    ]
    rows += [(6, long_text + "1"), (7, long_text + "2"), (-8, long_text + "1")]
    actual_df = deduplicate(documents(spark, rows), n_steps=n_steps).drop("digest")
    keep_ids = {1: 2, 2: 2, 3: 9, 4: 4, 5: 5, 6: 6, 7: 7, -8: 6, 9: 9}
    group_sizes = Counter(keep_ids.values())
    assert_rows_equal(
        actual_df,
        [
            (i, keep_id, group_sizes[keep_id], i == keep_id)
            for i, keep_id in keep_ids.items()
        ],
    )


def test_incremental_batch_is_deduplicated_against_index(spark, tmp_path):
    index_dir = str(tmp_path / "the index")
    deduplicate(documents(spark, [(1, "a"), (2, "b")]), index_dir, n_buckets=4)
    batch_df = documents(spark, [(7, "b"), (8, "c"), (9, "c")])
    for _ in range(2):
        actual_df = deduplicate(batch_df, index_dir).select("doc_id", "keep_id", "kept")
        assert_rows_equal(actual_df, [(7, 2, False), (8, 9, False), (9, 9, True)])

    with open_index(spark, index_dir, 99) as index:
        assert index.n_buckets == 4
        assert_rows_equal(index.entries().select("keep_id"), [(1,), (2,), (9,)])
        unseen_df = index.unseen(
            batch_df.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
        )
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Exchange" not in plan[plan.rindex("Sort [") :]


def test_index_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path
):
    source_dir = tmp_path / "old"
    compacted_dir = tmp_path / "new"
    with pytest.raises(FileNotFoundError):
        compact_index(spark, str(source_dir), str(compacted_dir), 3)
    deduplicate(
        create_documents_df(spark, map(str, range(60))),
        str(source_dir),
        n_buckets=2,
        n_steps=3,
    )
    for _ in range(2):
        compact_index(spark, str(source_dir), str(compacted_dir), 3)
    assert [
        len(list(index_dir.glob("part-*"))) for index_dir in (source_dir, compacted_dir)
    ] == [6, 3]
    actual_df = deduplicate(
        documents(spark, [(100 + i, str(i)) for i in range(61)]), str(compacted_dir)
    )
    expected = [*((100 + i, i) for i in range(60)), (160, 160)]
    assert_rows_equal(actual_df.select("doc_id", "keep_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(deduplicate(create_documents_df(spark, []))) == []
    assert collect_rows(find_similarity_groups(create_documents_df(spark, []))) == []


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force(texts: list, settings: JoinSettings) -> tuple[list[tuple], list[tuple]]:
    shingle_sets = [shingles(text, settings.shingle_words) for text in texts]
    pairs, roots = [], list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(settings.threshold)):
            pairs.append((i, j, len(a & b), len(a | b)))
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return pairs, [(i, len(shingle_sets[i]), root) for i, root in enumerate(roots)]


def generate_near_duplicates() -> list[str]:
    """Generate a full range of similarities by repeatedly editing small-vocabulary texts."""
    rng = random.Random(0)
    texts = [generate_text(seed, 20 + 15 * seed, "ab") for seed in range(6)]
    while len(texts) < 220:
        words = rng.choice(texts).split()
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(3))
        texts.append(" ".join(words))
    return sorted(set(texts), key=lambda text: text[::-1])


@pytest.mark.parametrize("size, threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_similar_pairs_and_groups_match_brute_force(spark, size, threshold):
    texts = generate_near_duplicates()
    settings = JoinSettings(size, threshold, block_bytes=10_000, salt_postings=8)
    expected_pairs, expected_groups = brute_force(texts, settings)
    assert len(expected_pairs) > 50
    assert_rows_equal(
        find_similar_pairs(create_documents_df(spark, texts), settings)[0],
        expected_pairs,
    )
    assert_rows_equal(
        find_similarity_groups(create_documents_df(spark, texts), settings),
        expected_groups,
    )


def test_large_cluster_is_connected_without_verifying_all_pairs(spark):
    original_text = generate_text(0, 200)
    texts = [replace_random_words(original_text, seed, 1) for seed in range(400)] + [
        original_text
    ] * 200
    verified_pairs = []
    original_roots = jaccard._PrefixJoin._roots

    def spy_on_roots(join):
        verified_pairs.append(collect_rows(join._verified.select("left", "right")))
        return original_roots(join)

    with patch.object(jaccard._PrefixJoin, "_roots", spy_on_roots):
        groups_df = find_similarity_groups(create_documents_df(spark, texts))
    assert collect_rows(groups_df.groupBy("component_id").count()) == [(0, 600)]
    assert len(set(verified_pairs[-1])) == len(verified_pairs[-1]) < 10 * 400


def test_similarity_groups_handle_edge_cases_and_threshold_boundary(spark):
    long_text = generate_text(1, 150_000)
    boundary_text = generate_text(2, 12)
    texts = [None, "", " \n", None, "One", "one\t", "É", "é", "a b", "b a"]
    texts += [long_text, replace_random_words(long_text, 1, 9)]
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 1)[0],
        "a b c " * 50,
        "a b c a b",
    ]
    settings = JoinSettings(3, 0.9)
    expected_pairs, expected_groups = brute_force(texts, settings)
    assert [pair[:2] for pair in expected_pairs] == [
        (4, 5),
        (10, 11),
        (12, 13),
        (14, 15),
    ]
    rows = [*enumerate(texts), (4, "One"), (None, "one")]
    assert_rows_equal(
        find_similarity_groups(documents(spark, rows), settings), expected_groups
    )
