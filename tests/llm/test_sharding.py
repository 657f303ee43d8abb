"""Shards are contiguous, never split a group, and are as balanced as any contiguous partitioning."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.execution import scratch
from cupel.llm.ordering import add_running_totals
from cupel.llm.queries import balanced_shards
from cupel.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, create_documents_df, read_sample_rows
from tests.support import assert_rows_equal, collect_rows, create_df


def collect_shard_assignments(spark, rows, n_shards, **options):
    docs_df = create_df(spark, "doc_id long, n long, family long", rows)
    return collect_rows(
        assign_shards(docs_df, n_shards, F.col("n"), F.col("family"), **options)
    )


def get_shard_sizes(assignments):
    sizes = Counter()
    for _, size, shard, _ in assignments:
        sizes[shard] += size
    return [sizes[shard] for shard in range(len(sizes))]


@cache
def least_largest(sizes: tuple, n_shards: int) -> int:
    if n_shards == 1 or len(sizes) == 1:
        return sum(sizes)
    split_points = range(1, len(sizes))
    return min(
        max(sum(sizes[:split]), least_largest(sizes[split:], n_shards - 1))
        for split in split_points
    )


@pytest.mark.parametrize("n_shards, page_size", [(1, 1000), (5, 64), (7, 1 << 20)])
def test_minimizes_max_shard_size(spark, n_shards, page_size):
    rng = random.Random(n_shards)
    rows = [(i, rng.choice([1, 7, 30, 90]), rng.randrange(40)) for i in range(120)]
    assignments = collect_shard_assignments(spark, rows, n_shards, page_size=page_size)

    group_sizes = tuple(
        sum(n for _, n, row_group in rows if row_group == group) for group in range(40)
    )
    assert max(get_shard_sizes(assignments)) == least_largest(group_sizes, n_shards)
    ordered_ids = [row[0] for row in sorted(assignments, key=lambda row: row[2:])]
    assert ordered_ids == sorted(range(120), key=lambda i: (rows[i][2], i))
    assert len({(rows[i][2], shard) for i, _, shard, _ in assignments}) == len(
        {r[2] for r in rows}
    )


def test_skewed_group_gets_own_shard_and_others_stay_balanced(spark):
    rows = [(i, 10, 0 if i < 100 else i) for i in range(160)]
    assert get_shard_sizes(collect_shard_assignments(spark, rows, 4)) == [
        1000,
        200,
        200,
        200,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 5, 1),
        (1, None, None),
        (2, -3, None),
        (3, 4, 7),
        (3, 4, 7),
        (4, 10**12, 8),
    ]
    expected = [(1, 1, 0, 0), (2, 1, 0, 1), (3, 4, 1, 0), (4, 10**12, 2, 0)]
    assert_rows_equal(collect_shard_assignments(spark, rows, 5), expected)
    assert collect_shard_assignments(spark, [], 5) == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(spark, ["d", "b", "a", "c"])
    assignments_df = assign_shards(docs_df, 2, F.octet_length("text"), F.col("text"))
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_rows(second_shard_df.select("slot", "document.text")) == [
        (0, "c"),
        (1, "d"),
    ]


def test_large_shard_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = create_documents_df(spark, ["the same text"] * 300)
    assignments_df = assign_shards(docs_df, 2, F.octet_length("text"), F.col("text"))
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("part-*"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert max(map(len, slots)) < 150 and sum(slots, []) == list(range(300))


def test_running_totals_span_partitions_and_reset_per_key(spark):
    docs_df = documents(
        spark, [(i, None, None, "hot" if i % 10 else None) for i in range(200)]
    )
    with scratch(spark, "totals") as store:
        totals_df = add_running_totals(
            docs_df, ["doc_id"], {"ahead": F.col("doc_id")}, store, ["source"]
        )
        actual = collect_rows(totals_df.select("doc_id", "ahead"))
    preceding_ids = [
        [j for j in range(i) if bool(j % 10) == bool(i % 10)] for i in range(200)
    ]
    assert_rows_equal(actual, enumerate(map(sum, preceding_ids)))


def test_sample_corpus_is_sharded_evenly(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows(sample_dir)
    }
    report = balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:3] for row in report], expected)
    slots_by_shard = defaultdict(list)
    for row in report:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in report}) == len(
        set(texts.values())
    )
    sizes = get_shard_sizes(
        (row.doc_id, row["size"], row.shard, row.slot) for row in report
    )
    assert len(sizes) == 16 and max(sizes) < 1.05 * sum(sizes) / 16
