"""Tests that the source mix meets its targets, is proportional in every prefix, and ignores row order."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from cupel.llm.mixing import assign_cyclic_weights, mix_sources, compute_document_sizes
from cupel.llm.queries import build_production_mix, source_mix
from tests.llm.corpus import documents, read_sample_rows
from tests.support import assert_rows_equal, collect_rows, create_df

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = documents(
        spark, [(0, "", "", source) for source in ("b", None, "Z", "é", "a", "a")]
    )
    expected = [("Z", 5), ("a", 2), ("b", 1), ("é", 5), (None, 2)]
    assert_rows_equal(assign_cyclic_weights(sources_df, (5, 2, 1)), expected)


def test_redistributes_shortfall_to_other_sources(spark):
    sizes_df = create_df(
        spark,
        SIZES_SCHEMA,
        [(0, "a", 10), (1, "b", 45), (2, None, 145), (3, "unweighed", 0)],
    )
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 2.0), ("b", 1.0), (None, 1.0), ("absent", 9.0)]
    )
    targets_df = mix_sources(sizes_df, weights_df, 1.5, 2).targets.select(
        "source", "target"
    )
    assert_rows_equal(
        targets_df, [("a", 20.0), ("b", 90.0), (None, 190.0), ("unweighed", 0.0)]
    )


def test_every_schedule_prefix_is_proportional_to_weights(spark):
    rows = [(i, "hot" if i % 4 else "cold", 1 + i % 9) for i in range(600)]
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("hot", 2.0), ("cold", 1.0)])
    mix = mix_sources(create_df(spark, SIZES_SCHEMA, rows), weights_df, 1.0, 2)
    schedule_df = mix.schedule
    assert_rows_equal(
        mix.rows_of(create_df(spark, SIZES_SCHEMA, rows)),
        schedule_df.select("doc_id", "source", "size"),
    )
    reordered_df = create_df(spark, SIZES_SCHEMA, rows[::-1]).repartition(7)
    assert_rows_equal(
        mix_sources(reordered_df, weights_df, 1.0, 2).schedule, schedule_df
    )

    sampled_words, epochs = Counter(), Counter()
    for entry in schedule_df.orderBy("position").collect():
        assert (
            entry.position == sampled_words.total()
            and entry.epoch >= epochs[entry.source]
        )
        sampled_words[entry.source] += entry["size"]
        epochs[entry.source] = entry.epoch
        assert abs(sampled_words["hot"] / 2 - sampled_words["cold"]) <= 9
    assert 0 <= sum(size for *_, size in rows) - sampled_words.total() < 9
    assert epochs == {"hot": 0, "cold": 1}


def test_mixing_handles_edge_cases(spark):
    rows = [
        (0, None),
        (1, " a\tb\x0bc\xa0d "),
        (2, "w " * 200_000, None, "s"),
        (None, "no id"),
    ]
    sizes_df = compute_document_sizes(documents(spark, [*rows, rows[1]]))
    schedule_df = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), 5.0, 2
    ).schedule
    assert_rows_equal(
        schedule_df.select("doc_id", "size"), [(0, 0), (1, 3), (2, 200_000)] * 2
    )


@pytest.mark.parametrize("rows", [[], [(0, "a", 0), (1, "b", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert (
        collect_rows(
            build_production_mix(create_df(spark, SIZES_SCHEMA, rows)).schedule
        )
        == []
    )


def test_sample_sources_are_within_one_document_of_targets(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows(sample_dir)}
    report = source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs_by_id)
    sampled_words = Counter()
    targets = {}
    max_doc_sizes = Counter()
    for row in report:
        source, size = docs_by_id[row.doc_id]["source"], row["size"]
        assert size == len(
            re.findall(r"[^\x20\x09-\x0D]+", docs_by_id[row.doc_id]["text"])
        )
        assert row.taken in (0, size, 2 * size) and row.target <= 2 * row.source_size
        sampled_words[source] += row.taken
        targets[source], max_doc_sizes[source] = row.target, max(
            max_doc_sizes[source], size
        )
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in report)
    )
    assert all(
        abs(sampled_words[source] - targets[source]) < max_doc_sizes[source]
        for source in targets
    )


def test_unused_budget_from_oversized_document_is_not_reallocated(spark):
    rows = [(-1, "books", 1000), *((i, "web", 1) for i in range(1000))]
    sizes_df = create_df(spark, SIZES_SCHEMA, rows)
    mix = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), budget_share=0.6, max_epochs=1
    )
    assert collect_rows(mix.schedule.groupBy("source").sum("size")) == [("web", 600)]


def test_selecting_empty_document_does_not_select_preceding_oversized_document(spark):
    rows = [(99, "books", 1000), *((i, "books", 0) for i in range(20))]
    sizes_df = create_df(spark, SIZES_SCHEMA, rows)
    mix = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), budget_share=0.5, max_epochs=1
    )
    assert_rows_equal(
        mix.rows_of(sizes_df).select("doc_id"), mix.schedule.select("doc_id")
    )
