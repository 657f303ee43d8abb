"""Each stage of the corpus pipeline processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.execution import checkpoint_to_parquet
from cupel.llm.documents import exclude_ids
from tests.llm.corpus import (
    documents,
    replace_random_words,
    create_documents_df,
    generate_text,
)
from tests.support import collect_rows


def collect_ids_by_stage(spark, docs_df) -> list[Counter]:
    id_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, checkpoint_to_parquet(
            stage(spark, docs_df, ""), name
        )
        assert docs_df.columns == input_df.columns
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "").where(
        "start = 0"
    )
    return [
        *id_counts,
        Counter(doc_id for (doc_id,) in collect_rows(first_pieces_df.select("doc_id"))),
    ]


def test_every_stage_handles_edge_case_rows(spark):
    doc_specs = [("aa", "aeilnrs", "web"), ("bb", "aoukmtp", None)] * 50
    rows = [
        (i, generate_text(i, 99, alphabet), lang, source)
        for i, (lang, alphabet, source) in enumerate(doc_specs)
    ]
    rows += [
        (100, None, "aa"),
        (101, "", "aa"),
        (102, "1 2 3"),
        (None, rows[0][1]),
        rows[1],
    ]
    rows += [(103, rows[2][1]), (104, replace_random_words(rows[3][1], 0, 1))]
    rows += [(105, generate_text(105, 20_000, "aeilnrs"), None, "books")]
    language_filtered, exact_deduped, near_deduped, mixed, packed = (
        collect_ids_by_stage(spark, documents(spark, rows))
    )

    assert language_filtered == Counter([*range(100), 1, None, 103, 104, 105])
    assert exact_deduped == Counter({*range(100), 103, 104, 105} - {2})
    assert near_deduped == exact_deduped - Counter([104])
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert packed == mixed


@pytest.mark.parametrize("bound", [1, 2])
def test_excluded_ids_are_broadcast_only_within_limit(
    spark, settings, monkeypatch, bound
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cupel.llm.documents.MAX_BROADCAST_IDS", bound)
    filtered_df = exclude_ids(
        create_documents_df(spark, "abc"), create_documents_df(spark, "xy")
    ).select("text")
    assert collect_rows(filtered_df) == [("c",)]
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == (bound == 2)


def test_run_resumes_from_failed_stage(spark, monkeypatch, tmp_path):
    create_documents_df(spark, "abcd").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.where(condition)

        return name, stage

    first_stage = make_filter_stage("first", "doc_id > 0")
    failing_stage = make_filter_stage(
        "second", F.raise_error("made to fail").cast("boolean")
    )
    dirs = str(tmp_path), str(tmp_path / "run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="made to fail"):
        corpus_pipeline.run_pending_stages(spark, *dirs)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id < 3")],
    )
    for _ in range(2):
        results = corpus_pipeline.run_pending_stages(spark, *dirs)
        assert sorted(collect_rows(results["second"].select("text"))) == [
            ("b",),
            ("c",),
        ]
    assert started_stages == ["first", "second", "second"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
