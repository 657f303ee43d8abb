"""Tests that the corpus operators keep executor memory low regardless of session size settings."""

from __future__ import annotations

import re
from fractions import Fraction
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.execution import checkpoint
from cupel.llm import shingles
from cupel.llm.documents import exclude_texts
from cupel.operators.components import connected_components
from cupel.operators.joins import id_join, lookup_join
from tests.llm.corpus import documents, generate_text
from tests.support import collect_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_identification_uses_small_arrow_batches(spark, monkeypatch):
    is_batch_too_large = F.arrow_udf(
        lambda texts: pa.repeat(texts.nbytes > 2 << 20, len(texts)), "boolean"
    )
    model = Mock(
        identify=lambda text: F.struct(is_batch_too_large(text).alias("rejected"))
    )
    monkeypatch.setattr(corpus_pipeline, "train_language_model", lambda docs_df: model)
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'a') as text"
    )
    original_conf = spark.conf.getAll
    assert corpus_pipeline.keep_known_languages(spark, docs_df, "").count() == 1000
    changed_conf = spark.conf.getAll.items() - original_conf.items()
    assert not any(
        "maxBytesPerBatch" in key or "vectored" in key for key, _ in changed_conf
    )


@pytest.mark.parametrize("bound", [1, 2])
def test_exclude_texts_broadcasts_digests_only_within_limit(
    spark, settings, monkeypatch, bound
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cupel.llm.documents.MAX_BROADCAST_DIGESTS", bound)
    expected = [(1, "long"), (1, "long"), (None, "longer")]
    docs_df = documents(spark, [*expected, (1, "x"), (None, "x"), (2, ""), (3, None)])
    is_short = F.isnull("text") | (F.length("text") < 2)
    filtered_df = exclude_texts(docs_df, is_short).select("doc_id", "text")
    assert sorted(collect_rows(filtered_df), key=str) == expected
    assert ("Broadcast" in get_executed_plan(filtered_df)) == (bound == 2)


@pytest.mark.parametrize("kind", ["long", "string"])
@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_id_join_matches_lookup_join(spark, kind, how):
    ids = [-(2**63), -1, 0, 0, 7, 2**63 - 1]
    df = (
        spark.range(1)
        .select(F.explode(F.lit(ids)))
        .select(F.col("col").cast(kind).alias("id"))
    )
    lookup_df = df.where("id != 7").groupBy("id").count()
    expected = collect_rows(lookup_join(df, lookup_df, ["id"], how))
    assert sorted(collect_rows(id_join(df, lookup_df, "id", how))) == sorted(expected)


def test_id_join_does_not_reuse_aggregation_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(9).selectExpr("id % 3 as key")
    assert (
        get_executed_plan(id_join(df, df.groupBy("key").count(), "key")).count(
            "Exchange"
        )
        == 3
    )


def test_connected_components_broadcast_joins_use_single_column_key(spark, monkeypatch):
    def spy_on_checkpoint(df):
        df.collect()
        broadcast_keys.extend(
            re.findall(r"HashedRelationBroadcastMode.*", get_executed_plan(df))
        )
        return checkpoint(df)

    broadcast_keys = []
    edges_df = spark.createDataFrame([(i, i + 1) for i in range(4)], "a long, b long")
    monkeypatch.setattr("cupel.operators.components.checkpoint", spy_on_checkpoint)
    assert sorted(collect_rows(connected_components(edges_df, "a", "b"))) == [
        (i, 0) for i in range(1, 5)
    ]
    assert broadcast_keys and all(key.count("input[") == 1 for key in broadcast_keys)


@pytest.mark.parametrize("n_texts", [0, 1000])
def test_shingle_sets_are_returned_in_small_arrow_batches(n_texts):
    texts = pa.array([generate_text(0, 500)] * n_texts + [None], pa.string())
    block = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "block": [0] * len(texts)}
    )
    shingler = shingles._Shingler(5, Fraction(4, 5), 1)
    shingle_sets = shingler.order(
        block, shingles._sum_shingle_counts(shingler.count(block))
    )
    rebatched = shingles._rebatch_and_release_memory(shingle_sets)
    assert rebatched == shingle_sets
    assert all(batch.nbytes < 2 << 20 for batch in rebatched.to_batches())
