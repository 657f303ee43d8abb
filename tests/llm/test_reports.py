"""Test the corpus reports on empty tables and edge-case rows."""

from __future__ import annotations

import pytest

from cupel.llm import queries
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, collect_rows, create_df

PER_ID_QUERIES = [
    queries.balanced_shards,
    queries.source_mix,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.license_mentions,
    queries.repeated_passages,
]
PER_ROW_QUERIES = [
    queries.retrieval_packing,
    queries.document_languages,
    queries.toxicity_scores,
]


def write_data_folder(spark, data_dir, rows, labels=()) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [
        (-1,),
        (2, "", "en", "web"),
        *[(3, "twice", "en")] * 2,
        (None, "no id", None, "web"),
    ]
    return write_data_folder(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(2, None), (3, 1), (9, 0)]
    )


@pytest.mark.parametrize(
    "report", [*PER_ID_QUERIES, *PER_ROW_QUERIES], ids=lambda report: report.__name__
)
def test_report_has_one_row_per_doc_id_or_input_row(spark, odd_corpus, report):
    expected = [-1, 2, 3] if report in PER_ID_QUERIES else [-1, 2, 3, 3, None]
    assert_rows_equal(report(spark, odd_corpus).select("doc_id"), zip(expected))


@pytest.mark.parametrize("report", PER_ROW_QUERIES, ids=lambda report: report.__name__)
def test_empty_corpus_produces_empty_report(spark, tmp_path, report):
    assert collect_rows(report(spark, write_data_folder(spark, tmp_path, []))) == []
