"""Tests that the license scan finds exact and fuzzy template matches without false positives."""

from __future__ import annotations

import random
import re

import pytest

from cupel.llm.license_templates import NOTICES, Template
from cupel.llm.licenses import WORD_PATTERN, scan_licenses
from cupel.llm.queries import license_mentions
from tests.llm.corpus import (
    documents,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows

BASELINE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def matches(df, *args):
    return {
        row.doc_id: [
            (m.label, m.first_word, m.last_word, round(m.score, 2)) for m in row.matches
        ]
        for row in scan_licenses(df, *args).collect()
    }


def build_baseline_report(doc_id: int, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    mentions = [
        (start, label)
        for phrase, label in BASELINE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(mentions), *start_bounds, ",".join(labels)


def test_counts_every_occurrence_of_baseline_phrases(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *BASELINE_LICENSE_PHRASES,
        *" ".join(BASELINE_LICENSE_PHRASES).split(),
        "CC-BY_NC",
        "under the MİT license",
        "é",
        "2.0",
    ]
    texts = [" ".join(rng.choices(fragments, k=i % 25)) for i in range(200)] + [None]
    texts += [row["text"] for row in read_sample_rows(sample_dir)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = license_mentions(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:6] for row in report],
        [build_baseline_report(*row) for row in enumerate(texts)],
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)
    assert "gpl-3" in {row.labels for row in report}


def test_matches_edited_notice_by_merging_neighbouring_diagonals(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    texts = [
        "Note: " + notice,
        notice.replace("any person", "any natural person"),
        notice.replace("obtaining a", "obtaining").replace("associated", "all"),
        notice[:70],
        notice.replace("any person", "any " + generate_text(0, 30) + " person"),
    ]
    assert matches(create_documents_df(spark, texts)) == {
        0: [("mit", 1, 29, 1.0)],
        1: [("mit", 0, 29, 0.97)],
        2: [("mit", 0, 27, 0.93)],
        3: [],
        4: [],
    }


def test_overlapping_matches_are_not_merged(spark):
    actual = matches(
        create_documents_df(spark, ["la la la la la"]),
        [Template("song", "la la la la")],
    )
    assert actual == {0: [("song", 0, 3, 1.0), ("song", 1, 4, 1.0)]}


def test_license_scan_handles_edge_cases(spark):
    long_text = generate_text(0, 300_000) + " CC BY-SA"
    rows = [
        (0, None),
        (1, ""),
        (2, "cc by"),
        (3, long_text),
        (3, long_text),
        (None, "cc by nc"),
    ]
    actual = matches(documents(spark, rows))
    assert actual == {0: [], 1: [], 2: [], 3: [("cc-by-sa", 300_000, 300_002, 1.0)]}
    assert collect_rows(scan_licenses(create_documents_df(spark, []))) == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(create_documents_df(spark, []), [Template("mit", "MIT License")])
