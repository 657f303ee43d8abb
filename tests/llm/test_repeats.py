"""Test suffix sorting and repeated passage removal against brute-force implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest

from cupel.llm import suffix_sort
from cupel.llm.queries import repeated_passages
from cupel.llm.repeats import SearchSettings, remove_repeats
from tests.llm.corpus import (
    documents,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows


def brute_force(texts: list[str | None], min_bytes: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + min_bytes]) for i in range(len(c) - min_bytes + 1)]
        for c in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    rows = []
    for doc_id, content in enumerate(contents):
        repeat_mask = bytearray(len(content))
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        cleaned = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        rows.append((doc_id, len(content), spans, cleaned))
    return rows


@pytest.mark.parametrize("modulus", [suffix_sort.MODULUS, 251])
def test_suffixes_are_sorted_within_groups_despite_hash_collisions(modulus):
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 3, (90, 13)) * (
        np.arange(13) < rng.integers(0, 13, (90, 1))
    )
    groups = np.repeat([4, 7, 8], [1, 52, 37])
    with patch.object(
        suffix_sort, "_mergesort", wraps=suffix_sort._mergesort
    ) as spy_mergesort:
        order, lcp = suffix_sort.sort_suffixes(symbols, groups, modulus)
    assert (spy_mergesort.call_count > 1) == (modulus == 251)

    keys = [(groups[row], *filter(None, symbols[row])) for row in order]
    assert sorted(order) == list(range(90)) and keys == sorted(keys)
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) - 1 for pair in zip(keys, keys[1:])
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(12),
        SearchSettings(17, piece_bytes=50, bucket_suffixes=16),
        SearchSettings(1),
    ],
)
def test_binary_alphabet_texts_match_brute_force(spark, settings):
    rng = random.Random(settings.min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)]
    texts += ["abc" * 40, "z" * 30, "aé" * 9 + "!"]
    actual_df = remove_repeats(create_documents_df(spark, texts), settings)
    assert_rows_equal(actual_df, brute_force(texts, settings.min_bytes))


def test_removes_passage_shared_by_most_documents(spark):
    passage = generate_text(0, 80)
    texts = [
        f"{generate_text(i, 30)} {passage[i % 5 :]} {generate_text(i + 500, 30)}"
        for i in range(1, 150)
    ]
    actual_df = remove_repeats(
        create_documents_df(spark, texts), SearchSettings(bucket_suffixes=64)
    )
    assert_rows_equal(actual_df, brute_force(texts, 200))


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    at_min = generate_text(1, 90)[:200]
    below_min = generate_text(2, 90)[:199]
    passage = generate_text(3, 90)
    long_text = generate_text(4, 90_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
    ]
    texts += [
        passage[:150],
        passage[150:300],
        passage,
        "x" * 200,
        "y" * 201,
        "z" * 500_000,
    ]
    texts += [long_text + long_text[131_000:131_300], "中" * 70, "文" + "中" * 67]
    rows = [*enumerate(texts), (10, passage), (None, passage)]
    assert_rows_equal(remove_repeats(documents(spark, rows)), brute_force(texts, 200))
    assert collect_rows(remove_repeats(create_documents_df(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    reference_rows = brute_force(
        [row["text"] for row in read_sample_rows(sample_dir)], 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, spans, cleaned in reference_rows
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
