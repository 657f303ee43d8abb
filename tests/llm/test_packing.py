"""Packing preserves every token, minimizes padding, and groups related documents."""

from __future__ import annotations

import math
import os
import pickle
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as effort
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.execution import scratch, write_parquet
from cupel.llm import corpus_search
from cupel.llm.block_index import Block, BlockIndex
from cupel.llm.bm25 import Bm25Index, CorpusStatistics
from cupel.llm.corpus_search import SearchRequest, search_in_memory, search_on_cluster
from cupel.llm.packing import assemble_sequences, pack_documents
from cupel.llm.queries import TOKENIZER_FILE, retrieval_packing
from cupel.llm.ragged import Ragged
from cupel.llm.strands import Layout
from cupel.llm.tokenizing import CachingTokenizer
from tests.llm.corpus import (
    documents,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
PLAIN = Tokenizer.from_file(TOKENIZER_PATH)
CACHING = CachingTokenizer(Path(TOKENIZER_PATH).read_text("utf-8"))
FRAGMENTS = [*"aAsSΣİé'.,<=_1 \n\t\x0b\x00\x1c\xa0̸́中", "'LL", "<|endoftext|>"]


def ids_of(text: str | None) -> list[int]:
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 1]


def build_sequences(pieces, sequence_length):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


@effort(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert CACHING.by_word
    ids = CACHING.encode(pa.array(texts, pa.string()))
    assert [[*ids[row], 1] for row in range(len(texts))] == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = Path(TOKENIZER_PATH).with_name("byte_bpe_50k.json")
    text = "Two  Words,\nmore."
    ids = CachingTokenizer(path.read_text("utf-8")).encode(pa.array([text]))
    assert list(ids[0]) == Tokenizer.from_file(str(path)).encode(text).ids


def test_uncached_words_are_concatenated_before_tokenizing():
    tokenizer = CachingTokenizer(Path(TOKENIZER_PATH).read_text("utf-8"))
    text = generate_text(0, 3000) + " \xa0 é1"
    tokenizer._tokenizer = Mock(wraps=tokenizer._tokenizer)
    assert [*tokenizer.encode(pa.array([text]))[0], 1] == ids_of(text)
    calls = tokenizer._tokenizer.encode_batch_fast.call_args_list
    assert 0 < sum(len(call.args[0]) for call in calls) < len(set(text.split())) / 20


def test_word_containing_separator_does_not_misalign_other_words():
    words = ["red", "a<|endoftext|>b", "\xa0", "cat"]
    ids = CACHING._each(pa.array(words))
    assert [[*ids[row], 1] for row in range(len(ids))] == list(map(ids_of, words))


def test_index_scores_match_bm25_formula():
    rows = [[0, 0, 1], [0, 2, 2, 2], [3], [1, 1, 0, 4]]
    doc_freqs = np.array([3, 2, 1, 1, 1])
    shard = Ragged.of_rows([np.array(row, np.uint16) for row in rows], np.uint16)

    def bm25_weight(term, row):
        idf = math.log(1 + (4 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return idf * row.count(term) * 2.2 / (row.count(term) + 0.3 + 0.3 * len(row))

    scores = Bm25Index(shard, CorpusStatistics(4, 3.0, doc_freqs)).scores(0)
    assert scores == pytest.approx(
        [bm25_weight(0, row) + bm25_weight(1, row) for row in rows]
    )


def test_all_terms_of_long_seed_are_scored():
    rows = [np.arange(100), *np.arange(100)[:, None]]
    shard = Ragged.of_rows([row.astype(np.uint16) for row in rows], np.uint16)
    scores = Bm25Index(shard, CorpusStatistics(101, 200 / 101, np.full(100, 2))).scores(
        0
    )
    assert scores[1:] == pytest.approx(
        [math.log(102 / 2.5) * 2.2 / (1.3 + 0.9 * 101 / 200)] * 100
    )


def test_every_row_can_be_reconstructed_from_its_pieces(spark):
    rows = [(i, generate_text(i, i % 40)) for i in range(60)] + [
        (7, "the same again")
    ] * 40
    rows += [
        (None, "no id"),
        (60, None),
        (61, generate_text(0, 30_000)),
        (62, "a <|endoftext|> b"),
    ]
    pieces = pack_documents(
        documents(spark, rows), TOKENIZER_PATH, 1, 64, shard_tokens=2000
    ).collect()

    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reconstructed[piece.doc_id, piece.doc_tokens, piece.row_id]
        assert (piece.start, 4 * piece.length) == (len(ids), len(piece.ids))
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    actual = Counter(
        (doc_id, size, *ids) for (doc_id, size, _), ids in reconstructed.items()
    )
    assert actual == Counter(
        (doc_id, len(ids_of(text)), *ids_of(text)) for doc_id, text in rows
    )

    sequences = build_sequences(pieces, 64)
    underfilled = [
        key >> 32
        for key, parts in sequences.items()
        if sum(p.length for p in parts) < 64
    ]
    assert len(underfilled) == len(set(underfilled))
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7}) > 1


def test_each_sequence_contains_one_topic(spark):
    topics = [
        "river boat fish water bridge shore wave island",
        "piano violin song choir melody drum concert guitar",
        "bread cheese apple butter soup salt pepper honey",
    ]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(topics[i % 3].split(), k=15)) for i in range(48)]
    sequences = build_sequences(
        pack_documents(
            create_documents_df(spark, texts), TOKENIZER_PATH, 1, 64
        ).collect(),
        64,
    )
    assert [
        len({piece.doc_id % 3 for piece in parts}) for parts in sequences.values()
    ] == [1] * 12


def test_seed_finds_nearest_neighbour_across_shards(spark):
    words = [
        word for word in sorted(PLAIN.get_vocab()) if word.isascii() and word.isalpha()
    ]
    words = random.Random(0).sample(
        [word for word in words if len(ids_of(word)) == 2], 1200
    )
    # Documents i and i + 70 share three words; no other pair has any words in common.
    texts = [
        " ".join(words[i % 70 * 3 :][:3] + words[210 + 4 * i :][:4]) for i in range(140)
    ]
    pieces = pack_documents(
        create_documents_df(spark, texts), TOKENIZER_PATH, 1, 16, shard_tokens=6000
    ).collect()
    pairs = [
        sorted(piece.doc_id for piece in parts)
        for parts in build_sequences(pieces, 16).values()
    ]
    assert sorted(pairs) == [[i, i + 70] for i in range(70)]


def test_merged_rankings_are_prefixes_of_full_rankings(spark):
    rng = np.random.default_rng(0)
    rows = [
        (rng.random(rng.integers(1, 120)) ** 3 * 900).astype("u2") for _ in range(280)
    ]
    rows += rows[:20]
    term_freqs = np.array([np.bincount(row, minlength=900) for row in rows])
    lengths = term_freqs.sum(axis=1, keepdims=True)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    saturated_tf = (
        term_freqs * 2.2 / (term_freqs + 0.3 + 0.9 * lengths / lengths.mean())
    )
    scores = (
        (term_freqs > 0) @ (np.log(301 / (doc_freqs + 0.5)) * saturated_tf).T
    ).round(9)

    tokens_df = spark.createDataFrame(
        enumerate(map(bytes, rows)), "number long, ids binary"
    )
    statistics = CorpusStatistics(300, lengths.mean(), doc_freqs)
    unused = np.arange(300) % 7 > 0
    with scratch(spark, "index") as store:
        search = search_on_cluster(tokens_df, np.dtype("u2"), statistics, 3, store)
        rankings = search(
            SearchRequest(np.arange(300), np.array([[290, 5, 200]]), unused, 30)
        )
    for seed, ranking in enumerate(rankings):
        full_ranking = np.argsort(-scores[seed], kind="stable")
        eligible = [
            i for i in full_ranking if unused[i] and not (seed == 290 and 5 <= i < 200)
        ]
        assert len(ranking) >= 10 and list(ranking) == eligible[: len(ranking)]


def generate_multilingual_tokens(n_documents: int) -> list[np.ndarray]:
    """Generate variable-length token arrays from four vocabularies that share only the EOS id."""
    rng = np.random.default_rng(1)
    samples = (
        rng.random(int(rng.lognormal(4.5, 0.8))) ** 4 * 999 for _ in range(n_documents)
    )
    return [
        np.append(ids + 2 + i % 4 * 999, 1).astype("u2")
        for i, ids in enumerate(samples)
    ]


def build_table_and_statistics(spark, rows):
    doc_freqs = np.bincount(np.concatenate(list(map(np.unique, rows))), minlength=4000)
    tokens_df = spark.createDataFrame(
        enumerate(map(bytes, rows)), "number long, ids binary"
    )
    return tokens_df, CorpusStatistics(
        len(rows), np.mean(list(map(len, rows))), doc_freqs
    )


def test_pruning_preserves_rankings(spark):
    rows, rng = generate_multilingual_tokens(9000), np.random.default_rng(2)
    rows += [np.concatenate(rows[i : i + 2]) for i in range(100)] + [rows[0]] * 700
    rows += [np.tile(rows[i], 300) for i in range(10)] + [np.ones(1, "u2")] * 190
    tokens_df, statistics = build_table_and_statistics(spark, rows)
    brute_force = search_in_memory(Ragged.of_rows(rows, "u2"), statistics)
    seeds = np.append(
        rng.choice(np.arange(2, 9800), 300, replace=False), [0, 1, 9800, 9999]
    )
    excluded_ranges = np.array(
        [
            [seed_index, seed_index, 30 * seed_index + 400]
            for seed_index in range(0, 304, 3)
        ]
    )
    with scratch(spark, "index") as store:
        search = search_on_cluster(tokens_df, np.dtype("u2"), statistics, 2, store)
        for unused_fraction, depth in [(0.9, 16), (0.5, 600), (0.001, 64)]:
            request = SearchRequest(
                seeds, excluded_ranges, rng.random(len(rows)) < unused_fraction, depth
            )
            full_rankings = brute_force(request._replace(depth=len(rows)))
            for ranking, full_ranking in zip(
                search(request), full_rankings, strict=True
            ):
                assert len(ranking) >= min(depth // 2, len(full_ranking))
                assert list(ranking) == list(full_ranking[: len(ranking)])


def test_pruning_skips_most_pairs_in_multilingual_corpus(spark, monkeypatch):
    rows = generate_multilingual_tokens(8000)
    tokens_df, statistics = build_table_and_statistics(spark, rows)

    def pickle_blocks(blocks):
        return (
            pa.record_batch({"fields": [pickle.dumps(tuple(block))]})
            for block in blocks
        )

    original_conf = spark.conf.getAll
    with scratch(spark, "index") as store:
        index = BlockIndex(tokens_df, np.dtype("u2"), statistics, 1, store)
        assert len(index.scan(np.array([5]), pickle_blocks, "fields binary")) == 1
        serialized = index.scan(np.arange(8000), pickle_blocks, "fields binary")[
            "fields"
        ].to_pylist()
    assert spark.conf.getAll.items() >= original_conf.items()
    assert not any(name.startswith("parquet.") for name in spark.conf.getAll)
    blocks = [Block(*pickle.loads(row)) for row in serialized]
    pair_counts = []
    original_rough_scores = Block.rough_scores

    def spy_rough_scores(block, query_term_mask, rows):
        pair_counts.append(len(query_term_mask) * len(rows))
        return original_rough_scores(block, query_term_mask, rows)

    monkeypatch.setattr(Block, "rough_scores", spy_rough_scores)
    request = SearchRequest(
        np.arange(200), np.empty((0, 3), int), np.arange(8000) >= 200, 8
    )
    seeds = pa.Table.from_batches(
        corpus_search._look_up_seeds(blocks, request)
    ).sort_by("turn")
    queries = Ragged.of_binary(seeds["terms"], "u4")
    thresholds = seeds["floor"].to_numpy()
    assert [sorted(queries[i]) for i in range(200)] == [
        sorted(set(row)) for row in rows[:200]
    ]
    list(corpus_search._search_partition(blocks, 4000, request, queries, thresholds))
    assert 0 < sum(pair_counts) < 200 * 7800 / 2


def test_search_depth_increases_only_when_seeds_contend_for_documents():
    def get_requested_depths(spread):
        def search(request):
            depths.append(request.depth)
            unused = np.flatnonzero(request.unused)
            return [
                np.roll(unused, -spread * seed_index)[: request.depth]
                for seed_index in range(400)
            ]

        depths = []
        Layout(np.full(8000, 2), np.arange(8000), 4).grow(400, search)
        return depths

    assert get_requested_depths(spread=1) == [256] * 10
    contended_depths = get_requested_depths(spread=0)
    assert contended_depths[:2] == [256, 1024] and len(contended_depths) <= 12


def test_seed_is_requeried_when_its_ranking_is_exhausted():
    def search_last_unused(request):
        return [np.flatnonzero(request.unused)[-1:]] * len(request.seeds)

    layout = Layout(np.array([2, 2, 2, 2, 2]), np.arange(5), 4)
    requested_seeds = []
    layout.grow(
        2,
        lambda request: requested_seeds.append(list(request.seeds))
        or search_last_unused(request),
    )
    assert requested_seeds == [[0, 1], [2, 1]]
    assert list(zip(layout.strands, layout.positions)) == [
        (0, 0),
        (1, 0),
        (0, 4),
        (0, 6),
        (0, 2),
    ]


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    rows = 2 * [
        (i, f"red green {word}") for i, word in enumerate("cat dog cow hen".split())
    ]
    sequences = build_sequences(
        pack_documents(documents(spark, rows), TOKENIZER_PATH, 1, 8).collect(), 8
    )
    assert [len({piece.doc_id for piece in parts}) for parts in sequences.values()] == [
        2
    ] * 4


def test_sequences_are_assembled_and_padded(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, ["red cat", "red dog"]), TOKENIZER_PATH, 1, 8
    )
    (sequence,) = assemble_sequences(pieces_df, 0, 8).collect()
    assert sequence.n_tokens == 6
    expected = [*ids_of("red cat"), *ids_of("red dog"), 0, 0]
    assert list(np.frombuffer(sequence.ids, "<u4")) == expected


def test_query_plans_contain_no_local_relation(spark, monkeypatch):
    def spy_write_parquet(df, path):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return write_parquet(df, path)

    plans = []
    docs_df = spark.range(6).selectExpr("id as doc_id", "'red cat' as text")
    monkeypatch.setattr("cupel.execution.write_parquet", spy_write_parquet)
    assert pack_documents(docs_df, TOKENIZER_PATH, 1, 9, shard_tokens=500).count() == 6
    assert plans and not any("LocalRelation" in plan for plan in plans)


def test_empty_corpus_produces_no_pieces(spark):
    assert (
        pack_documents(create_documents_df(spark, []), TOKENIZER_PATH, 1).collect()
        == []
    )


def test_sample_corpus_is_packed_into_minimum_number_of_sequences(spark, sample_dir):
    ids = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_sample_rows(sample_dir)
    }
    pieces = retrieval_packing(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(build_sequences(pieces, 2048)) == math.ceil(total_tokens / 2048)
