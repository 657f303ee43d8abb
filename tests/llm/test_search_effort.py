"""Packing skips work that cannot affect a ranking and still matches brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import block_index, corpus_search
from cupel.llm.bm25 import CorpusStatistics
from cupel.llm.corpus_search import SearchRequest, search_in_memory
from cupel.llm.packing import pack_documents
from cupel.llm.ragged import Ragged
from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_memory import get_executed_plan
from tests.llm.test_packing import TOKENIZER_PATH, generate_multilingual_tokens

N_TERMS, NONE_BARRED = 4000, np.empty((0, 3), int)


class InMemoryCorpus:
    """Rows of token ids, indexed in contiguous blocks and searched in-process."""

    def __init__(self, rows, n_blocks):
        ids = Ragged.of_rows(rows, "u2")
        doc_freqs = np.bincount(
            np.concatenate(list(map(np.unique, rows))), minlength=N_TERMS
        )
        statistics = CorpusStatistics(len(rows), ids.lengths.mean(), doc_freqs)
        builder = block_index._BlockBuilder(np.dtype("u2"), statistics)
        self.brute_force = search_in_memory(ids, statistics)
        self.blocks = []
        for row_numbers in np.array_split(np.arange(len(rows)), n_blocks):
            batch = pa.record_batch(
                {"number": row_numbers, "ids": ids.take(row_numbers).to_binary()}
            )
            term_counts = pa.Table.from_batches(builder.count([batch]))
            self.blocks += block_index._decode_blocks([builder._block(term_counts)])

    def look_up(self, request):
        seeds = pa.Table.from_batches(
            corpus_search._look_up_seeds(self.blocks, request)
        )
        seeds = seeds.sort_by("turn")
        return Ragged.of_binary(seeds["terms"], "u4"), seeds["floor"].to_numpy()

    def assert_exact(self, request):
        seeds = self.look_up(request)
        (result,) = corpus_search._search_partition(
            self.blocks, N_TERMS, request, *seeds
        )
        keys = Ragged.of_binary(result["keys"], "u8").values.reshape(-1, request.depth)
        rankings = corpus_search._merge_rankings([keys])
        assert list(map(list, rankings)) == list(map(list, self.brute_force(request)))


def test_seed_in_exhausted_block_gets_score_threshold_from_next_block():
    corpus = InMemoryCorpus(generate_multilingual_tokens(600), 2)
    request = SearchRequest(
        np.array([301, 3, 2, 300]), NONE_BARRED, np.arange(600) >= 302, 8
    )
    assert corpus.look_up(request)[1].min() > 1
    corpus.assert_exact(request)


def test_only_top_candidates_in_block_are_scored_exactly(monkeypatch):
    def spy_admit(accumulator, query_indices, keys):
        candidate_counts.append(len(keys))
        original_admit(accumulator, query_indices, keys)

    candidate_counts = []
    original_admit = corpus_search._TopKAccumulator._admit
    rng = np.random.default_rng(0)
    monkeypatch.setattr(corpus_search._TopKAccumulator, "_admit", spy_admit)
    corpus = InMemoryCorpus(list(rng.integers(0, 300, (3000, 60), "u2")), 1)
    corpus.assert_exact(
        SearchRequest(np.arange(100), NONE_BARRED, np.arange(3000) >= 100, 20)
    )
    assert sum(candidate_counts) < 1.1 * 100 * 20


@pytest.mark.parametrize("n_seeds", [1, 65, 700])
@pytest.mark.parametrize("depth", [1, 8, 900])
def test_rankings_are_exact_with_ties_and_widely_shared_rare_terms(n_seeds, depth):
    rng = np.random.default_rng(n_seeds + depth)
    rows = [
        rng.integers(0, N_TERMS, 2500, "u2") for _ in range(60)
    ] + generate_multilingual_tokens(400)
    rows += [rows[70]] * 1000 + list(np.arange(1460, dtype="u2")[:, None])
    seeds = rng.choice(len(rows), n_seeds, replace=False)
    excluded_ranges = np.array(
        [
            [seed_index, seed_index, seed_index + 500]
            for seed_index in range(0, n_seeds, 3)
        ]
    )
    InMemoryCorpus(rows, 2).assert_exact(
        SearchRequest(seeds, excluded_ranges, rng.random(len(rows)) < 0.8, depth)
    )


def test_tokens_are_shuffled_only_above_broadcast_row_limit(
    spark, settings, monkeypatch
):
    def spy_search_on_cluster(tokens_df, *args):
        plans.append(get_executed_plan(tokens_df))
        return corpus_search.search_on_cluster(tokens_df, *args)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cupel.llm.packing.search_on_cluster", spy_search_on_cluster)
    plans = []
    docs_df = create_documents_df(spark, [generate_text(i, 9) for i in range(6)])
    broadcast_result = pack_documents(
        docs_df, TOKENIZER_PATH, 1, shard_tokens=500
    ).collect()
    assert "Exchange hashpartitioning" not in plans[0]
    monkeypatch.setattr("cupel.llm.packing.MAX_BROADCAST_ROWS", 5)
    shuffle_result = pack_documents(
        docs_df, TOKENIZER_PATH, 1, shard_tokens=500
    ).collect()
    assert "Broadcast" not in plans[1]
    assert sorted(broadcast_result) == sorted(shuffle_result)
