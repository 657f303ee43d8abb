"""Rank the unused documents of a whole corpus against many seeds at once, exactly, by BM25.

Documents are numbered from 0. A seed is first scored against its own block of the index, which
gives a score that its best neighbours must reach. Then every task searches its share of the corpus,
passing over the documents whose upper bound lies below that, and the tasks' best are merged. A
ranking ends where a task might hold a better document than the next one, so it is always the true
head of the full ranking. The work still grows with seeds times documents of similar vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.execution import Materializer
from cupel.llm.block_index import Block, BlockIndex, build_term_positions
from cupel.llm.block_scores import QueryTerms, Scorer
from cupel.llm.bm25 import Bm25Index, CorpusStatistics
from cupel.llm.ragged import (
    Ragged,
    concat_ranges,
    release_memory,
    factorize,
    group_runs,
)

_MIN_STEP, _MAX_STEP = 64, 512
# Fewer scores than this take less time than setting up their step does.
_MIN_SCORES = 1 << 15
# A seed's first floor comes from this many documents. A lower floor only makes the search slower.
_THRESHOLD_SAMPLE_DOCUMENTS = 768
# Pairs that may lead wait for their exact scores until there are this many.
_MAX_PENDING_PAIRS = 1 << 18
# The documents with the most rare terms cost about this many times as much to score as others.
_RARE_ORDER_COST = 4
_MIN_TASK_DEPTH = 8
_MAX_DOC_NUMBER = np.uint64(0xFFFFFFFF)


class SearchRequest(NamedTuple):
    """Asks for about ``depth`` of the ``unused`` documents for each of the ``seeds``.

    A row of ``barred`` is a position in ``seeds``, and the start and end of numbers to leave out.
    """

    seeds: np.ndarray
    barred: np.ndarray
    unused: np.ndarray
    depth: int


Search = Callable[[SearchRequest], list[np.ndarray]]


def search_in_memory(documents: Ragged, statistics: CorpusStatistics) -> Search:
    """Search a corpus that is a single shard, without starting a job for each request."""
    index = Bm25Index(documents, statistics)
    numbers = np.arange(len(documents))

    def search(request: SearchRequest) -> list[np.ndarray]:
        keys = _keys(np.array([index.scores(seed) for seed in request.seeds]), numbers)
        keys[_get_excluded_cells(request.barred, np.arange(len(keys)), numbers)] = 0
        return _merge_rankings([_select_top_k(keys[:, request.unused], request.depth)])

    return search


def search_on_cluster(
    documents: DataFrame,
    id_type: np.dtype,
    statistics: CorpusStatistics,
    n_tasks: int,
    store: Materializer,
) -> Search:
    """Search documents of ``number`` and ``ids``, which are indexed and stored once."""
    index = BlockIndex(documents, id_type, statistics, n_tasks, store)
    context = documents.sparkSession.sparkContext
    n_terms = len(statistics.document_frequencies)

    def ask(
        wanted: np.ndarray, task: Callable, schema: str, *arguments: object
    ) -> pa.Table:
        asked = context.broadcast(arguments)
        try:
            return index.scan(wanted, lambda blocks: task(blocks, *asked.value), schema)
        finally:
            asked.destroy()
            release_memory()

    def search(request: SearchRequest) -> list[np.ndarray]:
        request = request._replace(
            depth=max(_MIN_TASK_DEPTH, math.ceil(request.depth / n_tasks))
        )
        seeds = ask(
            request.seeds,
            _look_up_seeds,
            "turn long, terms binary, floor float",
            request,
        )
        seeds = seeds.sort_by("turn")
        queries = Ragged.of_binary(seeds["terms"], np.uint32)
        floors = seeds["floor"].to_numpy()
        arguments = n_terms, request, queries, floors
        answers = ask(request.unused, _search_partition, "keys binary", *arguments)
        of_tasks = (
            np.frombuffer(keys.as_buffer(), np.uint64) for keys in answers["keys"]
        )
        return _merge_rankings(
            [keys.reshape(len(queries), request.depth) for keys in of_tasks]
        )

    return search


def _look_up_seeds(
    blocks: Iterator[Block], request: SearchRequest
) -> Iterator[pa.RecordBatch]:
    """Each seed's terms, and a score that ``depth`` unused documents of one block reach, or 0.

    That is the seed's own block, or one of the next where its own is nearly used up.
    """
    turns, terms = none = np.empty(0, np.int64), Ragged.of_rows([], np.uint32)
    floors = np.zeros(len(request.seeds), np.float32)

    def answer() -> pa.RecordBatch:
        return pa.record_batch(
            {"turn": turns, "terms": terms.to_binary(), "floor": floors[turns]}
        )

    for block in blocks:
        own = np.isin(request.seeds, block.numbers)
        by_number = np.argsort(block.numbers)
        seeds = by_number[np.searchsorted(block.numbers[by_number], request.seeds[own])]
        turns = np.append(turns, np.flatnonzero(own))
        terms = Ragged.stacked([terms, block.terms_of(seeds)])
        rows = np.flatnonzero(request.unused[block.numbers])[
            : _THRESHOLD_SAMPLE_DOCUMENTS + request.depth
        ]
        if len(turns) and len(rows) >= request.depth:
            scores = block.rough_scores(
                block.weighted(_build_term_mask(terms, block.common)), rows
            )
            scores[_get_excluded_cells(request.barred, turns, block.numbers[rows])] = 0
            reached = _select_top_k(scores, request.depth)[:, 0] / block.margin()
            floors[turns] = np.maximum(floors[turns], reached)
        if len(rows) >= min(
            4 * request.depth, _THRESHOLD_SAMPLE_DOCUMENTS + request.depth
        ):
            yield answer()
            turns, terms = none
    yield answer()


def _build_term_mask(queries: Ragged, terms: np.ndarray) -> np.ndarray:
    """For each query, a mark on those of ``terms`` that it holds."""
    columns = build_term_positions(
        terms, max(queries.values.max(initial=0), terms.max(initial=0)) + 1
    )
    marks = np.zeros((len(queries), len(terms) + 1), bool)
    marks[queries.owners(), columns[queries.values]] = True
    return marks[:, :-1]


def _search_partition(
    blocks: Iterator[Block],
    n_terms: int,
    request: SearchRequest,
    queries: Ragged,
    floors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    leaders = _TopKAccumulator(n_terms, request, queries, floors)
    for block in blocks:
        leaders.consider(block)
    yield pa.record_batch({"keys": [leaders.keys.tobytes()]})


class _TopKAccumulator:
    """The ``keys`` of each query's best documents so far, and the ``floors`` for further ones."""

    def __init__(
        self, n_terms: int, request: SearchRequest, queries: Ragged, floors: np.ndarray
    ) -> None:
        self.keys = np.zeros((len(queries), request.depth), np.uint64)
        self.floors = floors.copy()
        self._request = request
        self._terms = QueryTerms(queries, n_terms)

    def consider(self, block: Block) -> None:
        """Take in the block's unused documents.

        A score is at most the document's total weight. It is also at most that of its rare terms
        plus the peaks of the query's common ones. Each query goes through the documents in the
        order of the bound that leaves it less work, until that bound falls below its floor.
        """
        unused = np.flatnonzero(self._request.unused[block.numbers])
        margin = block.margin()
        queries = np.flatnonzero(
            self.floors / margin <= block.totals[unused].max(initial=-1)
        )
        if not len(queries):
            return
        holds = self._terms.held(block.common)[queries]
        peaks = np.einsum("qt,t->q", holds, block.peaks)
        bounds = [(block.totals, np.zeros(len(holds))), (block.rare_totals, peaks)]
        orders = [unused[np.argsort(-totals[unused])] for totals, _ in bounds]

        def reach(bound: int, chosen: np.ndarray) -> np.ndarray:
            totals, extra = bounds[bound]
            lacking = self.floors[queries[chosen]] / margin - extra[chosen]
            return np.searchsorted(-totals[orders[bound]], -lacking, "right")

        reaches = np.array([reach(bound, np.arange(len(queries))) for bound in (0, 1)])
        choices = _RARE_ORDER_COST * reaches[1] < reaches[0]
        for bound, order in enumerate(orders):
            chosen = np.flatnonzero((choices == bound) & (reaches[bound] > 0))
            if len(chosen):
                chosen = chosen[np.argsort(-reaches[bound, chosen])]
                rows = order[: reaches[bound, chosen[0]]]
                scorer = Scorer(
                    block, rows, self._terms, queries[chosen], holds[chosen]
                )
                self._sweep(scorer, partial(reach, bound, chosen), margin)

    def _sweep(
        self, scorer: Scorer, reach: Callable[[], np.ndarray], margin: float
    ) -> None:
        """Score roughly as far as each query's ``reach``, and note the pairs that may lead.

        The queries that reach furthest come first, so those still going are always a slice.
        """
        start, waiting, request = 0, [], self._request
        while len(going := np.flatnonzero((left := reach() - start) > 0)):
            queries = scorer.queries[: going[-1] + 1]
            step = max(left[going].mean(), _MIN_STEP, _MIN_SCORES / len(queries))
            step = int(min(step, _MAX_STEP, left.max()))
            documents = np.arange(start, start + step)
            scores = scorer.rough(len(queries), documents)
            scores[
                _get_excluded_cells(request.barred, queries, scorer.numbers[documents])
            ] = -1
            found = self._hopeful(scores, queries, margin)
            askers = found // step
            waiting.append((askers, found - askers * step + start, scores.take(found)))
            if sum(len(pairs[0]) for pairs in waiting) > _MAX_PENDING_PAIRS:
                self._settle(scorer, margin, *map(np.concatenate, zip(*waiting)))
                waiting = []
            start += step
        if waiting:
            self._settle(scorer, margin, *map(np.concatenate, zip(*waiting)))

    def _hopeful(
        self, scores: np.ndarray, queries: np.ndarray, margin: float
    ) -> np.ndarray:
        """The cells that reach their query's floor, which rises where more than ``depth`` do."""
        hopeful = scores >= self.floors[queries, None] / margin
        depth = self._request.depth
        counts = np.bitwise_count(np.packbits(hopeful, axis=1)).sum(
            axis=1, dtype=np.uint16
        )
        if len(crowded := np.flatnonzero(counts > depth)):
            self._raise(
                queries[crowded], _select_top_k(scores[crowded], depth)[:, 0] / margin
            )
            hopeful[crowded] = (
                scores[crowded] >= self.floors[queries[crowded], None] / margin
            )
        return np.flatnonzero(hopeful)

    def _settle(
        self,
        scorer: Scorer,
        margin: float,
        askers: np.ndarray,
        documents: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Score exactly, and admit, the pairs that are among their query's best by rough scores."""
        depth = self._request.depth
        counts = np.bincount(askers)
        ranked = np.sort(askers << 32 | scores.view(np.uint32))
        full = np.flatnonzero(counts >= depth)
        cuts = (
            ranked[np.cumsum(counts)[full] - depth].astype(np.uint32).view(np.float32)
        )
        self._raise(scorer.queries[full], cuts / margin)
        kept = np.flatnonzero(scores >= (self.floors[scorer.queries] / margin)[askers])
        kept = kept[
            np.argsort(
                askers[kept].astype(np.min_scalar_type(len(counts))), kind="stable"
            )
        ]
        askers, (needed, columns) = askers[kept], factorize(
            documents[kept], len(scorer.numbers)
        )
        for start in range(0, len(needed), _MAX_STEP):
            some = needed[start:][:_MAX_STEP]
            pairs = columns // _MAX_STEP == start // _MAX_STEP
            asking = askers[pairs]
            which = columns[pairs] - start
            keys = _keys(scorer.exact(asking, some, which), scorer.numbers[some][which])
            self._admit(group_runs(scorer.queries[asking]), keys)

    def _admit(self, askers: Ragged, keys: np.ndarray) -> None:
        queries = askers.values[askers.offsets[:-1]]
        lengths = askers.lengths
        offered = np.zeros((len(queries), lengths.max()), np.uint64)
        offered[np.arange(lengths.max()) < lengths[:, None]] = keys
        best = _select_top_k(
            np.hstack([self.keys[queries], offered]), self._request.depth
        )
        self.keys[queries] = best
        self._raise(
            queries, (best[:, 0] >> np.uint64(32)).astype(np.uint32).view(np.float32)
        )

    def _raise(self, queries: np.ndarray, floors: np.ndarray) -> None:
        self.floors[queries] = np.maximum(self.floors[queries], floors)


def _get_excluded_cells(
    barred: np.ndarray, queries: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The cells to leave out of a matrix of these queries by these documents."""
    by_query = np.argsort(queries)
    order = np.argsort(numbers)
    rows = by_query[np.searchsorted(queries[by_query[:-1]], barred[:, 0])]
    own = queries[rows] == barred[:, 0]
    starts, ends = np.searchsorted(numbers[order], barred[own, 1:]).T
    return (
        np.repeat(rows[own], ends - starts),
        order[concat_ranges(starts, ends - starts)],
    )


def _keys(scores: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Positive integers that rise with the score and fall with the number."""
    keys = scores.astype(np.float32).view(np.uint32).astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= _MAX_DOC_NUMBER - numbers.astype(np.uint64)
    return keys


def _select_top_k(keys: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` greatest of each row, the least of them first. Reorders ``keys``."""
    surplus = max(keys.shape[1] - depth, 0)
    keys.partition(surplus, axis=1)
    return keys[:, surplus:]


def _merge_rankings(answers: list[np.ndarray]) -> list[np.ndarray]:
    """Merge the tasks' keys, down to the last that no unreported document can beat."""
    floors = np.max([keys.min(axis=1) for keys in answers], axis=0).clip(min=1)
    rankings = []
    for seed, floor in enumerate(floors):
        keys = np.concatenate([keys[seed] for keys in answers])
        rankings.append(~np.sort(keys[keys >= floor])[::-1].astype(np.uint32))
    return rankings
