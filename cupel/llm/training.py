"""Split labelled texts into a bounded training sample and a calibration fold.

One fifth of the texts, with no size limit, stays on the cluster for calibration. Folds are assigned
by text hash, so duplicates cannot leak labels between folds. The training sample is drawn from the
other four fifths.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.documents import sanitize_utf8
from cupel.operators.joins import lookup_join

FOLDS = 5


class SampleBound(NamedTuple):
    """Maximum number of rows and bytes of text used to train a model in a single process."""

    n_rows: int
    n_bytes: int


def get_calibration_fold(documents: DataFrame) -> DataFrame:
    """Return the rows whose ``text`` is held out from training."""
    return documents.where(_is_calibration_key(_text_hash()))


def text_fingerprint() -> Column:
    """Return a struct of hash and byte length to use instead of ``text`` in joins and sampling."""
    n_bytes = F.octet_length(sanitize_utf8("text")).alias("n_bytes")
    return F.struct(_text_hash().alias("key"), n_bytes).alias("ticket")


def draw_balanced_sample(
    documents: DataFrame, fingerprints: DataFrame, bound: SampleBound
) -> pa.Table:
    """Sample distinct, untruncated ``text`` and ``label`` pairs, roughly balanced across labels.

    ``fingerprints`` holds the ``text_fingerprint`` and ``label`` for a subset of ``documents``;
    unlabelled rows are excluded. Only the sampled texts are shuffled or collected.
    """
    candidates = (
        fingerprints.select("ticket.*", "label")
        .dropna()
        .where(~_is_calibration_key(F.col("key")))
        .distinct()
    )
    sample_order = (F.xxhash64("key", "label") / 2.0**64 + 0.5) * F.col("count")
    with_label_counts = lookup_join(
        candidates, candidates.groupBy("label").count(), ["label"]
    )
    sampled = (
        with_label_counts.orderBy(sample_order, "key", "label")
        .limit(bound.n_rows)
        .toArrow()
    )

    within_budget, remaining_bytes = [], bound.n_bytes
    for n_bytes in sampled["n_bytes"].to_pylist():
        within_budget.append(n_bytes <= remaining_bytes)
        remaining_bytes -= n_bytes * within_budget[-1]
    selected = sampled.filter(pa.array(within_budget, pa.bool_()))
    keys = documents.sparkSession.createDataFrame(selected.select(["key"]))
    texts = documents.select(
        _text_hash().alias("key"), sanitize_utf8("text").alias("text")
    )
    fetched = texts.join(F.broadcast(keys), "key", "semi").distinct().toArrow()
    ordered_texts = fetched["text"].take(pc.index_in(selected["key"], fetched["key"]))
    return pa.table({"text": ordered_texts, "label": selected["label"]})


def fit_isotonic_regression(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``successes / trials`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([successes, trials, np.ones(len(successes))]):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_successes, pooled_trials, pool_sizes = np.array(pools).T
    return np.repeat(pooled_successes / pooled_trials, pool_sizes.astype(int))


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _is_calibration_key(key: Column) -> Column:
    return F.pmod(key, F.lit(FOLDS)) == 0
