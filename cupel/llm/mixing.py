"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents, reshuffled for each epoch and truncated once it reaches
the source's target. A document's virtual finish time is the cumulative size of its queue up to and
including it, divided by that target. Sorting all queues by that time interleaves them, so every
prefix of the mix is close to the target proportions. The mix is the prefix that fits the budget.

Nothing is collected per source: there may be millions of sources, or one that holds most documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import Materializer, scratch, checkpoint_to_parquet
from cupel.llm.documents import deduplicate_by_id, word_count
from cupel.llm.ordering import add_running_totals
from cupel.operators.joins import lookup_join


@dataclass(frozen=True)
class Mix:
    """The per-source targets and sampling schedule of a data mix.

    ``targets`` has ``source``, ``source_size``, ``weight`` and ``target`` for every source.
    ``schedule`` has one row each time a document is sampled: ``doc_id``, ``source``, ``size``,
    ``epoch`` (zero-based) and ``position``, the cumulative size of all preceding entries.
    """

    targets: DataFrame
    schedule: DataFrame
    seed: int

    def rows_of(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows of ``documents``, once per schedule entry, in arbitrary order.

        The schedule takes a prefix of each queue, so a row's number of copies follows from its
        source's last entry alone. With few sources, this avoids shuffling the text.
        """
        sort_key = F.struct(
            "epoch", _shuffle_key(F.col("doc_id"), F.col("epoch"), self.seed), "doc_id"
        )
        cutoffs = checkpoint_to_parquet(
            self.schedule.groupBy("source").agg(F.max(sort_key).alias("last")),
            "queue-ends",
        )
        doc_id = documents["doc_id"]
        cutoff = cutoffs["last"]
        row_key = F.struct(
            cutoff["epoch"].alias("epoch"),
            _shuffle_key(doc_id, cutoff["epoch"], self.seed),
            doc_id,
        )
        n_copies = cutoff["epoch"] + (row_key <= cutoff).cast("int")
        copies = F.array_repeat(F.struct(documents["*"]), n_copies)
        same_source = documents["source"].eqNullSafe(cutoffs["source"])
        return documents.join(cutoffs, same_source).select(F.inline(copies))


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, checkpointed so texts are read once."""
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return checkpoint_to_parquet(sizes, "sizes")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, repeating ``cycle`` over the sorted sources, nulls last."""
    with scratch(documents.sparkSession, "weights") as materialize:
        sources = documents.select(
            "source", F.isnull("source").alias("unnamed")
        ).distinct()
        ranked = add_running_totals(
            sources, ["unnamed", "source"], {"rank": F.lit(1)}, materialize
        )
        weight = F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int"))
        return checkpoint_to_parquet(
            ranked.select("source", weight.alias("weight")), "weights"
        )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` times the corpus size, allocated across sources by weight.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in any unit; ``weights`` has ``source`` and
    ``weight``. No document is sampled more than ``max_epochs`` times, and a source's shortfall is
    redistributed to the others. Documents are never split, so a source may be over or under its
    target by less than one of its own documents. The shuffle order depends only on ids and
    ``seed``.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    duplicate weights are summed. A null or negative size counts as 0. Ties in finish time go to the
    smaller id. Empty input returns an empty mix. For null and duplicate ids see
    ``deduplicate_by_id``.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    documents = deduplicate_by_id(sizes.select("doc_id", "source", size))
    sources = lookup_join(
        documents.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
    ).withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    sources = checkpoint_to_parquet(sources, "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_targets(sources, budget, max_epochs)

    with scratch(sizes.sparkSession, "mixing") as materialize:
        queued = materialize(
            _compute_finish_times(documents, targets, max_epochs, seed, materialize)
        )
        order_by = ["finish", "doc_id", "epoch"]
        interleaved = add_running_totals(
            queued, order_by, {"position": F.col("size")}, materialize
        )
        schedule = interleaved.where(F.col("position") + F.col("size") <= budget)
        return Mix(
            targets, checkpoint_to_parquet(schedule.drop("finish"), "schedule"), seed
        )


def _shuffle_key(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Return a document's pseudo-random sort key for the given epoch."""
    return F.xxhash64(doc_id, epoch, F.lit(seed)).alias("lot")


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget across sources by water-filling.

    The size per unit of weight is raised until the non-exhausted sources fill the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level, prev_level = 0.0, -1.0
    while prev_level < level < math.inf:
        is_exhausted = capacity <= weight * level
        exhausted_size, remaining_weight = (
            sources.where(weight > 0)
            .agg(
                F.sum(F.when(is_exhausted, capacity)),
                F.sum(F.when(~is_exhausted, weight)),
            )
            .first()
        )
        prev_level = level
        level = (
            (budget - (exhausted_size or 0)) / remaining_weight
            if remaining_weight
            else math.inf
        )
    target = F.when(weight > 0, F.least(capacity, weight * level)).otherwise(0.0)
    return sources.withColumn("target", target)


def _compute_finish_times(
    documents: DataFrame,
    targets: DataFrame,
    max_epochs: int,
    seed: int,
    materialize: Materializer,
) -> DataFrame:
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    entries = documents.withColumn("epoch", epochs)
    shuffled = entries.select("*", _shuffle_key(F.col("doc_id"), F.col("epoch"), seed))
    totals = {"ahead": F.col("size")}
    queues = add_running_totals(
        shuffled, ["epoch", "lot", "doc_id"], totals, materialize, keys=["source"]
    )
    with_targets = lookup_join(queues, targets.where("target > 0"), ["source"], "inner")
    finish_time = (F.col("ahead") + F.col("size")) / F.col("target")
    # Truncate each queue at its target, or it would use up the budget left over when another
    # source's long document does not fit.
    truncated = with_targets.where(
        (F.col("ahead") < F.col("target")) | (finish_time <= 1)
    )
    return truncated.select(
        "doc_id", "source", "size", "epoch", finish_time.alias("finish")
    )
