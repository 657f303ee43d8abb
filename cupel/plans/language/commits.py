"""Extract commit messages from silver events and count events by message language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import repartition_small_input
from cupel.functions.times import HOUR_PARTS
from cupel.plans.archive.gold import with_hour
from cupel.plans.language.model import LanguageModel


def explode_commit_messages(silver: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per commit, plus one per event without commits if ``keep_empty`` is set."""
    explode = F.explode_outer if keep_empty else F.explode
    message = explode("commits_message").alias("message")
    return repartition_small_input(
        with_hour(silver).select(*HOUR_PARTS, "unique_id", "event_type", message)
    )


def count_events_by_language(silver: DataFrame, model: LanguageModel) -> DataFrame:
    """Count commits, and the events containing them, per hour and language.

    Event ids are not unique, so multi-commit events get a surrogate id from their scan position.
    The id is stable across retries as long as ``silver`` is stored data or a projection of it.
    Single-commit events, the majority, need no id and are pre-aggregated before the shuffle.
    """
    row_id = F.when(F.size("commits_message") > 1, F.monotonically_increasing_id())
    events = (
        with_hour(silver)
        .select(*HOUR_PARTS, "commits_message")
        .withColumn("row", row_id)
    )
    messages = events.select(
        *HOUR_PARTS, "row", F.explode("commits_message").alias("message")
    )
    n_events = F.count_if(F.col("row").isNull()) + F.count_distinct("row")
    return (
        model.classify(repartition_small_input(messages))
        .groupBy(*HOUR_PARTS, "language")
        .agg(n_events.alias("n_events"), F.count("*").alias("n_commits"))
    )
