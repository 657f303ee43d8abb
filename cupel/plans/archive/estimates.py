"""Cardinality estimates and heavy hitters for flattened events, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import limit_aggregation_partitions
from cupel.functions.times import truncate_to_day, hour_start
from cupel.operators.shaping import unpivot_records, union_with_label
from cupel.operators.sketches import distinct_sketch, find_frequent_values


def build_hourly_summaries(flat_events: DataFrame) -> DataFrame:
    """Compute the event count and HyperLogLog sketches of users and repositories for each hour."""
    return (
        limit_aggregation_partitions(flat_events.where(F.col("created_at").isNotNull()))
        .groupBy(hour_start(F.col("created_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_events"),
            distinct_sketch(F.col("actor_login")).alias("actors"),
            distinct_sketch(F.col("repo_id")).alias("repos"),
        )
    )


def estimate_active_per_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users and repositories per hour, per day and overall.

    Merges the hourly sketches, so events are not rescanned.
    """
    aggs = [
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("n_actors"),
        F.hll_sketch_estimate(F.hll_union_agg("repos")).alias("n_repos"),
    ]
    hour = F.col("hour_start")
    estimates_by_grain = {
        "hour": summaries.groupBy(hour.alias("period_start")).agg(*aggs),
        "day": summaries.groupBy(truncate_to_day(hour).alias("period_start")).agg(
            *aggs
        ),
        "all": summaries.agg(*aggs),
    }
    return union_with_label(estimates_by_grain, "period_kind")


def find_heavy_hitters(flat_events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the users and repositories that account for at least ``min_share`` of the events."""
    dimension_keys = unpivot_records(
        {"dimension": F.lit(dimension), "member_key": F.col(key).cast("string")}
        for dimension, key in {"actor": "actor_login", "repo": "repo_id"}.items()
    )
    heavy_hitters = find_frequent_values(
        flat_events.select(dimension_keys), "dimension", "member_key", min_share
    )
    return heavy_hitters.withColumnRenamed("n", "n_events")
