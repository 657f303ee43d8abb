"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
instead counts the values, range-partitions them into equally sized slices, and computes ranks per
slice. Only the slices that contain a target rank are processed further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.execution import checkpoint
from cupel.operators.joins import lookup_join


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and ``slice`` of each distinct value per group, including null.

    Within a group, higher slices contain larger values. Slice boundaries come from Spark's range
    partitioner and are non-deterministic, so the result is checkpointed.
    """
    counts_df = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("n")
    )
    partitioned_df = counts_df.repartitionByRange(*keys, "value")
    return checkpoint(partitioned_df.withColumn("slice", F.spark_partition_id()))


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles from the output of ``value_counts``.

    Returns one row per group with a non-null value, and one column per named probability. The
    quantile for probability p is the value at zero-based position (n - 1) * p of the sorted
    values, linearly interpolated between adjacent values.
    """
    non_null_df = counts_df.where(F.col("value").isNotNull())
    positions = {name: (F.col("total") - 1) * p for name, p in probabilities.items()}
    target_ranks = [
        round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    slices_df = (
        non_null_df.groupBy(*keys, "slice")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "total": F.sum("n").over(group_window),
                "first_rank": F.sum("n").over(group_window.orderBy("slice"))
                - F.col("n"),
            }
        )
        .where(reduce(or_, map(_holds, target_ranks)))
        .drop("n")
    )
    running_count = F.sum("n").over(Window.partitionBy(*keys, "slice").orderBy("value"))
    ranked_df = lookup_join(
        non_null_df, slices_df, [*keys, "slice"], "inner"
    ).withColumn("first_rank", F.col("first_rank") + running_count - F.col("n"))
    return ranked_df.groupBy(*keys).agg(
        *(_interpolate_at(pos).alias(name) for name, pos in positions.items())
    )


def _holds(rank: Column) -> Column:
    return (F.col("first_rank") <= rank) & (rank < F.col("first_rank") + F.col("n"))


def _interpolate_at(position: Column) -> Column:
    lower = F.max(F.when(_holds(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_holds(F.ceil(position)), F.col("value")))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
