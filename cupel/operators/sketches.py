"""Bounded-size sketches that approximate aggregations which would otherwise shuffle every key."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import limit_aggregation_partitions

# 2**14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch with k counters has a maximum error of 3.5 / k of the total row count.
_COUNTERS_PER_FREQUENT_VALUE = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first, so that every data type is supported and empty strings are counted.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def find_frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_share: float
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of each group's non-null values.

    Returns ``group_col``, ``value_col``, the estimated count ``n`` and the exact ``n_total``.
    Frequent-items sketches are built in one pass, so the long tail of rare values is never
    shuffled. Estimates overcount by at most ``min_share * n_total / 4`` and never undercount.
    """
    capacity = F.lit(math.ceil(_COUNTERS_PER_FREQUENT_VALUE / min_share))
    top_k_df = (
        limit_aggregation_partitions(df.where(F.col(value_col).isNotNull()))
        .groupBy(group_col)
        .agg(
            F.call_function("approx_top_k", F.col(value_col), capacity, capacity).alias(
                "tracked"
            ),
            F.count("*").alias("n_total"),
        )
    )
    estimates_df = top_k_df.select(
        group_col, F.inline("tracked").alias(value_col, "n"), "n_total"
    )
    return estimates_df.where(F.col("n") >= F.col("n_total") * min_share)
