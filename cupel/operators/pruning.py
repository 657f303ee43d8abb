"""A data-skipping filter that prunes files that cannot contain any of a batch's keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_key_range_filter(batch: DataFrame, key: str, n_ranges: int = 16) -> Column:
    """Build a predicate on a string or numeric ``key`` from a few ranges that cover ``batch``.

    Unlike an IN list, the predicate stays small regardless of batch size. Columnar files are pruned
    by their statistics, and a directory of objects by its listing. The predicate allows false
    positives, so it must be followed by a join.
    """
    partitioned_keys = (
        batch.select(key).dropna().distinct().repartitionByRange(n_ranges, key)
    )
    bounds = (
        partitioned_keys.groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in bounds), F.lit(False)
    )
