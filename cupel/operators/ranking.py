"""Select the first, last or top N rows of each group.

Each task reduces its part of a group before the shuffle, so a heavily skewed group is never
collected in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by`` with nulls first.

    The remaining columns break ties, so the result does not depend on partitioning.
    """
    return _min_or_max_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    least: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``; see ``first_per_key``.

    Columns listed in ``least`` take the minimum over all rows of the key instead of the selected
    row's value.
    """
    return _min_or_max_per_key(df, keys, order_by, F.max, least)


def _min_or_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    least: Sequence[str] = (),
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by, *least)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_row"),
        *(F.min(name).alias(name) for name in least),
    )
    return aggregated_df.select(*keys, *least, "_row.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per group by ``order_by``, numbered from 1 in ``rank``.

    Spark pushes a rank filter below the shuffle as a partial limit, but only up to a threshold.
    A larger ``count`` raises ``ValueError``, since each group would be fully sorted in one task.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if count > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"Raise {conf_key} to keep {count} rows per group")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= count)
