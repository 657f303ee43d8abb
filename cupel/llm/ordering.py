"""Global running totals that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.execution import Materializer
from cupel.operators.joins import lookup_join


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    materialize: Materializer,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry of ``amounts`` with its sum over preceding rows of the same ``keys``.

    ``order_by`` must have no ties. Rows are range-partitioned evenly, so a hot key spans many
    partitions, and only the per-partition subtotals are combined in one task. The partitioned data
    is materialized because range boundaries are resampled on every evaluation.
    """
    repartitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    across_partitions = Window.partitionBy(*keys or [F.lit(0)]).orderBy("_slice")
    offsets = subtotals.withColumns(
        {name: _sum_before(F.col(name), across_partitions) for name in amounts}
    )
    within_partition = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    totals = {
        name: F.col(name) + _sum_before(amount, within_partition)
        for name, amount in amounts.items()
    }
    return (
        lookup_join(partitioned, offsets, [*keys, "_slice"], "inner")
        .withColumns(totals)
        .drop("_slice")
    )


def _sum_before(amount: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))
