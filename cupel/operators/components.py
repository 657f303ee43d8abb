"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest chain, and the number of edges never grows.
A node's neighbours are only aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import checkpoint
from cupel.operators.joins import id_join
from cupel.operators.shaping import unpivot_records


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component. Roots have no row."""
    links = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    links = checkpoint(links.distinct())
    while not _is_star_forest(links):
        links = checkpoint(_small_star(checkpoint(_large_star(links))))
    return links.withColumnRenamed("parent", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    joined = id_join(links, grandparents, "parent")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = id_join(links, _get_min_parents(links), "node")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = unpivot_records(
        [
            {"end": "node", "is_child": F.lit(True)},
            {"end": "parent", "is_child": F.lit(False)},
        ]
    )
    not_converged = (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    return (
        links.select(endpoints)
        .groupBy("end")
        .agg(not_converged)
        .where("unsettled")
        .isEmpty()
    )
