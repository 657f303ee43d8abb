"""Exact nearest-neighbour search from geographic points to sites, without a cross join.

Sites are indexed in a 3D grid, and each point probes the cells that intersect its search radius.
Sites in sparse cells are compared directly. Dense cells are subdivided, and a point only probes the
subcells that could still contain its nearest site. This bounds the number of comparisons per point
and cell, even when a large share of all points and sites is concentrated in one town.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import checkpoint
from cupel.functions.geo import to_cartesian_m, great_circle_m
from cupel.operators.joins import lookup_join
from cupel.operators.shaping import union_widening

_AXES = ("x", "y", "z")
# Distances are compared in whole metres, so a site up to a metre farther may still tie.
_TIE_TOLERANCE_M = 1.001
# For the same reason, sites closer together than this cannot be pruned by cell.
_MIN_CELL_SIZE_M = 1.0
_DIVISIONS = 4


def find_nearest_site(
    points: DataFrame, sites: DataFrame, radius_m: int, sites_per_cell: int = 64
) -> DataFrame:
    """Find each point's nearest site within ``radius_m`` by great-circle distance.

    Args:
        points: ``point`` (unique), ``lat`` and ``lon``.
        sites: ``site_id``, ``lat`` and ``lon``.
        radius_m: the maximum distance, inclusive, after rounding to whole metres.
        sites_per_cell: a cell with more sites than this is subdivided.

    Returns:
        ``point``, ``site_id`` and ``distance_m``; the latter two are null if no site is in range.
        Ties are broken by the lowest ``site_id``.
    """
    search_radius = radius_m + _TIE_TOLERANCE_M
    cell_size = 2 * search_radius
    probes = _build_initial_probes(points, search_radius, cell_size)
    remaining_sites = (
        sites.groupBy(F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
        .agg(F.min("site_id").alias("site_id"))
        .withColumn("site", to_cartesian_m(F.col("site_lat"), F.col("site_lon")))
        .withColumn("cell", _grid_cell("site", cell_size))
    )

    pairs = []
    while cell_size > _MIN_CELL_SIZE_M:
        dense_cells = (
            remaining_sites.groupBy("cell")
            .count()
            .where(F.col("count") > sites_per_cell)
        )
        if dense_cells.isEmpty():
            break
        sparse_sites = lookup_join(remaining_sites, dense_cells, ["cell"], "left_anti")
        pairs.append(lookup_join(probes, sparse_sites, ["cell"], "inner"))
        cell_size /= _DIVISIONS
        dense_sites = checkpoint(
            lookup_join(remaining_sites, dense_cells, ["cell"], "left_semi")
        )
        probes = checkpoint(_refine_probes(probes, dense_sites, cell_size))
        remaining_sites = dense_sites.withColumn("cell", _grid_cell("site", cell_size))
    pairs.append(lookup_join(probes, remaining_sites, ["cell"], "inner"))

    distance_m = great_circle_m(
        F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon")
    )
    candidates = (
        union_widening(pairs)
        .select("point", F.floor(distance_m + 0.5).alias("distance_m"), "site_id")
        .where(F.col("distance_m") <= radius_m)
    )
    nearest = candidates.groupBy("point").agg(
        F.min(F.struct("distance_m", "site_id")).alias("best")
    )
    return points.join(nearest, "point", "left").select(
        "point", "best.site_id", "best.distance_m"
    )


def _build_initial_probes(
    points: DataFrame, search_radius: float, cell_size: float
) -> DataFrame:
    """Return one row per point and cell within the search radius; at most two cells per axis."""
    position = to_cartesian_m(F.col("lat"), F.col("lon"))
    probes = points.withColumns({"at": position, "reach": F.lit(search_radius)})
    for axis in _AXES:
        low, high = (
            F.floor((F.col("at")[axis] + offset) / cell_size)
            for offset in (-search_radius, search_radius)
        )
        probes = probes.withColumn(axis, F.explode(F.sequence(low, high)))
    return probes.withColumn("cell", F.struct(*_AXES)).drop(*_AXES)


def _refine_probes(probes: DataFrame, sites: DataFrame, cell_size: float) -> DataFrame:
    """Expand each probe into the subcells that are no farther than the nearest known site.

    A probe joins to up to 64 subcells. The search radius is therefore tightened first, using
    map-side partial aggregation, so the join only outputs the few subcells within that radius.
    """
    subcells = sites.groupBy("cell", _grid_cell("site", cell_size).alias("part")).agg(
        F.struct(*(F.min(f"site.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"site.{axis}").alias(axis) for axis in _AXES)).alias("high"),
        F.min("site").alias("member"),
    )
    position, low, high, representative = map(F.col, ("at", "low", "high", "member"))
    bbox_distance = _euclidean_norm(
        F.greatest(low[axis] - position[axis], position[axis] - high[axis], F.lit(0))
        for axis in _AXES
    )
    site_distance = _euclidean_norm(
        representative[axis] - position[axis] for axis in _AXES
    )
    tightened_radius = F.least(
        F.min("reach"), F.min(site_distance) + _TIE_TOLERANCE_M
    ).alias("reach")
    search_radii = (
        lookup_join(probes, subcells, ["cell"], "inner")
        .groupBy("point")
        .agg(tightened_radius)
    )
    return (
        lookup_join(
            probes.drop("reach").join(search_radii, "point"),
            subcells,
            ["cell"],
            "inner",
        )
        .where(bbox_distance <= F.col("reach"))
        .withColumn("cell", F.col("part"))
        .select(*probes.columns)
    )


def _grid_cell(position_col: str, cell_size: float) -> Column:
    return F.struct(
        *(F.floor(F.col(position_col)[axis] / cell_size).alias(axis) for axis in _AXES)
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))
