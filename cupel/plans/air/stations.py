"""Entity resolution for air-quality stations and lookup of the nearest weather polling site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import checkpoint
from cupel.functions.geo import is_valid_lat_lon
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.nearest import find_nearest_site
from cupel.plans.air.readings import POSITION_COLUMNS, location_id, clean_positions

SEARCH_RADIUS_M = 25_000


def resolve_station_ids(readings: DataFrame) -> DataFrame:
    """Assign a station id to each (name, position) pair.

    A renamed station keeps its position and a relocated one keeps its name, so a station is a
    connected component of pairs sharing either. Its id is its minimum ``location_id``. Only names
    are graph nodes: each has an edge to the minimum name at each of its positions, so the many
    stations that were never renamed are excluded from the component search.
    """
    named_positions = clean_positions(
        readings.where(F.col("location").isNotNull())
    ).select("location", *POSITION_COLUMNS)
    pairs = checkpoint(named_positions.distinct().select("location", location_id()))
    anchors = pairs.groupBy("location_id").agg(F.min("location").alias("anchor"))
    components = connected_components(
        lookup_join(pairs, anchors, ["location_id"]), "location", "anchor"
    )

    members = lookup_join(
        pairs, components.withColumnRenamed("node", "location"), ["location"]
    )
    members = members.withColumn("root", F.coalesce("root", "location"))
    stations = members.groupBy("root").agg(
        F.min("location_id").alias("station_id"),
        F.count_distinct("location").alias("n_names"),
        F.count_distinct("location_id").alias("n_positions"),
    )
    return lookup_join(members, stations, ["root"]).drop("root")


def find_nearest_poll_sites(
    readings: DataFrame, sites: DataFrame, radius_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Find each air-quality position's nearest weather polling site within ``radius_m``, if any."""
    valid_readings = clean_positions(
        readings.where(is_valid_lat_lon(*map(F.col, POSITION_COLUMNS)))
    )
    points = (
        valid_readings.select(*POSITION_COLUMNS)
        .distinct()
        .select(location_id(), *POSITION_COLUMNS)
    )
    valid_sites = sites.where(is_valid_lat_lon(F.col("lat"), F.col("lon")))
    nearest = find_nearest_site(
        checkpoint(points.toDF("point", "lat", "lon")), valid_sites, radius_m
    )
    return nearest.withColumnRenamed("point", "location_id")
