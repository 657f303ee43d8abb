"""Geospatial distance functions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_lat_lon(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def to_cartesian_m(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an Earth-centred Cartesian ``(x, y, z)`` struct in metres.

    This avoids special cases at the antimeridian and the poles.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_M).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_M).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )
