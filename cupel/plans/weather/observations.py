"""Prepare silver weather observations with the join keys shared with air quality data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.keys import has_keyable_coordinates, round_coordinate
from cupel.functions.times import from_epoch, hour_start

# Maps each gold measure to its source column in silver.
GOLD_MEASURES = {
    "temperature": "temp",
    "feels_like": "feels_like",
    "humidity": "humidity",
    "above_sea_level": "sea_level",
    "wind_speed": "wind_speed",
    "wind_gust": "wind_gust",
}


def prepare_observations(readings: DataFrame) -> DataFrame:
    """Return the observations that have valid coordinates and a timestamp.

    Adds the rounded ``latitude`` and ``longitude``, ``observed_at`` and ``hour_start``.
    """
    observed_at = from_epoch(F.col("datetime"))
    valid_readings = readings.where(
        has_keyable_coordinates(F.col("lat"), F.col("lon")) & observed_at.isNotNull()
    )
    return valid_readings.withColumns(
        {
            "latitude": round_coordinate(F.col("lat")),
            "longitude": round_coordinate(F.col("lon")),
            "observed_at": observed_at,
            "hour_start": hour_start(observed_at),
        }
    )
