"""Location and hour join keys shared by the air-quality and weather tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.times import hour_parts

_STEPS_PER_DEGREE = 10_000
# Above this magnitude, a double lacks the precision to resolve half steps.
_LARGEST_COORDINATE = 1e10


def _quantize_degrees(degrees: Column) -> Column:
    """Quantize to ten-thousandths of a degree, rounding decimal ties away from zero.

    As a double, ``2.67545`` is slightly below the midpoint, so scaling and rounding would round it
    down. Dividing the exact half step produces the same double as the decimal midpoint, so
    comparing against it handles every case without the cost of a string conversion.
    """
    magnitude = F.abs(degrees)
    floor_steps = F.floor(magnitude * _STEPS_PER_DEGREE)
    steps = floor_steps + (magnitude >= (floor_steps + 0.5) / _STEPS_PER_DEGREE).cast(
        "long"
    )
    return F.when(
        magnitude <= _LARGEST_COORDINATE, steps * F.signum(degrees).cast("long")
    )


def has_keyable_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are within the numeric range supported by location keys."""
    limit = _LARGEST_COORDINATE
    return latitude.between(-limit, limit) & longitude.between(-limit, limit)


def round_coordinate(degrees: Column) -> Column:
    """Round a coordinate to four decimals. Zero is unsigned; NaN and infinities return null."""
    return _quantize_degrees(degrees) / _STEPS_PER_DEGREE


def location_id(latitude: Column, longitude: Column) -> Column:
    """Build a location key with exactly four decimals per coordinate, e.g. ``41.5000, -0.0001``."""
    step = F.lit(Decimal(1) / _STEPS_PER_DEGREE)
    lat_str, lon_str = (
        (_quantize_degrees(degrees).cast("decimal(15,0)") * step).cast("string")
        for degrees in (latitude, longitude)
    )
    return F.concat(lat_str, F.lit(", "), lon_str)


def time_id(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Build an unpadded hour key, e.g. ``2022-8-1-0``, or return null if any part is null."""
    separator = F.lit("-")
    year, month, day, hour = (part.cast("string") for part in (year, month, day, hour))
    return F.concat(year, separator, month, separator, day, separator, hour)


def time_id_at(timestamp: Column) -> Column:
    """Build the UTC hour key for a timestamp."""
    return time_id(**hour_parts(timestamp))
