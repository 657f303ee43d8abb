"""Shared helpers for the air-quality jobs: reporting period, keys and the seven pollutants."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions import keys
from cupel.functions.times import calendar_hour
from cupel.operators.shaping import alias_columns
from cupel.sources.schemas import POLLUTANTS

READING_COLUMNS = tuple(f"{pollutant}_ppm" for pollutant in POLLUTANTS)
DAY_COLUMNS = ("utc_year", "utc_month", "utc_day")
HOUR_COLUMNS = (*DAY_COLUMNS, "utc_hour")
POSITION_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class Period:
    """The year and months covered by the gold layer."""

    year: int
    months: tuple[int, ...]

    def holds(self) -> Column:
        """Return a predicate matching readings within this period."""
        return (F.col("utc_year") == self.year) & F.col("utc_month").isin(*self.months)


REPORTING_PERIOD = Period(2022, (8, 9))


def has_position() -> Column:
    """Return a predicate matching readings that have both coordinates."""
    return keys.has_keyable_coordinates(*map(F.col, POSITION_COLUMNS))


def clean_positions(readings: DataFrame) -> DataFrame:
    """Drop readings without a position and round coordinates to the location key's precision."""
    rounded_coords = {
        name: keys.round_coordinate(F.col(name)) for name in POSITION_COLUMNS
    }
    return readings.where(has_position()).withColumns(rounded_coords)


def filter_for_gold(
    readings: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return readings within ``period`` that have a position, with coordinates rounded."""
    return clean_positions(readings.where(period.holds()))


def location_id() -> Column:
    """Build the ``location_id`` key from a reading's coordinates."""
    return keys.location_id(*map(F.col, POSITION_COLUMNS)).alias("location_id")


def time_id() -> Column:
    """Build the ``time_id`` key from a reading's UTC year, month, day and hour."""
    return keys.time_id(*map(F.col, HOUR_COLUMNS)).alias("time_id")


def filter_valid_hours(readings: DataFrame) -> DataFrame:
    """Add ``hour_start`` and drop readings whose time columns are not a valid calendar hour."""
    with_hour_start = readings.withColumn(
        "hour_start", calendar_hour(*map(F.col, HOUR_COLUMNS))
    )
    return with_hour_start.where(F.col("hour_start").isNotNull())


def null_if_negative(reading: Column) -> Column:
    """Replace negative readings with null; instruments report faults with values such as -999."""
    return F.when(reading >= 0, reading)


def aggregate_per_pollutant(
    readings: DataFrame,
    group_cols: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate to one row per group and ``pollutant``, keeping rows where ``n_values`` > 0.

    All seven columns are aggregated before unpivoting, which avoids expanding the input to seven
    times as many rows.
    """
    summaries = F.array(
        *(
            F.struct(
                F.lit(pollutant).alias("pollutant"),
                *alias_columns(build_aggs(F.col(name))),
            )
            for pollutant, name in zip(POLLUTANTS, READING_COLUMNS)
        )
    )
    aggregated = readings.groupBy(*group_cols).agg(summaries.alias("summaries"))
    return aggregated.select(*group_cols, F.inline("summaries")).where(
        F.col("n_values") > 0
    )
