"""Join air-quality readings with weather observations on position and hour.

Both sides are pre-aggregated to one row per key, which avoids join fan-out and skew from
positions with many readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import hour_parts
from cupel.operators.cleaning import all_not_null
from cupel.operators.shaping import unpivot_records
from cupel.operators.statistics import fit_least_squares, pearson_corr
from cupel.plans.air.readings import (
    HOUR_COLUMNS,
    POSITION_COLUMNS,
    READING_COLUMNS,
    filter_valid_hours,
    filter_for_gold,
    location_id,
    null_if_negative,
    clean_positions,
    time_id,
)
from cupel.plans.weather.observations import prepare_observations
from cupel.sources.schemas import FILE_COLUMNS, POLLUTANTS

WEATHER_MEASURES = ("temp", "humidity", "wind_speed")


def join_air_weather(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join gold-eligible air readings to weather on position and hour.

    Both inputs are deduplicated and averaged per join key first.
    """
    deduped_air = air.where(all_not_null(*HOUR_COLUMNS)).drop(*FILE_COLUMNS).distinct()
    hourly_air = (
        filter_for_gold(deduped_air)
        .groupBy(*POSITION_COLUMNS, *HOUR_COLUMNS)
        .agg(
            F.count("*").alias("n_air"),
            *(F.avg(name).alias(name) for name in READING_COLUMNS),
        )
    )
    hourly_weather = _aggregate_hourly_weather(
        weather.drop(*FILE_COLUMNS).distinct()
    ).withColumns(dict(zip(HOUR_COLUMNS, hour_parts(F.col("hour_start")).values())))
    return hourly_air.join(
        hourly_weather, [*POSITION_COLUMNS, *HOUR_COLUMNS], "left"
    ).select(
        location_id(),
        time_id(),
        "n_air",
        F.coalesce("n_weather", F.lit(0)).alias("n_weather"),
        *READING_COLUMNS,
        F.col("temp").alias("temperature"),
        "humidity",
        "wind_speed",
    )


def compute_correlations(
    air: DataFrame, weather: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each pollutant with each weather measure, per country."""
    pollutants = unpivot_records(
        {"pollutant": F.lit(pollutant), "level": name}
        for pollutant, name in zip(POLLUTANTS, READING_COLUMNS)
    )
    measures = unpivot_records(
        {"weather_measure": F.lit(name), "value": name} for name in WEATHER_MEASURES
    )
    pairs = (
        _build_hourly_observations(air, weather)
        .select("country", *WEATHER_MEASURES, pollutants)
        .select("country", "pollutant", "level", measures)
        .where(all_not_null("level", "value"))
    )
    correlations = pairs.groupBy("country", "pollutant", "weather_measure").agg(
        F.count("*").alias("n_pairs"),
        pearson_corr(F.col("level"), F.col("value")).alias("correlation"),
    )
    return correlations.where(F.col("n_pairs") >= min_pairs)


def fit_pm25_regression(
    air: DataFrame, weather: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Fit a least-squares regression of PM2.5 on ``WEATHER_MEASURES`` for each country."""
    observations = _build_hourly_observations(
        air.where(F.col("pm25_ppm") >= 0), weather
    )
    complete_observations = observations.where(all_not_null(*WEATHER_MEASURES))
    fits = fit_least_squares(
        complete_observations, ["country"], WEATHER_MEASURES, "pm25_ppm"
    )
    return fits.where(F.col("n_cases") >= min_samples)


def _aggregate_hourly_weather(weather: DataFrame) -> DataFrame:
    mean_aggs = (F.avg(name).alias(name) for name in WEATHER_MEASURES)
    grouped = prepare_observations(weather).groupBy(*POSITION_COLUMNS, "hour_start")
    return grouped.agg(F.count("*").alias("n_weather"), *mean_aggs)


def _build_hourly_observations(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Average valid readings per country, position and hour, then inner-join the weather means."""
    hourly_air = (
        filter_valid_hours(clean_positions(air.where(all_not_null("country"))))
        .groupBy("country", *POSITION_COLUMNS, "hour_start")
        .agg(
            *(
                F.avg(null_if_negative(F.col(name))).alias(name)
                for name in READING_COLUMNS
            )
        )
    )
    return hourly_air.join(
        _aggregate_hourly_weather(weather), [*POSITION_COLUMNS, "hour_start"]
    )
