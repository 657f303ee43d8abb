"""Dashboards and data-quality reports on the silver air-quality readings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import limit_aggregation_partitions
from cupel.functions.times import utc_date
from cupel.operators.cleaning import all_not_null
from cupel.operators.ranking import top_n_per_group
from cupel.operators.sequences import find_hourly_gaps
from cupel.operators.shaping import unpivot_records
from cupel.plans.air.readings import (
    DAY_COLUMNS,
    READING_COLUMNS,
    REPORTING_PERIOD,
    Period,
    filter_valid_hours,
    filter_for_gold,
    has_position,
    null_if_negative,
    aggregate_per_pollutant,
)
from cupel.sources.schemas import FILE_COLUMNS

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def compute_means_by_period(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings per station and pollutant at day, month and year grain."""

    def build_aggs(reading: Column) -> Mapping[str, Column]:
        return {
            "n_values": F.count(reading),
            "total": F.sum(reading),
            "least": F.min(reading),
            "greatest": F.max(reading),
        }

    deduped = (
        readings.where(all_not_null("location", *DAY_COLUMNS))
        .drop(*FILE_COLUMNS)
        .distinct()
    )
    daily_stats = aggregate_per_pollutant(
        deduped, ["location", *DAY_COLUMNS], build_aggs
    )
    series_keys = ("location", "pollutant")
    grouping_sets = [(*series_keys, *DAY_COLUMNS[:depth]) for depth in (3, 2, 1)]
    period_stats = daily_stats.groupingSets(
        grouping_sets, *series_keys, *DAY_COLUMNS
    ).agg(
        F.sum("n_values").alias("n_values"),
        (F.sum("total") / F.sum("n_values")).alias("mean_ppm"),
        F.min("least").alias("min_ppm"),
        F.max("greatest").alias("max_ppm"),
    )
    grain = (
        F.when(all_not_null("utc_day"), "day")
        .when(all_not_null("utc_month"), "month")
        .otherwise("year")
    )
    return period_stats.select(
        *series_keys,
        grain.alias("period_kind"),
        *DAY_COLUMNS,
        "n_values",
        "mean_ppm",
        "min_ppm",
        "max_ppm",
    )


def rank_most_polluted_cities(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` cities by peak reading for each day and pollutant."""

    def build_aggs(reading: Column) -> Mapping[str, Column]:
        valid = null_if_negative(reading)
        return {
            "n_values": F.count(valid),
            "mean_ppm": F.avg(valid),
            "peak_ppm": F.max(valid),
        }

    deduped = (
        readings.where(all_not_null("country", "city")).drop(*FILE_COLUMNS).distinct()
    )
    dated_readings = filter_valid_hours(deduped).withColumn(
        "reading_date", utc_date(F.col("hour_start"))
    )
    city_stats = aggregate_per_pollutant(
        dated_readings, ["reading_date", "country", "city"], build_aggs
    )
    group_cols = ["reading_date", "pollutant"]
    top_cities = top_n_per_group(
        city_stats,
        group_cols,
        [F.desc("peak_ppm"), "country", "city"],
        count,
        "city_rank",
    )
    return top_cities.select(
        *group_cols, "city_rank", "country", "city", "n_values", "mean_ppm", "peak_ppm"
    )


def compute_monthly_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate ``PERCENTILES`` of valid readings per country, month and pollutant."""

    def build_aggs(reading: Column) -> Mapping[str, Column]:
        valid = null_if_negative(F.nanvl(reading, F.lit(None)))
        probabilities = list(PERCENTILES.values())
        return {
            "n_values": F.count(valid),
            "levels": F.percentile_approx(valid, probabilities, _PERCENTILE_ACCURACY),
        }

    dated_readings = limit_aggregation_partitions(
        readings.where(all_not_null("utc_year", "utc_month"))
    )
    monthly_stats = aggregate_per_pollutant(
        dated_readings, ["country", "utc_year", "utc_month"], build_aggs
    )
    percentile_cols = {
        name: F.col("levels")[index] for index, name in enumerate(PERCENTILES)
    }
    return monthly_stats.withColumns(percentile_cols).drop("levels")


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find each station's outages: consecutive hours with no reading for any pollutant."""
    non_empty_readings = readings.where(
        all_not_null("location") & F.coalesce(*READING_COLUMNS).isNotNull()
    )
    return find_hourly_gaps(
        filter_valid_hours(non_empty_readings), "location", "hour_start"
    )


def audit_loads(readings: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Count silver rows per arrival date and outcome: loaded as a fact, or the reason for exclusion.

    All rows eligible for gold are first counted as 'repeat'. The earliest row of each distinct
    reading is then reclassified as 'loaded', so duplicates are counted without a sort.
    """
    has_negative = (F.least(*READING_COLUMNS) < 0).alias("negative")
    file_date = utc_date(F.col("file_modified_at")).alias("file_date")
    count_aggs = [
        F.count("*").alias("n_rows"),
        F.count_if("negative").alias("n_negative"),
    ]

    in_period_outcome = F.when(has_position(), "repeat").otherwise("no_position")
    outcome = (
        F.when(period.holds(), in_period_outcome)
        .otherwise("out_of_period")
        .alias("outcome")
    )
    classified = readings.select(file_date, outcome, has_negative)
    initial_counts = classified.groupBy("file_date", "outcome").agg(*count_aggs)

    eligible = filter_for_gold(readings, period)
    earliest = eligible.groupBy(*eligible.drop(*FILE_COLUMNS).columns).agg(
        F.min("file_modified_at").alias("file_modified_at")
    )
    loaded_counts = (
        earliest.select(file_date, has_negative).groupBy("file_date").agg(*count_aggs)
    )
    adjustments = unpivot_records(
        {
            "outcome": F.lit(name),
            "n_rows": F.col("n_rows") * sign,
            "n_negative": F.col("n_negative") * sign,
        }
        for name, sign in {"loaded": 1, "repeat": -1}.items()
    )
    return (
        initial_counts.unionByName(loaded_counts.select("file_date", adjustments))
        .groupBy("file_date", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_negative").alias("n_negative"))
        .where(F.col("n_rows") > 0)
    )
