"""Air-quality facts: readings enriched with their station's daily, monthly and yearly means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.plans.air.readings import DAY_COLUMNS, READING_COLUMNS, location_id, time_id
from cupel.sinks.table import Table
from cupel.sources.schemas import FILE_COLUMNS

PeriodKeys = Mapping[str, tuple[str, ...]]

# Grouping columns that identify a calendar day, month and year.
CALENDAR_PERIOD_KEYS: PeriodKeys = {
    "daily": DAY_COLUMNS,
    "monthly": DAY_COLUMNS[:2],
    "yearly": DAY_COLUMNS[:1],
}
# The published fact table groups by a single date part, so 1 August and 1 September share a daily mean.
DATE_PART_KEYS: PeriodKeys = {
    "daily": ("utc_day",),
    "monthly": ("utc_month",),
    "yearly": ("utc_year",),
}

MEAN_COLUMNS = tuple(
    f"{name}_{period}" for period in CALENDAR_PERIOD_KEYS for name in READING_COLUMNS
)
_STATION_DAY_KEY = ("location", *DAY_COLUMNS)


def compute_period_means(readings_df: DataFrame, period_keys: PeriodKeys) -> DataFrame:
    """Compute the 21 ``MEAN_COLUMNS``, with one row per station name and day.

    A window over the raw readings would sort all rows of a station in one task, and one name can
    cover a whole fleet of mobile units. The readings are therefore pre-aggregated by day, so the
    windows process only one row per calendar day.
    """
    daily_df = readings_df.groupBy(*_STATION_DAY_KEY).agg(
        *(F.sum(name).alias(f"{name}_sum") for name in READING_COLUMNS),
        *(F.count(name).alias(f"{name}_n") for name in READING_COLUMNS),
    )
    mean_exprs = []
    for period, date_cols in period_keys.items():
        window = Window.partitionBy("location", *date_cols)
        for name in READING_COLUMNS:
            total, count = (
                F.sum(f"{name}_{suffix}").over(window) for suffix in ("sum", "n")
            )
            mean_exprs.append(F.try_divide(total, count).alias(f"{name}_{period}"))
    # Repartition by station name so that all three windows share one shuffle.
    return daily_df.repartition("location").select(*_STATION_DAY_KEY, *mean_exprs)


def with_period_means(
    df: DataFrame, readings_df: DataFrame, period_keys: PeriodKeys
) -> DataFrame:
    """Join the period means of ``readings_df`` to ``df`` on station and day."""
    return lookup_join(
        df, compute_period_means(readings_df, period_keys), _STATION_DAY_KEY
    )


def facts(
    readings_df: DataFrame,
    period_keys: PeriodKeys = DATE_PART_KEYS,
    count_repeats: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per distinct reading in the output of ``filter_for_gold``.

    Duplicate readings count towards the means unless ``count_repeats`` is false.
    Columns listed in ``keep`` are appended after the fact columns.
    """
    deduped_df = readings_df.drop(*FILE_COLUMNS).distinct()
    enriched_df = with_period_means(
        deduped_df, readings_df if count_repeats else deduped_df, period_keys
    )
    return enriched_df.select(
        time_id(), "utc_year", location_id(), *READING_COLUMNS, *MEAN_COLUMNS, *keep
    )


def fact_table(
    spark: SparkSession, gold_folder: str, table_format: str = "parquet"
) -> Table:
    """Return the fact table, partitioned by year."""
    return Table(spark, f"{gold_folder}/fact", ("utc_year",), format=table_format)
