"""Entry points for the air-quality jobs, each taking a Spark session and a data directory.

Jobs that persist tables write them to ``folder`` (by default a new directory under
``spark.checkpoint.dir``) and return the written data. Reruns do not create duplicates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import make_unique_path
from cupel.functions.times import timestamp_literal
from cupel.plans.air import (
    dimensions,
    facts,
    lake,
    publishing,
    reports,
    silver,
    stations,
    with_weather,
)
from cupel.plans.air.corrections import CorrectedFacts
from cupel.plans.air.readings import filter_for_gold
from cupel.sinks.load_log import summarize_files_after
from cupel.sinks.warehouse import Warehouse, get_configured_warehouse
from cupel.sources.inputs import read_input

# The default watermark. Multi-run jobs load the files up to this timestamp in their first run.
WATERMARK = datetime(2022, 9, 1, tzinfo=timezone.utc)


def air_feed_to_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None, delivery: str = "all"
) -> DataFrame:
    """Write feed measurements to silver, one row per station and hour, and return those rows."""
    feed_df = read_input(spark, data_dir, "feed_objects")
    return silver.write_silver(
        feed_df, folder or make_unique_path(spark, "silver"), delivery
    )


def air_feed_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed lines rejected from silver, and the affected files, by rejection reason."""
    return silver.summarise_rejections(read_input(spark, data_dir, "feed_objects"))


def new_silver_files(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Summarize air and weather files after the watermark, with each source's next watermark."""
    source_dfs = {
        source: read_input(spark, data_dir, name)
        for source, name in lake.SOURCES.items()
    }
    return summarize_files_after(source_dfs, watermark)


def air_gold_increment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Incrementally load the files after the watermark into gold and return the appended facts."""
    folder = folder or make_unique_path(spark, "gold")
    return lake.append_increment(_read_air(spark, data_dir), folder, watermark)


def air_fact_rebuild(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the fact table from all silver files and return the written rows."""
    table = facts.fact_table(spark, folder or make_unique_path(spark, "gold"))
    return table.store(facts.facts(filter_for_gold(_read_air(spark, data_dir))))


def air_fact_true_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts with means computed by calendar period over deduplicated readings."""
    return facts.facts(
        filter_for_gold(_read_air(spark, data_dir)),
        facts.CALENDAR_PERIOD_KEYS,
        count_repeats=False,
    )


def air_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert corrections from later files and return the facts with up-to-date means."""
    table = CorrectedFacts(spark, folder or make_unique_path(spark, "gold"), buckets)
    for batch_df in _split_at_watermark(spark, data_dir):
        table.merge(batch_df)
    return table.read()


def air_location_dimension(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load stations and their positions in two consecutive runs and return the dimension."""
    folder = folder or make_unique_path(spark, "gold")
    initial_df, incremental_df = _split_at_watermark(spark, data_dir)
    dimensions.extend_location_dimension(initial_df, folder)
    return dimensions.extend_location_dimension(incremental_df, folder)


def air_time_dimension(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the hours that have readings in two consecutive runs and return the dimension."""
    folder = folder or make_unique_path(spark, "gold")
    initial_df, incremental_df = _split_at_watermark(spark, data_dir)
    dimensions.extend_time_dimension(initial_df, folder)
    return dimensions.extend_time_dimension(incremental_df, folder)


def air_weather_lake_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run three scheduled loads, the last with no new files, and return each gold table's status."""
    folder = folder or make_unique_path(spark, "gold")
    for until in (WATERMARK, None, None):
        lake.run_lake(spark, data_dir, folder, until, buckets=buckets)
    return lake.get_gold_status(spark, folder)


def air_weather_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run and publish two loads, then return control totals for the four warehouse tables."""
    folder = folder or make_unique_path(spark, "air-warehouse")
    warehouse = warehouse or get_configured_warehouse(spark, f"{folder}/warehouse")
    for until in (WATERMARK, None):
        lake.run_lake(spark, data_dir, f"{folder}/gold", until, buckets=buckets)
        publishing.publish(spark, f"{folder}/gold", warehouse)
    return publishing.compute_control_totals(warehouse)


def air_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range per station and pollutant by calendar day, month and year."""
    return reports.compute_means_by_period(_read_air(spark, data_dir))


def air_city_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten cities by peak reading for each day and pollutant."""
    return reports.rank_most_polluted_cities(_read_air(spark, data_dir))


def approx_air_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each pollutant per country and month in one pass."""
    return reports.compute_monthly_percentiles(_read_air(spark, data_dir))


def air_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's hourly series, which make its means less reliable."""
    return reports.find_reporting_gaps(_read_air(spark, data_dir))


def air_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the outcome of each silver row: loaded, duplicate, out of period or missing position."""
    return reports.audit_loads(_read_air(spark, data_dir))


def air_station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station an ID that is stable across renames and relocations."""
    return stations.resolve_station_ids(_read_air(spark, data_dir))


def air_nearest_poll_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather site within 25 km of each air-quality position."""
    sites_df = read_input(spark, data_dir, "poll_sites")
    return stations.find_nearest_poll_sites(_read_air(spark, data_dir), sites_df)


def air_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join mean air-quality and mean weather readings by position and hour."""
    return with_weather.join_air_weather(
        _read_air(spark, data_dir), _read_weather(spark, data_dir)
    )


def air_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pollutant with temperature, humidity and wind, per country."""
    return with_weather.compute_correlations(
        _read_air(spark, data_dir), _read_weather(spark, data_dir)
    )


def pm25_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of PM2.5 on temperature, humidity and wind, per country."""
    return with_weather.fit_pm25_regression(
        _read_air(spark, data_dir), _read_weather(spark, data_dir)
    )


def _read_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "air_readings")


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_readings")


def _split_at_watermark(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings_df = filter_for_gold(_read_air(spark, data_dir))
    is_initial_load = F.col("file_modified_at") <= timestamp_literal(WATERMARK)
    return readings_df.where(is_initial_load), readings_df.where(~is_initial_load)
