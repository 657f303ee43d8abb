"""Weather job entry points, each taking a Spark session and a data directory.

Jobs that write tables store them in ``folder``, by default a new directory under
``spark.checkpoint.dir``, and return the stored rows. Reruns do not create duplicates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import make_unique_path
from cupel.functions.times import timestamp_literal
from cupel.plans.weather import bronze, gold, lake, reports, silver, sites
from cupel.sources.inputs import read_input

# In the two-run job, the second run processes responses at or after this hour boundary.
SECOND_RUN_START = datetime(2022, 9, 3, 12, tzinfo=timezone.utc)


def city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each site's city to the first geocoder candidate in its state or country."""
    return sites.resolve_cities(_read_sites(spark, data_dir))


def weather_bronze(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten responses into bronze by run hour and list, and return the declared columns."""
    folder = folder or make_unique_path(spark, "bronze")
    bronze.write_bronze(
        _read_responses(spark, data_dir), _read_sites(spark, data_dir), folder
    )
    return bronze.read_bronze(spark, folder)


def weather_bronze_to_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None, delivery: str = "all"
) -> DataFrame:
    """Write typed, deduplicated observations from successful responses to silver."""
    folder = folder or make_unique_path(spark, "silver")
    return silver.write_silver(_read_responses(spark, data_dir), folder, delivery)


def weather_gold(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the initial gold load and return observations keyed by hour and location."""
    folder = folder or make_unique_path(spark, "gold")
    gold.append_new_files(read_input(spark, data_dir, "weather_readings"), folder)
    return gold.read_gold(spark, folder)


def weather_replies_to_gold(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table_format: str = "orc",
) -> DataFrame:
    """Load responses into gold in two runs, with bronze schema evolution and persisted silver."""
    folder = folder or make_unique_path(spark, "weather-lake")
    layer_paths = [f"{folder}/{layer}" for layer in ("bronze", "silver", "gold")]
    responses = _read_responses(spark, data_dir)
    in_first_run = F.col("run_at") < timestamp_literal(SECOND_RUN_START)
    for run_filter in (in_first_run, ~in_first_run):
        lake.run_lake_pipeline(
            responses.where(run_filter),
            _read_sites(spark, data_dir),
            *layer_paths,
            table_format,
        )
    return gold.read_gold(spark, layer_paths[-1])


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily temperature range, humidity and wind for each location."""
    return reports.daily_summary(read_input(spark, data_dir, "weather_readings"))


def weather_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the flattened response fields and when each appeared."""
    return reports.field_drift(_read_responses(spark, data_dir))


def weather_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hourly run got a successful response for every site in every list."""
    return reports.poll_coverage(
        _read_responses(spark, data_dir), _read_sites(spark, data_dir)
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_responses")


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "poll_sites")
