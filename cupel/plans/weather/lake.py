"""End-to-end bronze, silver and gold pipeline for weather API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel.plans.weather import bronze, gold, silver
from cupel.sinks.load_log import MIN_WATERMARK
from cupel.sources.deliveries import silver_files
from cupel.sources.schemas import WEATHER_READINGS


def run_lake_pipeline(
    responses: DataFrame,
    sites: DataFrame,
    bronze_folder: str,
    silver_folder: str,
    gold_folder: str,
    table_format: str = "parquet",
) -> None:
    """Load complete hours of responses through to gold, storing silver in ``table_format``.

    Each layer is built from the previous layer's files. The silver delivery is named after the
    run's hour range and gold skips existing rows, so a run is idempotent and can be restarted at
    any point.
    """
    spark = responses.sparkSession
    hours = bronze.write_bronze(responses, sites, bronze_folder)
    if not hours:
        return
    delivery = "_".join(
        "{}-{:02}-{:02}-{:02}".format(*hour) for hour in (hours[0], hours[-1])
    )
    bronze_df = bronze.read_bronze(spark, bronze_folder, further=True, hours=hours)
    silver.write_silver_from_bronze(bronze_df, silver_folder, delivery, table_format)
    readings_path = f"{silver_folder}/weather_readings"
    silver_df = silver_files(spark.read, readings_path, WEATHER_READINGS, table_format)
    gold.append_new_files(silver_df, gold_folder, MIN_WATERMARK)
