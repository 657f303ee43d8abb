"""Location and time dimensions, loaded incrementally by appending missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import MISSING_TEXT
from cupel.plans.air.readings import (
    HOUR_COLUMNS,
    POSITION_COLUMNS,
    filter_for_gold,
    location_id,
    time_id,
)
from cupel.sinks.merge import append_missing
from cupel.sinks.table import FileLayout, Table


def build_location_dimension(readings_df: DataFrame) -> DataFrame:
    """Return the distinct stations in the output of ``filter_for_gold``.

    ``location_id`` is not unique if a station has multiple names or city spellings.
    """
    stations_df = readings_df.select(
        *POSITION_COLUMNS, "location", "city", "country"
    ).distinct()
    return stations_df.select(location_id(), "*")


def build_time_dimension(readings_df: DataFrame) -> DataFrame:
    """Return the distinct hours in the output of ``filter_for_gold``.

    The partition column ``year`` is a copy of ``utc_year``, so that ``utc_year`` stays in the data
    files for warehouses that load them individually.
    """
    hours_df = readings_df.select(*reversed(HOUR_COLUMNS)).distinct()
    return hours_df.select(time_id(), "*", F.col("utc_year").alias("year"))


def location_table(
    spark: SparkSession, gold_folder: str, table_format: str = "parquet"
) -> Table:
    """Return the location dimension table."""
    return Table(spark, f"{gold_folder}/location", format=table_format)


def time_table(
    spark: SparkSession, gold_folder: str, table_format: str = "parquet"
) -> Table:
    """Return the time dimension table. Each write adds one file per year, sorted by time."""
    return Table(
        spark,
        f"{gold_folder}/time",
        ("year",),
        FileLayout.ONE_FILE,
        table_format,
        HOUR_COLUMNS,
    )


def extend_location_dimension(readings_df: DataFrame, gold_folder: str) -> DataFrame:
    """Append new locations and return the full dimension."""
    table = location_table(readings_df.sparkSession, gold_folder)
    locations_df = build_location_dimension(readings_df)
    append_missing(table, locations_df)
    return table.read(locations_df.schema)


def extend_time_dimension(readings_df: DataFrame, gold_folder: str) -> DataFrame:
    """Append new hours and return the full dimension."""
    table = time_table(readings_df.sparkSession, gold_folder)
    hours_df = build_time_dimension(readings_df)
    append_missing(table, hours_df, prune=False)
    return table.read(hours_df.schema).drop("year")


def extract_location_members(readings_df: DataFrame) -> DataFrame:
    """Return the location dimension key and name of each silver reading eligible for gold."""
    return filter_for_gold(readings_df).select(
        F.lit("location").alias("dimension"),
        location_id().alias("member_key"),
        F.coalesce("location", F.lit(MISSING_TEXT)).alias("member_name"),
    )
