"""Locate inputs in a data directory and read them with their declared schemas.

An input called ``name`` is read from the Parquet table ``<folder>/<name>.parquet``, falling back
to the raw source files in ``<folder>/<name>/`` if that table does not exist.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.sources import deliveries, filesystem, schemas
from cupel.sources.csv_files import read_csv_by_header

# These are delivered as yearly CSV files.
MANIFEST_TABLES = ("ship_headers", "ship_hazmat", "ship_cargo")

FILE_READERS: dict[str, Callable[[deliveries.Reader, str], DataFrame]] = {
    "archive_lines": deliveries.event_lines,
    "archive_events": deliveries.events,
    "air_readings": deliveries.air_files,
    "weather_readings": partial(
        deliveries.silver_files, schema=schemas.WEATHER_READINGS
    ),
    "feed_objects": deliveries.stored_objects,
    "poll_sites": deliveries.coordinate_lists,
    "message_samples": partial(deliveries.json_rows, schema=schemas.MESSAGE_SAMPLES),
    "notifications": partial(deliveries.json_rows, schema=schemas.NOTIFICATIONS),
    "silver_notices": partial(deliveries.json_rows, schema=schemas.SILVER_NOTICES),
    "world_commits": partial(deliveries.json_rows, schema=schemas.WORLD_COMMITS),
    "weather_responses": partial(
        deliveries.json_rows, schema=schemas.WEATHER_RESPONSES
    ),
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input ``name`` from ``folder`` with the schema declared in ``schemas.INPUTS``."""
    if has_parquet_input(spark, folder, name):
        return _read_table(spark, folder, name)
    if name in MANIFEST_TABLES:
        return read_years(spark, folder, name)
    return FILE_READERS[name](spark.read, f"{folder}/{name}")


def read_years(
    spark: SparkSession,
    folder: str,
    name: str,
    years: Collection[int] | None = None,
    required: Collection[str] = (),
) -> DataFrame:
    """Read a manifest table, pruning partitions to ``years`` if given.

    Raises an error if a CSV file's header is missing a ``required`` column.
    """
    year_filter = (
        F.lit(True)
        if years is None
        else F.col("identifier_year").try_cast("int").isin(*years)
    )
    if has_parquet_input(spark, folder, name):
        return _read_table(spark, folder, name).where(year_filter)
    path = f"{folder}/{name}"
    schema = schemas.INPUTS[name]
    return read_csv_by_header(
        spark, path, schema, "line_id", where=year_filter, required=required
    )


def read_without_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table or a directory of CSV files without applying a declared schema."""
    if has_parquet_input(spark, folder, name):
        return spark.read.parquet(table_path(folder, name))
    return read_csv_by_header(spark, f"{folder}/{name}")


def table_path(folder: str, name: str) -> str:
    """Return the path of an input's Parquet table."""
    return f"{folder}/{name}.parquet"


def has_parquet_input(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the input exists as a Parquet table."""
    return filesystem.exists(spark, table_path(folder, name))


def has_input(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the input exists as either a Parquet table or raw source files."""
    return has_parquet_input(spark, folder, name) or filesystem.exists(
        spark, f"{folder}/{name}"
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(folder, name))
