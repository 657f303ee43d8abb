"""Transform feed files (one measurement per line) into silver rows with a column per pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import repartition_small_input
from cupel.functions.times import hour_parts, hour_start, parse_instant
from cupel.operators.json_documents import parse_objects
from cupel.plans.air.readings import HOUR_COLUMNS, POSITION_COLUMNS, READING_COLUMNS
from cupel.sinks.quarantine import QuarantineStore
from cupel.sinks.table import Table
from cupel.sources.schemas import AIR_MEASUREMENT, POLLUTANTS

_STATION_COLUMNS = ("location", "city", "country", *POSITION_COLUMNS)


def parse_measurements(feed_objects: DataFrame) -> DataFrame:
    """Parse and validate the feed files, returning one row per non-empty line.

    ``rejected`` is null for valid lines. Otherwise it holds the line, its source file and the
    ``reason`` for the first failed check.
    """
    lines = (
        repartition_small_input(feed_objects)
        .select(
            "bucket_name", "object_key", F.explode(F.split("body", "\n")).alias("line")
        )
        .where(F.col("line") != "")
    )
    parsed = parse_objects(lines, "line", AIR_MEASUREMENT, "m").withColumn(
        "measured_at", parse_instant(F.col("m.date.utc"))
    )
    rejection_reason = (
        F.when(F.col("m").isNull(), "not_an_object")
        .when(F.col("measured_at").isNull(), "unreadable_time")
        .when(F.col("m.value").isNull(), "no_number")
        .when(~F.col("m.unit").eqNullSafe("ppm"), "other_unit")
        .when(
            ~F.col("m.parameter").isin(*POLLUTANTS).eqNullSafe(True), "other_parameter"
        )
    )
    rejection_details = F.struct("bucket_name", "object_key", "line", "reason")
    return parsed.withColumn("reason", rejection_reason).select(
        "m.location",
        "m.city",
        "m.country",
        "m.coordinates.*",
        "measured_at",
        "m.parameter",
        "m.value",
        F.when(F.col("reason").isNotNull(), rejection_details).alias("rejected"),
    )


def summarise_rejections(feed_objects: DataFrame) -> DataFrame:
    """Count rejected lines and affected files per bucket and rejection reason."""
    rejected = (
        parse_measurements(feed_objects)
        .where(F.col("rejected").isNotNull())
        .select("rejected.*")
    )
    return rejected.groupBy("bucket_name", "reason").agg(
        F.count("*").alias("n_lines"), F.count_distinct("object_key").alias("n_files")
    )


def aggregate_hourly_readings(valid_measurements: DataFrame) -> DataFrame:
    """Deduplicate valid measurements and average each pollutant per station and hour."""
    deduped = valid_measurements.drop("rejected").distinct()
    mean_aggs = (
        F.avg(F.when(F.col("parameter") == pollutant, F.col("value"))).alias(name)
        for pollutant, name in zip(POLLUTANTS, READING_COLUMNS)
    )
    hourly = deduped.groupBy(
        *_STATION_COLUMNS, hour_start(F.col("measured_at")).alias("hour")
    ).agg(*mean_aggs)
    time_cols = (
        part.alias(name)
        for name, part in zip(HOUR_COLUMNS, hour_parts(F.col("hour")).values())
    )
    return hourly.select(*_STATION_COLUMNS, *time_cols, *READING_COLUMNS)


def write_silver(
    feed_objects: DataFrame,
    silver_folder: str,
    batch_id: str = "all",
    table_format: str = "parquet",
) -> DataFrame:
    """Write a batch of feed files to silver, quarantine invalid lines and return the silver rows.

    Output goes to the gold jobs' input path. Reusing a ``batch_id`` overwrites that batch, unless
    its measurements are unchanged, in which case gold sees no new data.
    """
    spark = feed_objects.sparkSession
    measurements = parse_measurements(feed_objects)
    quarantine_store = QuarantineStore(
        spark, f"{silver_folder}/air_measurements/{batch_id}"
    )
    quarantine_store.overwrite(measurements, usable=F.col("rejected").isNull())
    valid_measurements = quarantine_store.read(measurements.schema).kept
    silver_table = Table(
        spark, f"{silver_folder}/air_readings/{batch_id}", format=table_format
    )
    return silver_table.store_changed(
        aggregate_hourly_readings(valid_measurements), source=valid_measurements
    )
