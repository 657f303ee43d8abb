"""Streaming jobs that update the air-quality and weather gold tables from silver files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import scratch
from cupel.functions.keys import time_id_at
from cupel.functions.times import epoch_hour, utc_date
from cupel.operators.joins import lookup_join, salted_join
from cupel.operators.pruning import build_key_range_filter
from cupel.operators.shaping import alias_columns, create_empty_df, union_with_label
from cupel.plans.air.readings import (
    DAY_COLUMNS,
    POSITION_COLUMNS,
    READING_COLUMNS,
    REPORTING_PERIOD,
    Period,
    filter_valid_hours,
    filter_for_gold,
    location_id,
    clean_positions,
)
from cupel.plans.weather.observations import GOLD_MEASURES, prepare_observations
from cupel.sinks.table import FileLayout, Table
from cupel.streaming.job import (
    StreamJob,
    append_batch,
    batch_table,
    start_foreach_batch,
    upsert_stream,
)

_JOIN_KEYS = (*POSITION_COLUMNS, "hour_start")
_COLUMNS_BY_SIDE = {
    "air": ("location", "pm25_ppm"),
    "weather": ("observed_at", "temperature", "humidity", "wind_speed"),
}


def daily_means(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> StreamJob:
    """Upsert daily means per station, using running sums and counts to weight late rows correctly."""
    keys = ["location", *DAY_COLUMNS]
    avg_exprs = (F.avg(name).alias(f"{name}_daily") for name in READING_COLUMNS)
    means = (
        filter_for_gold(readings, period)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *avg_exprs)
    )
    table = Table(
        readings.sparkSession, f"{folder}/gold", DAY_COLUMNS, FileLayout.BALANCED
    )
    query = upsert_stream(means, folder, table, keys, ["n_rows"], every)
    return StreamJob([query], lambda: table.read(means.schema))


def latest_weather(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Upsert the latest observation per position and hour, breaking ties by the newest file."""
    observed_at = F.col("observed_at")
    observations = prepare_observations(readings).select(
        location_id(),
        time_id_at(observed_at).alias("time_id"),
        observed_at,
        *alias_columns(GOLD_MEASURES),
        "file_modified_at",
        utc_date(observed_at).alias("day"),
    )
    table = Table(readings.sparkSession, f"{folder}/gold", ("day",))
    keys = ["day", "location_id", "time_id"]
    order_by = ["observed_at", "file_modified_at", *GOLD_MEASURES]
    query = upsert_stream(observations, folder, table, keys, order_by, every)
    schema = observations.drop("file_modified_at", "day").schema
    return StreamJob([query], lambda: table.read(schema))


def pm25_with_weather(
    air: DataFrame, weather: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Join PM2.5 readings to weather observations on position and hour, appending distinct pairs.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state.
    Both sides are written to a staging table instead, and each batch reads back only its own join
    keys. Partitions for other months are not listed, and files for other hours are skipped.
    """
    spark = air.sparkSession
    staging_table = batch_table(spark, f"{folder}/arrived", "month")
    output_table = batch_table(spark, f"{folder}/matches")

    streams = {
        "air": filter_valid_hours(
            clean_positions(air.where(F.col("pm25_ppm").isNotNull()))
        ),
        "weather": prepare_observations(weather).withColumnRenamed(
            "temp", "temperature"
        ),
    }
    projected = {
        side: df.select(*_JOIN_KEYS, *_COLUMNS_BY_SIDE[side])
        for side, df in streams.items()
    }
    hour_start = F.col("hour_start")
    month = F.trunc(utc_date(hour_start), "month").cast("string")
    combined_df = union_with_label(projected, "side").withColumns(
        {"hour": epoch_hour(hour_start), "month": month}
    )
    staging_schema = combined_df.withColumn("batch", F.lit(0)).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = append_batch(
            staging_table, batch_df, batch_id, months=F.collect_set("month")
        )["months"]
        new_df = staging_table.read_partitions(
            [(m, str(batch_id)) for m in months], staging_schema
        )
        staged_df = staging_table.read_partitions(
            [(m,) for m in months], staging_schema
        )
        pruned_df = staged_df.where(build_key_range_filter(new_df, "hour"))
        keys_df = new_df.select(*_JOIN_KEYS).distinct()
        with scratch(spark, "waiting") as materialize:
            candidates_df = materialize(
                lookup_join(pruned_df, keys_df, _JOIN_KEYS, "left_semi")
            )
            append_batch(
                output_table, join_incrementally(candidates_df, batch_id), batch_id
            )

    schema = _select_output_columns(create_empty_df(spark, staging_schema)).schema
    query = start_foreach_batch(combined_df, folder, process_batch, every, cache=False)
    return StreamJob([query], lambda: output_table.read(schema))


def join_incrementally(staged_df: DataFrame, batch_id: int) -> DataFrame:
    """Join deduplicated rows, returning pairs where at least one side is new in ``batch_id``.

    New readings join to all observations, while old readings join only to new ones. The ``is_new``
    flag is part of the join key, so pairs from earlier batches are never compared again. Keys with
    many readings are salted to spread the skewed join across tasks.
    """
    air, weather = (
        staged_df.where(F.col("side") == side)
        .groupBy(*_JOIN_KEYS, *columns)
        .agg((F.min("batch") == batch_id).alias("is_new"))
        for side, columns in _COLUMNS_BY_SIDE.items()
    )
    flags_to_match = F.when(F.col("is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    exploded_air = air.withColumn("is_new", F.explode(flags_to_match))
    join_keys = [*_JOIN_KEYS, "is_new"]
    return _select_output_columns(
        salted_join(
            exploded_air, weather, join_keys, "inner", dealt_by=_COLUMNS_BY_SIDE["air"]
        )
    )


def _select_output_columns(df: DataFrame) -> DataFrame:
    return df.select(
        location_id(),
        "hour_start",
        *_COLUMNS_BY_SIDE["air"],
        *_COLUMNS_BY_SIDE["weather"],
    )
