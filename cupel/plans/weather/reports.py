"""Daily weather summaries for dashboards, plus polling coverage and schema drift reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import checkpoint, repartition_small_input
from cupel.functions.json_walk import json_leaf_paths
from cupel.functions.keys import location_id
from cupel.functions.times import hour_start, utc_date, utc_hour
from cupel.operators.json_documents import parse_objects
from cupel.plans.weather.observations import prepare_observations
from cupel.plans.weather.silver import is_successful_response
from cupel.sources.schemas import FILE_COLUMNS, TEXT, struct_type


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute ranges and means of deduplicated observations per location and UTC day."""
    # A bitmask with one bit per hour of the day counts distinct hours without an extra shuffle.
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour(F.col("observed_at")))
    daily_stats = (
        prepare_observations(readings.drop(*FILE_COLUMNS).distinct())
        .groupBy(
            "latitude",
            "longitude",
            utc_date(F.col("observed_at")).alias("weather_date"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.bit_count(F.bit_or(hour_bit)).cast("long").alias("n_hours"),
            F.min("temp").alias("min_temperature"),
            F.avg("temp").alias("mean_temperature"),
            F.max("temp").alias("max_temperature"),
            F.avg("humidity").alias("mean_humidity"),
            F.avg("wind_speed").alias("mean_wind_speed"),
            F.max("wind_gust").alias("max_wind_gust"),
        )
    )
    location_key = location_id(F.col("latitude"), F.col("longitude")).alias(
        "location_id"
    )
    return daily_stats.select(location_key, "*").drop("latitude", "longitude")


def field_drift(responses: DataFrame) -> DataFrame:
    """Report each flattened response field's frequency and when it was first and last seen.

    Responses have few distinct schemas, so they are pre-aggregated by schema and site before the
    field paths are exploded.
    """
    schema_signature = json_leaf_paths(F.col("body")).alias("shape")
    schema_stats = (
        repartition_small_input(responses)
        .groupBy(schema_signature, "site_id")
        .agg(
            F.count("*").alias("n"),
            F.min("run_at").alias("first"),
            F.max("run_at").alias("last"),
        )
    )
    # Count every parseable response under a null sentinel path as well, to get the total.
    paths = F.array_append(
        F.from_json("shape", "array<string>"), F.lit(None).cast("string")
    )
    field_stats = checkpoint(
        schema_stats.withColumn("field_path", F.explode(paths))
        .groupBy("field_path")
        .agg(
            F.sum("n").alias("n_replies"),
            F.count_distinct("site_id").alias("n_sites"),
            F.min("first").alias("first_run_at"),
            F.max("last").alias("last_run_at"),
        )
    )
    total = field_stats.where(F.col("field_path").isNull()).select("n_replies").scalar()
    share = (F.col("n_replies") / total).alias("share")
    return field_stats.where(F.col("field_path").isNotNull()).select(
        "field_path", "n_replies", "n_sites", share, "first_run_at", "last_run_at"
    )


def poll_coverage(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Count successful, failed and skipped sites per run hour and coordinate list."""
    run_hour = hour_start(F.col("run_at"))
    succeeded = F.col("answered")
    poll_counts = (
        parse_objects(
            repartition_small_input(responses), "body", struct_type(cod=TEXT), "reply"
        )
        .groupBy(run_hour.alias("run_hour"), "site_id")
        .agg(F.bool_or(is_successful_response(F.col("reply"))).alias("answered"))
        .join(sites.select("site_id", "list_index"), "site_id")
        .groupBy("run_hour", "list_index")
        .agg(
            F.count_if(succeeded).alias("n_answered"),
            F.count_if(~succeeded).alias("n_failed"),
        )
    )
    # A year has fewer than 9,000 hours, so this array stays small regardless of response volume.
    hours = responses.agg(F.collect_set(run_hour)).scalar()
    site_counts = sites.groupBy("list_index").agg(F.count("*").alias("n_sites"))
    expected = site_counts.select(
        F.explode(hours).alias("run_hour"), "list_index", "n_sites"
    )
    coverage = expected.join(poll_counts, ["run_hour", "list_index"], "left").fillna(0)
    n_polled = F.col("n_answered") + F.col("n_failed")
    return coverage.withColumn("n_skipped", F.col("n_sites") - n_polled)
