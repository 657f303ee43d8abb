"""Entry points that run the streaming jobs given a Spark session and a data directory.

Each job processes all available input and returns its output table. Tables and checkpoints are
stored in ``folder``: reuse it to resume, or omit it to create a new one under
``spark.checkpoint.dir``. Set ``every`` to a trigger interval, e.g. '1 minute', to run until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import make_unique_path
from cupel.plans.air.readings import Period
from cupel.sources.inputs import has_input
from cupel.streaming import air_weather, archive, notices
from cupel.streaming.sources import stream_input

FEED_PERIOD = Period(2022, (10,))


def stream_event_type_per_hour(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update event counts per hour and type after each batch, including late events."""
    folder = folder or make_unique_path(spark, "hourly-counts")
    events = stream_input(
        spark, data_dir, "archive_events", folder, ["type", "created_at"]
    )
    return archive.hourly_counts(events, folder, every).finish()


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute hourly counts that are final after two hours, counting later arrivals separately."""
    folder = folder or make_unique_path(spark, "closed-hours")
    events = stream_input(spark, data_dir, "archive_events", folder)
    return archive.finalized_hourly_counts(events, folder, every).finish()


def stream_archive_silver(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming JSON lines and write deduplicated events to silver."""
    folder = folder or make_unique_path(spark, "silver-stream")
    lines = stream_input(spark, data_dir, "archive_lines", folder)
    return archive.deduplicate_to_silver(lines, folder, every).finish()


def stream_air_daily_means(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily pollutant means per station after each batch."""
    folder = folder or make_unique_path(spark, "daily-means")
    readings = stream_input(spark, data_dir, "air_readings", folder)
    return air_weather.daily_means(readings, folder, every).finish()


def stream_weather_gold(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest weather observation per position and hour from each batch."""
    folder = folder or make_unique_path(spark, "latest-weather")
    readings = stream_input(spark, data_dir, "weather_readings", folder)
    return air_weather.latest_weather(readings, folder, every).finish()


def stream_air_weather_join(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally join PM2.5 readings to weather observations on position and hour."""
    folder = folder or make_unique_path(spark, "dust-and-weather")
    air = stream_input(spark, data_dir, "air_readings", folder)
    weather = stream_input(spark, data_dir, "weather_readings", folder)
    return air_weather.pm25_with_weather(air, weather, folder, every).finish()


def feed_landing(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest air-quality files referenced by feed notifications into bronze, keyed by base name."""
    folder = folder or make_unique_path(spark, "feed-landing")
    stream = stream_input(spark, data_dir, "notifications", folder)
    return notices.land_feed(stream, data_dir, folder, every).finish()


def air_feed_to_gold(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table_format: str = "parquet",
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Load files from feed notifications through bronze, silver and gold, and return the facts."""
    folder = folder or make_unique_path(spark, "feed-lake")
    layer_paths = (f"{folder}/{layer}" for layer in ("bronze", "silver", "gold"))
    stream = stream_input(spark, data_dir, "notifications", folder)
    return notices.feed_to_gold(stream, data_dir, *layer_paths, period, table_format)


def alert_forwarding(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Forward deduplicated alerts with a valid subject and a parsed body."""
    folder = folder or make_unique_path(spark, "alerts")
    stream = stream_input(spark, data_dir, "notifications", folder)
    return notices.forward_alerts(stream, folder, every).finish()


def notified_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load silver files into gold on object store notifications and list the run that loaded each.

    Notifications come from the 'store' channel and from the ``silver_notices`` input, if it exists.
    """
    folder = folder or make_unique_path(spark, "notified-refresh")
    store_notifications = stream_input(spark, data_dir, "notifications", folder).where(
        "channel = 'store'"
    )
    stream = store_notifications.drop("channel")
    if has_input(spark, data_dir, "silver_notices"):
        message_id = F.concat(F.lit("silver:"), F.col("notice_id").cast("string"))
        silver_notifications = stream_input(spark, data_dir, "silver_notices", folder)
        stream = stream.unionByName(
            silver_notifications.withColumn("message_id", message_id).drop("notice_id")
        )
    return notices.refresh_when_notified(stream, data_dir, folder, every).finish()
