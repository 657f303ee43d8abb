"""Hourly gold aggregates built from the silver events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import HOUR_PARTS, utc_hour
from cupel.sinks.table import FileLayout, Table

PUSH_EVENT_TYPE = "PushEvent"


def with_hour(silver: DataFrame) -> DataFrame:
    """Add the UTC ``hour``. Events without a valid timestamp fall into one all-null hour group."""
    return silver.withColumn("hour", utc_hour(F.col("created_at")))


def event_type_per_hour(silver: DataFrame) -> DataFrame:
    """Count events per hour and event type."""
    return (
        with_hour(silver)
        .groupBy(*HOUR_PARTS, "event_type")
        .agg(F.count("*").alias("n_events"))
    )


def events_per_user_hour(silver: DataFrame) -> DataFrame:
    """Aggregate activity metrics per user and hour."""
    return (
        with_hour(silver)
        .groupBy(*HOUR_PARTS, "actor_login")
        .agg(
            F.count("*").alias("n_events"),
            F.count("push_id").alias("n_push_ids"),
            F.count("pull_request").alias("n_pull_requests"),
            F.count("size").alias("n_sizes"),
            F.avg(_parse_number(F.col("ref"))).alias("mean_ref"),
            F.avg(_parse_number(F.col("ref_type"))).alias("mean_ref_type"),
        )
    )


def commits_per_push(silver: DataFrame) -> DataFrame:
    """Return each push with its commit count and its row count, including duplicates."""
    return (
        with_hour(silver.where(F.col("event_type") == PUSH_EVENT_TYPE))
        .groupBy(
            *HOUR_PARTS, "unique_id", "event_type", F.col("size").alias("num_commits")
        )
        .agg(F.count("*").alias("n_rows"))
    )


AGGREGATES = {
    "event_type_per_hour": event_type_per_hour,
    "events_per_user_hour": events_per_user_hour,
    "commits_per_push": commits_per_push,
}
# Tables with only a few rows per hourly partition, regardless of event volume.
_SMALL_HOURLY_TABLES = ("event_type_per_hour", "events_by_language")


def hourly_table(
    spark: SparkSession, gold_folder: str, name: str, table_format: str = "parquet"
) -> Table:
    """Return a gold table partitioned by year, month, day and hour."""
    layout = (
        FileLayout.ONE_FILE if name in _SMALL_HOURLY_TABLES else FileLayout.BALANCED
    )
    return Table(spark, f"{gold_folder}/{name}", HOUR_PARTS, layout, table_format)


def _parse_number(text: Column) -> Column:
    """Cast unsigned decimal strings to double, returning null for anything else.

    Refs are mostly names, but tags such as ``2`` or ``0.10`` can be averaged.
    """
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
