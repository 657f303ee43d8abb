"""Streaming jobs that update the event archive's silver and hourly gold tables as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import run_concurrently
from cupel.functions.times import SECONDS_PER_HOUR, hour_start, parse_instant, utc_date
from cupel.operators.cleaning import MISSING_TEXT, all_not_null, fill_placeholders
from cupel.plans.archive.bronze import parse_lines
from cupel.plans.archive.silver import flatten
from cupel.sinks.merge import append_missing
from cupel.sinks.table import FileLayout, Table
from cupel.streaming.job import (
    StreamJob,
    append_batch,
    batch_table,
    start_foreach_batch,
    upsert_stream,
    build_stream_writer,
)

_GROUP_KEYS = ("hour_start", "event_type")
_SILVER_COLUMNS = (
    "unique_id",
    "event_type",
    "created_at",
    "actor_login",
    "org_id",
    "repo_id",
    "repo_name",
    "push_id",
)


def hourly_counts(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Upsert the event count and latest event time per hour and event type."""
    counts = (
        _add_group_keys(events)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n_events"), F.max("happened_at").alias("last_event_at")
        )
    )
    return _upsert_counts(counts, folder, ["n_events"], every)


def finalized_hourly_counts(
    events: DataFrame,
    folder: str,
    every: str | None = None,
    allowed_lateness_hours: int = 2,
) -> StreamJob:
    """Upsert hourly counts that are final once files ``allowed_lateness_hours`` later have arrived.

    Rows from later files are counted separately and written in full to the ``too_late`` side table.
    Lateness is based on each row's file hour. A Spark watermark would be based on the contents of
    earlier batches, making the counts depend on batch boundaries.
    """
    delay_micros = F.unix_micros("file_hour") - F.unix_micros("hour_start")
    is_late = delay_micros > allowed_lateness_hours * SECONDS_PER_HOUR * 1_000_000
    keyed_events = _add_group_keys(events)
    counts = keyed_events.groupBy(*_GROUP_KEYS).agg(
        F.count_if(~is_late).alias("n_in_time"), F.count_if(is_late).alias("n_too_late")
    )
    counts_job = _upsert_counts(counts, folder, ["n_in_time", "n_too_late"], every)
    late_writer = build_stream_writer(
        keyed_events.where(is_late), f"{folder}/checkpoint_too_late", every
    )
    late_query = late_writer.start(f"{folder}/too_late", format="parquet")
    return StreamJob([*counts_job.queries, late_query], counts_job.read)


def deduplicate_to_silver(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Parse incoming lines into silver, deduplicating events with no time limit.

    Deduplicating in Spark's state store would retain a second copy of the table indefinitely.
    Instead, each batch is checked against the existing partitions for its event dates. Lines that
    are not JSON objects, or lack an ID or timestamp, go to a quarantine table partitioned by batch.
    """
    spark = lines.sparkSession
    table = Table(spark, f"{folder}/silver", ("day",))
    quarantine = batch_table(spark, f"{folder}/quarantine", layout=FileLayout.BALANCED)

    is_valid = all_not_null("unique_id", "created_at")
    flattened_df = flatten(
        parse_lines(lines).select("event.*", F.struct(*lines.columns).alias("line"))
    )
    parsed_df = fill_placeholders(flattened_df, leave=["unique_id"]).select(
        *_SILVER_COLUMNS,
        utc_date(F.col("created_at")).alias("day"),
        F.when(~is_valid, F.col("line")).alias("line"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: append_missing(table, batch_df.where(is_valid).drop("line")),
            lambda: append_batch(
                quarantine, batch_df.where(~is_valid).select("line.*"), batch_id
            ),
        )

    schema = parsed_df.select(*_SILVER_COLUMNS).schema
    return StreamJob(
        [start_foreach_batch(parsed_df, folder, process_batch, every)],
        lambda: table.read(schema),
    )


def _add_group_keys(events: DataFrame) -> DataFrame:
    timestamped_df = events.withColumn(
        "happened_at", parse_instant(F.col("created_at"))
    )
    return timestamped_df.where(all_not_null("happened_at")).withColumns(
        {
            "hour_start": hour_start(F.col("happened_at")),
            "event_type": F.coalesce("type", F.lit(MISSING_TEXT)),
        }
    )


def _upsert_counts(
    counts: DataFrame, folder: str, order_by: list[str], every: str | None
) -> StreamJob:
    """Upsert counts, rewriting only changed day partitions. State has one row per hour and type."""
    table = Table(counts.sparkSession, f"{folder}/gold", ("day",), FileLayout.ONE_FILE)
    counts_with_day = counts.withColumn("day", utc_date(F.col("hour_start")))
    query = upsert_stream(
        counts_with_day, folder, table, ["day", *_GROUP_KEYS], order_by, every
    )
    return StreamJob([query], lambda: table.read(counts.schema))
