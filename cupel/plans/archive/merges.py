"""Incrementally merge new event files into existing silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import checkpoint, run_concurrently
from cupel.functions.times import HOUR_PARTS, utc_date
from cupel.operators.cleaning import fill_placeholders
from cupel.operators.shaping import union_with_label
from cupel.plans.archive.gold import event_type_per_hour
from cupel.plans.archive.silver import flatten
from cupel.sinks.journal import RunJournal
from cupel.sinks.merge import upsert
from cupel.sinks.quarantine import append_to_quarantine
from cupel.sinks.table import FileLayout, Table
from cupel.sources.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, struct_type

# Event columns to retain, in tie-break order for duplicates within one file.
_CONTENT_COLUMNS = ("created_at", "event_type", "actor_login", "repo_id")
_MERGED_SCHEMA = struct_type(
    unique_id=TEXT,
    event_type=TEXT,
    created_at=TIMESTAMP,
    actor_login=TEXT,
    repo_id=LONG,
    first_file_hour=TIMESTAMP,
    last_file_hour=TIMESTAMP,
    home_day=DATE,
)
_REFRESHED_COUNTS_SCHEMA = struct_type(
    **dict.fromkeys(HOUR_PARTS, INT), event_type=TEXT, n_before=LONG, n_after=LONG
)


class DeduplicatedEvents:
    """A silver table with one row per event id, despite duplicate or out-of-order delivery.

    Each id stays in the daily partition it was first merged into, so new files rewrite only their
    own partitions and those containing a redelivered id. Ids increase over time and files are
    sorted by id, so data skipping avoids most of the table when finding those partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/unique_events"
        self.table = Table(
            spark, path, ("home_day",), FileLayout.BALANCED, sort_by=("unique_id",)
        )
        self.without_id = Table(spark, f"{folder}/events_without_id")

    def merge(self, events: DataFrame) -> None:
        """Upsert events from complete files and quarantine rows without an id."""
        flat_events = flatten(events).select(
            "unique_id", *_CONTENT_COLUMNS, "file_hour"
        )
        filled_events = fill_placeholders(flat_events, leave=["unique_id"])
        file_hour = F.col("file_hour")
        metadata_cols = {
            "first_file_hour": file_hour,
            "last_file_hour": file_hour,
            "home_day": utc_date(file_hour),
        }
        events_with_id = filled_events.where(F.col("unique_id").isNotNull())
        updates = events_with_id.withColumns(metadata_cols).select(
            *_MERGED_SCHEMA.names
        )
        order_cols = ["last_file_hour", *_CONTENT_COLUMNS]
        run_concurrently(
            events.sparkSession,
            lambda: upsert(
                self.table,
                updates,
                ["unique_id"],
                order_cols,
                least=["first_file_hour"],
            ),
            lambda: append_to_quarantine(
                self.without_id, events.where(F.col("id").isNull())
            ),
        )

    def read(self) -> DataFrame:
        """Return each id's record from its latest file, with its first and last file hours."""
        return self.table.read(_MERGED_SCHEMA).drop("home_day")


def refresh_hourly_counts(
    table: Table, new_events: DataFrame, batch_id: str
) -> DataFrame:
    """Incrementally update the ``event_type_per_hour`` counts with new silver events.

    Returns the rewritten rows with their counts before and after. Only the affected gold partitions
    are read, and no historical events. Updated counts are staged next to the table under
    ``batch_id`` before they replace the old ones, so rerunning or restarting a batch is idempotent.
    An interrupted batch must be completed before the next one starts.
    """
    increments = event_type_per_hour(new_events).where(F.col("hour").isNotNull())
    journal = RunJournal(table.spark, f"{table.path}_refreshes/{batch_id}")
    staging_table = Table(table.spark, f"{journal.folder}/hours")

    def stage_counts() -> None:
        new_counts = checkpoint(increments)
        existing_counts = table.read_partitions(
            table.partitions_of(new_counts), new_counts.schema
        )
        count_before = F.when(F.col("age") == "old", F.col("n_events")).otherwise(0)
        staging_table.overwrite(
            union_with_label({"old": existing_counts, "new": new_counts}, "age")
            .groupBy(*HOUR_PARTS, "event_type")
            .agg(
                F.sum(count_before).alias("n_before"),
                F.sum("n_events").alias("n_after"),
            )
        )

    journal.once("counted", stage_counts)
    changes = staging_table.read(_REFRESHED_COUNTS_SCHEMA)
    updated_counts = changes.drop("n_before").withColumnRenamed("n_after", "n_events")
    journal.once("published", lambda: table.replace_partitions(updated_counts))
    return changes
