"""Flatten nested events into the silver tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import DAY_PARTS, day_parts, parse_instant
from cupel.operators.cleaning import fill_placeholders
from cupel.operators.joins import salted_join
from cupel.operators.shaping import alias_columns, create_empty_df
from cupel.sinks.table import Table
from cupel.sources.schemas import EVENT

log = logging.getLogger(__name__)

_ENVELOPE_FIELDS = {
    "unique_id": "id",
    "event_type": "type",
    "created_at": "created_at",
    "actor_login": "actor.login",
    "actor_display": "actor.display_login",
    "org_id": "org.id",
    "org_login": "org.login",
    "repo_id": "repo.id",
    "repo_name": "repo.name",
}
_PAYLOAD_FIELDS = {
    "action": "payload.action",
    "comment": "payload.comment",
    "commits_author": "payload.commits.author",
    "commits_distinct": "payload.commits.distinct",
    "commits_message": "payload.commits.message",
    "commits_sha": "payload.commits.sha",
    "description": "payload.description",
    "master_branch": "payload.master_branch",
    "member": "payload.member",
    "pull_request": "payload.pull_request",
    "push_id": "payload.push_id",
    "pusher_type": "payload.pusher_type",
    "ref": "payload.ref",
    "ref_type": "payload.ref_type",
    "size": "payload.size",
}
_PAYLOAD_ONLY_COLUMNS = ("commits_sha", "member")


def flatten(events: DataFrame) -> DataFrame:
    """Flatten event fields into columns, parsing ``created_at`` and leaving nulls unfilled.

    Columns outside the event schema, such as ``file_hour``, pass through. Envelope and payload
    come from a single projection, so duplicate or null ids cannot fan out or drop payloads,
    and nested column pruning still applies.
    """
    passthrough_columns = [name for name in events.columns if name not in EVENT.names]
    parsed_fields = {"created_at": parse_instant(F.col("created_at"))}
    return events.select(
        *alias_columns(_ENVELOPE_FIELDS | parsed_fields | _PAYLOAD_FIELDS),
        *passthrough_columns,
    )


def silver_events(events: DataFrame) -> DataFrame:
    """Build the main silver table: one flattened row per event, with placeholders for nulls."""
    flat_events = flatten(events).withColumns(day_parts(F.col("created_at")))
    projected = flat_events.select(
        *_ENVELOPE_FIELDS, *DAY_PARTS, *_PAYLOAD_FIELDS
    ).drop(*_PAYLOAD_ONLY_COLUMNS)
    return fill_placeholders(projected, leave=("unique_id", *DAY_PARTS, "size"))


def build_silver_payloads(events: DataFrame) -> DataFrame:
    """Build the silver payload table, including commit hashes and members."""
    created_at = F.col("created_at").alias("payload_created_at")
    payloads = flatten(events).select(
        "unique_id", "event_type", created_at, *_PAYLOAD_FIELDS
    )
    return fill_placeholders(payloads, leave=("unique_id", "event_type", "size"))


def events_table(
    spark: SparkSession, silver_folder: str, table_format: str = "parquet"
) -> Table:
    """Return the main silver ``Table``, partitioned by day since most reads use a date range."""
    return Table(spark, f"{silver_folder}/silver_full", DAY_PARTS, format=table_format)


def read_silver_events(table: Table) -> DataFrame:
    """Read a stored ``events_table``, raising ``FileNotFoundError`` if it does not exist."""
    if not table.exists():
        raise FileNotFoundError(f"{table.path} has not been written")
    return table.read(silver_events(create_empty_df(table.spark, EVENT)).schema)


def payloads_table(
    spark: SparkSession, silver_folder: str, table_format: str = "parquet"
) -> Table:
    """Return the silver payload ``Table``."""
    return Table(spark, f"{silver_folder}/silver_payload", format=table_format)


def write_silver_events(events: DataFrame, table: Table) -> tuple[DataFrame, int]:
    """Overwrite and verify the main silver table.

    Returns the stored rows and the number of timestamp strings that failed to parse.
    """
    raw_metrics = Observation()
    parsed_metrics = Observation()
    n_non_null = F.count("created_at").alias("n")
    observed_events = silver_events(events.observe(raw_metrics, n_non_null)).observe(
        parsed_metrics, n_non_null
    )
    stored = table.store_verified(observed_events)
    n_unparseable = raw_metrics.get["n"] - parsed_metrics.get["n"]
    log.info("Wrote %s; %d time texts could not be read", table.path, n_unparseable)
    return stored, n_unparseable


def join_payloads(events: DataFrame, payloads: DataFrame) -> DataFrame:
    """Left join silver events to payloads on event id and type.

    Ids are not unique, so an id that occurs k times produces k * k rows; salting distributes them
    across tasks when k is large. Unmatched events are kept with ``matched`` set to false.
    """
    join_keys = ["unique_id", "event_type"]
    flagged_payloads = payloads.select(
        *join_keys,
        F.lit(True).alias("matched"),
        "action",
        "push_id",
        F.col("member.login").alias("member_login"),
        "commits_sha",
    )
    joined = salted_join(
        events.select(*join_keys, "actor_login", "created_at"),
        flagged_payloads,
        join_keys,
    )
    return joined.withColumn("matched", F.col("matched").isNotNull())


def explode_commits(events: DataFrame) -> DataFrame:
    """Explode the commits array into one row per commit, with its 1-based position."""
    commit_arrays = events.select(
        F.col("id").alias("unique_id"),
        parse_instant(F.col("created_at")).alias("created_at"),
        F.col("repo.id").alias("repo_id"),
        "payload.push_id",
        "payload.commits",
    )
    exploded = fill_placeholders(commit_arrays, leave=["unique_id"]).select(
        "*", F.posexplode("commits").alias("index", "commit")
    )
    fields = {
        "commit_position": F.col("index") + 1,
        "sha": "commit.sha",
        "author_name": "commit.author.name",
        "author_email": "commit.author.email",
        "is_distinct": "commit.distinct",
        "message": "commit.message",
    }
    return exploded.select(
        "unique_id", "created_at", "repo_id", "push_id", *alias_columns(fields)
    )
