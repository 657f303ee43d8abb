"""Event archive jobs, each taking a Spark session and a data directory.

Jobs that write tables store them in ``folder`` (by default, a new directory under
``spark.checkpoint.dir``) and return the stored data. Reruns do not create duplicates.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import run_concurrently, make_unique_path
from cupel.functions.times import HOUR_PARTS, timestamp_literal
from cupel.operators.shaping import union_with_label
from cupel.plans.air import dimensions as air_dimensions
from cupel.plans.archive import (
    bronze,
    estimates,
    gold,
    lake,
    merges,
    reports,
    silver,
    star,
)
from cupel.sinks.journal import RunJournal
from cupel.sinks.table import Table
from cupel.sources.inputs import read_input

# Jobs that load in two runs process files from this hour onward in the second run.
SECOND_RUN_START = datetime(2020, 1, 2, tzinfo=timezone.utc)


def archive_json_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest raw lines and return their main fields, quarantining any that are not JSON objects."""
    parsed_table = bronze.parsed_lines_table(
        spark, folder or make_unique_path(spark, "silver")
    )
    bronze.ingest(read_input(spark, data_dir, "archive_lines"), parsed_table)
    return silver.flatten(bronze.read_ingested(parsed_table).kept).select(
        "line_id",
        "unique_id",
        "event_type",
        "created_at",
        "actor_login",
        "org_id",
        "repo_id",
        "repo_name",
        "push_id",
        "size",
        "commits_message",
    )


def archive_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the value types at each JSON path in the raw lines, including undeclared paths."""
    return bronze.discover_schema(read_input(spark, data_dir, "archive_lines"))


def archive_silver_full(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write, verify and return the main silver table, with one flattened row per event."""
    table = silver.events_table(spark, folder or make_unique_path(spark, "silver"))
    stored, _ = silver.write_silver_events(_read_events(spark, data_dir), table)
    return stored


def archive_silver_payload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the silver payload table, including commit hashes and members."""
    table = silver.payloads_table(spark, folder or make_unique_path(spark, "silver"))
    return table.store(silver.build_silver_payloads(_read_events(spark, data_dir)))


def event_payload_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver events to their payloads on event id and type."""
    events = _read_events(spark, data_dir)
    return silver.join_payloads(
        silver.silver_events(events), silver.build_silver_payloads(events)
    )


def commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pushed commit, with its hash, author and message."""
    return silver.explode_commits(_read_events(spark, data_dir))


def event_type_per_hour(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write gold event counts per hour and type, and return them sorted by descending count."""
    stored = _materialise_aggregate(spark, data_dir, folder, "event_type_per_hour")
    return stored.orderBy(F.desc("n_events"), *HOUR_PARTS, "event_type")


def events_per_user_hour(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the gold table of hourly user activity and return it sorted by login."""
    stored = _materialise_aggregate(spark, data_dir, folder, "events_per_user_hour")
    return stored.orderBy("actor_login", *HOUR_PARTS)


def commits_per_push(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write gold commit counts per push and return them sorted by descending count."""
    stored = _materialise_aggregate(spark, data_dir, folder, "commits_per_push")
    # Most pushes have one commit; the extra sort keys keep them from all landing in one task.
    return stored.orderBy(F.desc("num_commits"), "unique_id", *HOUR_PARTS)


def archive_star_schema(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the fact table and its six dimensions, and return the fact table."""
    return star.write_star(
        _build_silver(spark, data_dir), folder or make_unique_path(spark, "star")
    )["fact"]


def star_event_dimension(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the event dimension: distinct combinations of id, type and timestamp."""
    return _materialise_dimension(spark, data_dir, folder, "event")


def star_commits_dimension(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the commits dimension: distinct pushes with commit arrays, ref and size."""
    return _materialise_dimension(spark, data_dir, folder, "commits")


def star_payload_dimension(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the payload dimension (action, comment, description and pull request)."""
    return _materialise_dimension(spark, data_dir, folder, "payload")


def star_name_dimensions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the actor, organisation and repository dimensions and return their keys and names."""
    events, folder = _build_silver(spark, data_dir), folder or make_unique_path(
        spark, "star"
    )
    writes = (
        partial(star.write_dimension, events, name, folder)
        for name in star.NAME_DIMENSIONS
    )
    members = {
        name: stored.toDF("member_key", "member_name").withColumn(
            "member_key", F.col("member_key").cast("string")
        )
        for name, stored in zip(star.NAME_DIMENSIONS, run_concurrently(spark, *writes))
    }
    return union_with_label(members, "dimension")


def star_org_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events, users, repositories and commits per organisation from the star schema."""
    events = _build_silver(spark, data_dir)
    return star.build_org_daily_report(
        star.build_fact(events), star.build_dimension(events, "org")
    )


def star_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys with multiple names in the event and air-quality star schemas."""
    stations = air_dimensions.extract_location_members(
        read_input(spark, data_dir, "air_readings")
    )
    return star.find_key_conflicts(
        star.extract_dimension_members(_build_silver(spark, data_dir)).unionByName(
            stations
        )
    )


def archive_lake_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load raw lines into silver, gold and the star schema, and count rows in the main tables."""
    folder = folder or make_unique_path(spark, "event-lake")
    tables = lake.run_lake(spark, data_dir, f"{folder}/silver", f"{folder}/gold")
    excluded_tables = ("dim_event", "dim_commits", "dim_payload")
    return lake.count_table_rows(
        {name: df for name, df in tables.items() if name not in excluded_tables}
    )


def archive_silver_to_gold(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table_format: str = "orc",
) -> DataFrame:
    """Write silver, build the gold layer from that table alone, and return hourly gold totals."""
    folder = folder or make_unique_path(spark, "event-gold")
    layer_paths = f"{folder}/silver", f"{folder}/gold"
    silver_table = silver.events_table(spark, layer_paths[0], table_format)
    RunJournal(spark, f"{folder}/journal").once(
        f"silver-{table_format}",
        lambda: silver_table.overwrite(_build_silver(spark, data_dir)),
    )
    samples = read_input(spark, data_dir, "message_samples")
    return lake.compute_hourly_totals(
        lake.silver_to_gold(spark, *layer_paths, samples, table_format)
    )


def archive_silver_merge(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    second_run_from: datetime = SECOND_RUN_START,
) -> DataFrame:
    """Upsert the earlier and then the later batch into a table and return one row per event id."""
    table = merges.DeduplicatedEvents(
        spark, folder or make_unique_path(spark, "silver")
    )
    for batch in _split_into_runs(_read_events(spark, data_dir), second_run_from):
        table.merge(batch)
    return table.read()


def archive_gold_late_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    second_run_from: datetime = SECOND_RUN_START,
) -> DataFrame:
    """Build hourly counts from the earlier batch, apply the later one and return changed hours."""
    initial_events, new_events = map(
        silver.silver_events,
        _split_into_runs(_read_events(spark, data_dir), second_run_from),
    )
    table = gold.hourly_table(
        spark, folder or make_unique_path(spark, "gold"), "event_type_per_hour"
    )
    counts = gold.event_type_per_hour(
        initial_events.where(F.col("created_at").isNotNull())
    )
    load_id = f"from-{second_run_from:%Y-%m-%d-%H}"
    RunJournal(spark, f"{table.path}_builds").once(
        load_id, partial(table.overwrite, counts)
    )
    return merges.refresh_hourly_counts(table, new_events, load_id)


def user_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise events, pushes, commits, pull requests, repositories and active time per user."""
    return reports.compute_user_totals(_read_flat_events(spark, data_dir))


def push_size_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push count, share and cumulative share per day and number of commits."""
    return reports.compute_push_size_distribution(_read_flat_events(spark, data_dir))


def top_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repositories per day and event type."""
    return reports.rank_busiest_repositories(_read_flat_events(spark, data_dir))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 repository dimension so that each event joins to exactly one name."""
    return reports.build_repository_name_history(_read_flat_events(spark, data_dir))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each hourly file for null ids, invalid timestamps, late rows and redeliveries."""
    return reports.audit_files(_read_flat_events(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct users and repositories per hour, day and overall from stored sketches."""
    folder = folder or make_unique_path(spark, "gold")
    table = Table(spark, f"{folder}/hourly_summaries")
    summaries = table.store(
        estimates.build_hourly_summaries(_read_flat_events(spark, data_dir))
    )
    return estimates.estimate_active_per_period(summaries)


def approx_busiest_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter users and repositories to identify bots and skewed keys."""
    return estimates.find_heavy_hitters(_read_flat_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "archive_events")


def _read_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.flatten(_read_events(spark, data_dir))


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_events(_read_events(spark, data_dir))


def _materialise_aggregate(
    spark: SparkSession, data_dir: str, folder: str | None, name: str
) -> DataFrame:
    table = gold.hourly_table(spark, folder or make_unique_path(spark, "gold"), name)
    return table.store(gold.AGGREGATES[name](_build_silver(spark, data_dir)))


def _materialise_dimension(
    spark: SparkSession, data_dir: str, folder: str | None, name: str
) -> DataFrame:
    return star.write_dimension(
        _build_silver(spark, data_dir), name, folder or make_unique_path(spark, "star")
    )


def _split_into_runs(
    events: DataFrame, second_run_from: datetime
) -> tuple[DataFrame, DataFrame]:
    is_first_run = F.col("file_hour") < timestamp_literal(second_run_from)
    return events.where(is_first_run), events.where(~is_first_run)
