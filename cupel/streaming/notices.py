"""Notification-driven jobs that ingest files, forward alerts and refresh gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import run_concurrently, scratch
from cupel.functions.text import base_name
from cupel.functions.times import from_micros, utc_date
from cupel.operators.joins import lookup_join
from cupel.operators.pruning import build_key_range_filter
from cupel.operators.ranking import last_per_key
from cupel.plans.air import lake, silver
from cupel.plans.air.readings import Period
from cupel.plans.notices import envelopes
from cupel.plans.notices.envelopes import NOTICE_ORDER, OBJECT_COLUMNS
from cupel.sinks.merge import append_missing, upsert
from cupel.sinks.table import FileLayout, Table
from cupel.sources.inputs import read_input
from cupel.sources.schemas import INT, TEXT, TIMESTAMP, struct_type
from cupel.streaming.job import (
    StreamJob,
    append_batch,
    batch_table,
    start_foreach_batch,
)

_LANDED_FILE_SCHEMA = struct_type(
    base_name=TEXT, bucket_name=TEXT, object_key=TEXT, body=TEXT
)
_LANDED_NOTIFICATION_SCHEMA = struct_type(
    base_name=TEXT,
    bucket_name=TEXT,
    object_key=TEXT,
    published_at=TIMESTAMP,
    message_id=TEXT,
    batch=INT,
)


def land_feed(
    notifications: DataFrame, store_folder: str, folder: str, every: str | None = None
) -> StreamJob:
    """Ingest the ``feed_objects`` referenced by notifications into bronze, upserting by base name.

    Storing objects as table rows avoids creating millions of small files. The latest notification
    for a base name takes precedence. Each name stays in the partition of the batch that first
    ingested it, and later batches rewrite only the partitions whose names they update.
    Notifications that match no existing object are quarantined in ``notices/outcome=set_aside``.
    """
    spark = notifications.sparkSession
    bronze = batch_table(spark, f"{folder}/bronze")
    notification_log = batch_table(spark, f"{folder}/notices", "outcome")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        all_objects = read_input(spark, store_folder, "feed_objects")
        objects = all_objects.where(build_key_range_filter(batch_df, "object_key"))
        object_names = objects.select(
            *OBJECT_COLUMNS, base_name(F.col("object_key")).alias("base_name")
        )
        outcome = F.when(F.col("base_name").isNull(), "set_aside").otherwise("landed")
        joined_df = lookup_join(batch_df, object_names, OBJECT_COLUMNS).withColumn(
            "outcome", outcome
        )
        append_batch(notification_log, joined_df, batch_id)

        # Deduplicate first so that bodies are fetched only for each name's latest notification.
        matched_df = notification_log.read_partitions(
            [("landed", str(batch_id))], _LANDED_NOTIFICATION_SCHEMA
        )
        latest_df = last_per_key(matched_df, ["base_name"], NOTICE_ORDER)
        files = latest_df.join(
            objects.select(*OBJECT_COLUMNS, "body"), list(OBJECT_COLUMNS)
        )
        with scratch(spark, "bodies") as materialize:
            upsert(bronze, materialize(files), ["base_name"], NOTICE_ORDER)

    def read_output() -> DataFrame:
        notification_count = F.count_distinct("message_id").alias("n_notices")
        landed_df = notification_log.read_partitions(
            [("landed",)], _LANDED_NOTIFICATION_SCHEMA
        )
        return bronze.read(_LANDED_FILE_SCHEMA).join(
            landed_df.groupBy("base_name").agg(notification_count), "base_name"
        )

    return StreamJob(
        [
            start_foreach_batch(
                envelopes.parse_feed_events(notifications), folder, process_batch, every
            )
        ],
        read_output,
    )


def feed_to_gold(
    notifications: DataFrame,
    store_folder: str,
    bronze_folder: str,
    silver_folder: str,
    gold_folder: str,
    period: Period,
    table_format: str = "parquet",
) -> DataFrame:
    """Ingest files for all available notifications, rebuild silver and gold, and return the facts.

    Silver is rebuilt from all of bronze because a later notification can replace an ingested file,
    and a station's readings for one hour can span several files. Ingestion resumes from its
    checkpoint and the other layers are overwritten, so the job is safe to rerun or restart.
    """
    bronze_df = land_feed(notifications, store_folder, bronze_folder).finish()
    readings = silver.write_silver(bronze_df, silver_folder, table_format=table_format)
    return lake.rebuild_gold(readings, gold_folder, period, table_format)


def forward_alerts(
    notifications: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Append deduplicated alerts to the ``outgoing`` table and quarantine unparseable ones.

    Redelivered messages keep their publish time, so deduplication checks only that day's partition.
    """
    spark = notifications.sparkSession
    outgoing = Table(spark, f"{folder}/outgoing", ("day",))
    quarantine = batch_table(spark, f"{folder}/set_aside", layout=FileLayout.BALANCED)
    alerts = envelopes.parse_alerts(notifications)
    output_columns = ("message_id", "subject", "is_json", "message")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("message").isNotNull()
        day = utc_date(F.col("published_at")).alias("day")
        valid_df = batch_df.where(is_valid).select(*output_columns, day)
        invalid_df = batch_df.where(~is_valid).select(*notifications.columns)
        run_concurrently(
            spark,
            lambda: append_missing(outgoing, valid_df, ["message_id"]),
            lambda: append_batch(quarantine, invalid_df, batch_id),
        )

    schema = alerts.select(*output_columns).schema
    return StreamJob(
        [start_foreach_batch(alerts, folder, process_batch, every)],
        lambda: outgoing.read(schema),
    )


def refresh_when_notified(
    notifications: DataFrame, silver_folder: str, folder: str, every: str | None = None
) -> StreamJob:
    """Append to gold on object-created notifications for keys under ``air/`` or ``weather/``.

    ``notifications`` has ``message_id``, ``published_at`` and the object store's ``envelope``. Each
    batch triggers one incremental load per source it references, covering the files that had
    arrived when the latest of these notifications was published. Loaded files are tracked in a log,
    so a lost or late notification only delays a file, and a duplicate never reloads it.

    The output table lists every object that was referenced by a notification or loaded. Its
    ``status`` is 'loaded' (``run`` identifies the source's load), 'not_found' if no load has found
    a matching silver file, or 'not_silver' if its key is outside the silver prefixes.
    """
    spark = notifications.sparkSession
    gold_folder = f"{folder}/gold"
    notification_log = batch_table(spark, f"{folder}/announced")
    key_prefix = F.substring_index("object_key", "/", 1)
    source = F.when(key_prefix.isin(*lake.SOURCES), key_prefix)
    events = envelopes.extract_created_objects(notifications).select(
        "message_id", "published_at", "object_key"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_published_micros = F.when(
            source.isNotNull(), F.unix_micros("published_at")
        )
        metric_exprs = {
            "newest": F.max(silver_published_micros),
            "sources": F.collect_set(source),
        }
        metrics = append_batch(notification_log, batch_df, batch_id, **metric_exprs)
        if metrics["sources"]:
            cutoff = from_micros(metrics["newest"])
            lake.run_increment(
                spark, silver_folder, gold_folder, cutoff, sources=metrics["sources"]
            )

    def read_output() -> DataFrame:
        prefix = F.concat("source", F.lit("/"))
        file = F.col("source_file")
        key = F.when(file.startswith(prefix), file).otherwise(F.concat(prefix, file))
        loaded_files = lake.read_loaded_files(spark, gold_folder).select(
            key.alias("object_key"), F.col("load").alias("run"), "modified_at", "n_rows"
        )
        valid_df = notification_log.read(events.schema).where(
            F.col("object_key").isNotNull()
        )
        notification_stats = valid_df.groupBy("object_key").agg(
            F.min("published_at").alias("announced_at"),
            F.count_distinct("message_id").alias("n_notices"),
        )
        status = (
            F.when(F.col("run").isNotNull(), "loaded")
            .when(source.isNotNull(), "not_found")
            .otherwise("not_silver")
        )
        objects = loaded_files.join(notification_stats, "object_key", "full").fillna(
            0, ["n_notices"]
        )
        return objects.select(source.alias("source"), status.alias("status"), "*")

    return StreamJob(
        [start_foreach_batch(events, folder, process_batch, every, cache=False)],
        read_output,
    )
