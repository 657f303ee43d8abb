"""Reconcile notifications against the object store. Neither report reads object bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import checkpoint
from cupel.functions.text import base_name
from cupel.operators.cleaning import all_not_null
from cupel.operators.joins import lookup_join
from cupel.plans.notices.envelopes import NOTICE_ORDER, OBJECT_COLUMNS


def look_up_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each message's object content type and status: 'found', 'missing' or 'unreadable'."""
    object_metadata = objects.select(
        *OBJECT_COLUMNS, "content_type", F.lit("found").alias("status")
    )
    joined = lookup_join(
        events.select("message_id", *OBJECT_COLUMNS).distinct(),
        object_metadata,
        OBJECT_COLUMNS,
    )
    unmatched_status = F.when(all_not_null(*OBJECT_COLUMNS), "missing").otherwise(
        "unreadable"
    )
    status = F.coalesce("status", unmatched_status).alias("status")
    return joined.select("message_id", *OBJECT_COLUMNS, status, "content_type")


def reconcile_feed(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the ``status`` and notification count of each stored or notified feed file.

    Ingestion is triggered by notifications and keyed by base name, so a file is lost if it has no
    notification ('unannounced') or is replaced by a file of the same name from another folder or
    bucket ('overwritten'). A notified file that is not in the object store is 'missing'. All other
    files are 'landed'.
    """
    notified = (
        events.where(all_not_null("object_key"))
        .groupBy(*OBJECT_COLUMNS)
        .agg(
            F.count_distinct("message_id").alias("n_notices"),
            F.max(F.struct(*NOTICE_ORDER)).alias("last_notice"),
        )
    )
    stored = objects.select(
        *OBJECT_COLUMNS, base_name(F.col("object_key")).alias("base_name")
    )
    files = checkpoint(stored.join(notified, list(OBJECT_COLUMNS), "full"))
    latest_per_name = files.groupBy("base_name").agg(
        F.max("last_notice").alias("winning_notice")
    )
    status = (
        F.when(F.col("base_name").isNull(), "missing")
        .when(F.col("last_notice").isNull(), "unannounced")
        .when(F.col("last_notice") == F.col("winning_notice"), "landed")
        .otherwise("overwritten")
    )
    joined = lookup_join(files, latest_per_name, ["base_name"]).fillna(0, ["n_notices"])
    return joined.select(*OBJECT_COLUMNS, status.alias("status"), "n_notices")
