"""Batch jobs for notifications, each taking a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.notices import envelopes, reports
from cupel.sources.inputs import read_input


def object_event_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object-created events with the decoded key and the object's content type, if found."""
    events = envelopes.parse_s3_events(read_input(spark, data_dir, "notifications"))
    return reports.look_up_objects(events, read_input(spark, data_dir, "feed_objects"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored or notified feed file reaches bronze and, if not, why."""
    events = envelopes.parse_feed_events(read_input(spark, data_dir, "notifications"))
    return reports.reconcile_feed(events, read_input(spark, data_dir, "feed_objects"))
