"""Parse notification envelopes from the store, feed and alert channels, in batch or streaming.

Only the first record of each envelope is used. Malformed input yields nulls and never raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cupel.functions.json_walk import indent_json
from cupel.functions.text import decode_key
from cupel.operators.cleaning import MISSING_TEXT, all_not_null
from cupel.operators.json_documents import parse_strings
from cupel.sources.schemas import TEXT, struct_type

OBJECT_COLUMNS = ("bucket_name", "object_key")
# When notifications land files with the same name, the latest by these columns takes precedence.
NOTICE_ORDER = ("published_at", "message_id")

# Schemas of the fields read from S3 and SNS event records.
_S3_RECORD_SCHEMA = struct_type(
    s3=struct_type(bucket=struct_type(name=TEXT), object=struct_type(key=TEXT))
)
_SNS_RECORD_SCHEMA = struct_type(Sns=struct_type(Subject=TEXT, Message=TEXT))
_ALERT_TYPE_FIELD = "detail-type"


def parse_s3_events(notifications: DataFrame) -> DataFrame:
    """Return direct S3 notifications with their bucket name and object key."""
    return extract_created_objects(notifications.where(F.col("channel") == "store"))


def extract_created_objects(notifications: DataFrame) -> DataFrame:
    """Add the bucket name and URL-decoded object key from each S3 ``envelope``."""
    events = _with_s3_object(notifications, "envelope")
    return events.withColumn("object_key", decode_key(F.col("object_key")))


def parse_feed_events(notifications: DataFrame) -> DataFrame:
    """Parse the bucket and key from the feed's SNS-wrapped events. Keys are not URL-encoded."""
    feed = notifications.where(F.col("channel") == "feed")
    unwrapped = _extract_first_record(
        feed, "envelope", _SNS_RECORD_SCHEMA, relayed="Sns.Message"
    )
    return _with_s3_object(unwrapped, "relayed").drop("relayed")


def parse_alerts(notifications: DataFrame) -> DataFrame:
    """Return alerts with a non-null ``subject`` and a formatted ``message`` (null if missing).

    JSON messages are pretty-printed, and their alert type overrides the envelope's subject.
    """
    alerts = notifications.where(F.col("channel") == "alert")
    field_paths = {"given": "Sns.Subject", "text": "Sns.Message"}
    unwrapped = _extract_first_record(
        alerts, "envelope", _SNS_RECORD_SCHEMA, **field_paths
    )
    parsed = parse_strings(
        unwrapped, "text", struct_type(**{_ALERT_TYPE_FIELD: TEXT}), "body"
    )
    alert_type = F.col("body")[_ALERT_TYPE_FIELD]
    return parsed.withColumn("indented", indent_json(F.col("text"))).select(
        *notifications.columns,
        F.coalesce(alert_type, "given", F.lit(MISSING_TEXT)).alias("subject"),
        F.col("indented").isNotNull().alias("is_json"),
        F.coalesce("indented", "text").alias("message"),
    )


def _with_s3_object(df: DataFrame, json_column: str) -> DataFrame:
    """Add the S3 bucket name and object key, setting both to null if either is missing."""
    object_fields = {
        name: F.when(all_not_null(*OBJECT_COLUMNS), F.col(name))
        for name in OBJECT_COLUMNS
    }
    field_paths = {"bucket_name": "s3.bucket.name", "object_key": "s3.object.key"}
    return _extract_first_record(
        df, json_column, _S3_RECORD_SCHEMA, **field_paths
    ).withColumns(object_fields)


def _extract_first_record(
    df: DataFrame, envelope: str, kind: StructType, /, **field_paths: str
) -> DataFrame:
    parsed = parse_strings(
        df, envelope, struct_type(Records=ArrayType(kind)), "_envelope"
    )
    first_records = parsed.withColumn("_envelope", F.get("_envelope.Records", 0))
    fields = {name: F.col(f"_envelope.{path}") for name, path in field_paths.items()}
    return first_records.withColumns(fields).drop("_envelope")
