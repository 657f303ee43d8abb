"""Parse raw JSON lines into typed events and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import repartition_small_input
from cupel.functions.json_walk import extract_json_path_types
from cupel.operators.json_documents import parse_objects
from cupel.sinks.quarantine import QuarantineSplit, QuarantineStore
from cupel.sources.schemas import EVENT, LONG, TEXT, TIMESTAMP, struct_type

_PARSED_LINE_SCHEMA = struct_type(
    line_id=LONG, file_hour=TIMESTAMP, raw_line=TEXT, event=EVENT
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into an ``event`` struct, or null if the line is not a JSON object.

    The full event schema is explicit, so payload fields exist even for event types a file lacks.
    """
    return parse_objects(lines, "raw_line", EVENT, "event")


def parsed_lines_table(spark: SparkSession, silver_folder: str) -> QuarantineStore:
    """Return the store for typed events and quarantined lines."""
    return QuarantineStore(spark, f"{silver_folder}/parsed_lines")


def ingest(lines: DataFrame, table: QuarantineStore) -> None:
    """Write each line with its id and file hour, as a typed event or as raw text if malformed."""
    is_event = F.col("event").isNotNull()
    parsed = parse_lines(repartition_small_input(lines))
    table.overwrite(
        parsed.withColumn("raw_line", F.when(~is_event, F.col("raw_line"))), is_event
    )


def read_ingested(table: QuarantineStore) -> QuarantineSplit:
    """Read the events and quarantined lines written by ``ingest``."""
    events, quarantined = table.read(_PARSED_LINE_SCHEMA)
    return QuarantineSplit(
        events.select("line_id", "event.*", "file_hour"), quarantined.drop("event")
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Count the lines containing each JSON ``path`` and value type (``kind``), at any depth.

    Unlike schema inference, this reads every line and exposes type conflicts. There are few
    distinct JSON structures, so lines are counted per structure and only those are exploded.
    """
    structure_counts = (
        repartition_small_input(lines)
        .groupBy(extract_json_path_types(F.col("raw_line")).alias("shape"))
        .count()
    )
    field = F.explode(F.from_json("shape", "array<array<string>>")).alias("field")
    return (
        structure_counts.select(field, "count")
        .groupBy(F.col("field")[0].alias("path"), F.col("field")[1].alias("kind"))
        .agg(F.sum("count").alias("n_lines"))
    )
