"""Merge amended filings and late-arriving files into the stored shipment tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import checkpoint
from cupel.operators.cleaning import CleaningRuleSet
from cupel.operators.ranking import first_per_key
from cupel.plans.shipping import gold
from cupel.plans.shipping.silver import (
    ARRIVAL_DATE_COLUMNS,
    RULES,
    SHIPMENT_KEY,
    YEAR_COLUMN,
)
from cupel.sinks.merge import recover_interrupted_rewrite, rewrite_partitions, upsert
from cupel.sinks.table import Table
from cupel.sources.schemas import INT, LONG, TEXT, TIMESTAMP, struct_type

STATUS_COLUMN = "record_status_indicator"
DELETED_STATUS = "Deleted"

_FILING_RULES = CleaningRuleSet(
    YEAR_COLUMN,
    replace(RULES.header.default, keep=(*RULES.header.default.keep, STATUS_COLUMN)),
)
_FILING_SCHEMA = struct_type(
    identifier=TEXT,
    identifier_year=INT,
    line_id=LONG,
    record_status_indicator=TEXT,
    **dict.fromkeys(ARRIVAL_DATE_COLUMNS, TIMESTAMP),
    home_year=INT,
)


def filings_table(spark: SparkSession, silver_folder: str) -> Table:
    """Return the table of each identifier's latest filing, partitioned by its first-seen year."""
    return Table(spark, f"{silver_folder}/filings", ("home_year",))


def merge_filings(table: Table, raw_headers: DataFrame, year: int) -> None:
    """Upsert one year's header filings, keeping the latest per identifier by year and line.

    Deletions are stored as tombstones, so replaying an older file cannot restore a deleted
    shipment.
    """
    filings = _FILING_RULES.clean(raw_headers.where(F.col(YEAR_COLUMN) == year))
    incoming = filings.withColumn("home_year", F.col(YEAR_COLUMN)).select(
        *_FILING_SCHEMA.names
    )
    upsert(table, incoming, keys=["identifier"], order=[YEAR_COLUMN, "line_id"])


def read_current_shipments(table: Table) -> DataFrame:
    """Read the stored shipments whose latest filing is not a deletion."""
    filings = table.read(_FILING_SCHEMA)
    return filings.where(~F.col(STATUS_COLUMN).eqNullSafe(DELETED_STATUS)).drop(
        "home_year"
    )


def merge_late_hazmat(table: Table, hazmat: DataFrame) -> DataFrame:
    """Merge late-arriving silver hazmat lines into the gold table and return the changes.

    Existing hazmat data is preserved because a shipment's first line takes precedence. The merge
    is therefore idempotent: replaying the same lines returns no changes and rewrites no files.
    """
    join_keys = ["identifier", gold.FILE_YEAR]
    incoming = first_per_key(hazmat, SHIPMENT_KEY, ["line_id"]).withColumnRenamed(
        YEAR_COLUMN, gold.FILE_YEAR
    )
    recover_interrupted_rewrite(table, gold.SCHEMA)
    incoming_partitions = table.partitions_of(
        hazmat.select(F.col(YEAR_COLUMN).alias(gold.FILE_YEAR))
    )
    existing = table.read_partitions(incoming_partitions, gold.SCHEMA).select(
        *join_keys, F.col("container_number").isNotNull().alias("has_hazmat")
    )
    change_type = F.when(F.col("has_hazmat").isNull(), "insert").otherwise("update")
    changes = checkpoint(
        incoming.join(existing, join_keys, "left")
        .where(~F.col("has_hazmat").eqNullSafe(True))
        .select(*join_keys, change_type.alias("change_type"), *gold.HAZMAT_COLUMNS)
    )

    hazmat_updates = changes.select(
        *join_keys, F.struct(*gold.HAZMAT_COLUMNS).alias("late")
    )
    merged = (
        table.read_partitions(table.partitions_of(changes), gold.SCHEMA)
        .join(hazmat_updates, join_keys, "full")
        .withColumns(
            {name: F.coalesce(f"late.{name}", name) for name in gold.HAZMAT_COLUMNS}
        )
    )
    rewrite_partitions(table, merged.select(*gold.SCHEMA.names))
    return changes
