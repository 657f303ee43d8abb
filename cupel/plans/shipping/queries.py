"""Manifest jobs, each taking a Spark session and a data directory.

Jobs that persist tables write them to ``folder`` (default: a new directory under
``spark.checkpoint.dir``) and return the written data. Reruns are idempotent. ``warehouse``
defaults to the one configured on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.execution import make_unique_path
from cupel.operators import profiling
from cupel.operators.shaping import union_with_label
from cupel.plans.shipping import gold, lake, merges, reports
from cupel.plans.shipping.silver import (
    RULES,
    YEAR_COLUMN,
    Manifests,
    clean,
    read_manifest,
    read_manifests,
    write_silver,
)
from cupel.sinks.warehouse import Warehouse, get_configured_warehouse
from cupel.sinks.yearly import overwrite_years
from cupel.sources.inputs import MANIFEST_TABLES, read_input, read_without_schema

PREVIEW_LINES = 100


def ship_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw manifest column: its data type and number of populated rows per year."""
    profiles = {
        name: profiling.column_fill(
            read_without_schema(spark, data_dir, name).drop("line_id"), [YEAR_COLUMN]
        )
        for name in MANIFEST_TABLES
    }
    return union_with_label(profiles, "table_name")


def approx_ship_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to distinguish keys from constants."""
    profiles = {
        name: profiling.estimate_column_cardinality(
            read_without_schema(spark, data_dir, name).drop("line_id")
        )
        for name in MANIFEST_TABLES
    }
    return union_with_label(profiles, "table_name")


def ship_header_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly summary statistics for raw header quantities, weights and measurements."""
    return profiling.describe(
        read_input(spark, data_dir, "ship_headers").drop("line_id"), [YEAR_COLUMN]
    )


def hazmat_sorted_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 lines of each year's hazmat file, sorted by contact."""
    hazmat = read_input(spark, data_dir, "ship_hazmat")
    preview = profiling.build_sorted_preview(
        hazmat, [YEAR_COLUMN], "line_id", "hazmat_contact", PREVIEW_LINES
    )
    return preview.select(
        YEAR_COLUMN,
        "preview_rank",
        "line_id",
        "identifier",
        "container_number",
        "hazmat_code",
        "hazmat_class",
        "hazmat_contact",
        "hazmat_description",
    )


def ship_header_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build silver headers from filings with an identifier, parsing arrival dates as timestamps."""
    return _materialise_silver(spark, data_dir, folder, "header")


def ship_hazmat_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build silver hazmat from lines with a container, filling missing details with 'Empty'."""
    return _materialise_silver(spark, data_dir, folder, "hazmat")


def ship_cargo_silver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build one silver cargo table for all years, applying year-specific cleaning rules."""
    return _materialise_silver(spark, data_dir, folder, "cargo")


def ship_gold(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Gold shipments: header, hazardous material and cargo in one row, with the days of delay."""
    target = lake.gold_table(spark, folder or make_unique_path(spark, "gold"))
    overwrite_years(target, gold.build_shipments(_build_silver(spark, data_dir)))
    return target.read(gold.SCHEMA)


def ship_container_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold containers with all raw descriptions and hazard classes, plus shipment delay."""
    raw = read_manifests(spark, data_dir)
    without_placeholders = Manifests(
        header=RULES.header.clean(raw.header),
        hazmat=raw.hazmat.where(RULES.hazmat.accepts()),
        cargo=raw.cargo.where(RULES.cargo.accepts()),
    )
    return gold.build_containers(without_placeholders)


def ship_header_warehouse(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the cleaned headers into the warehouse's ``header`` table, and return its rows."""
    folder = folder or make_unique_path(spark, "header-load")
    silver = RULES.header.clean(read_manifest(spark, data_dir, "header"))
    headers = lake.build_warehouse_headers(silver)
    warehouse = warehouse or get_configured_warehouse(spark, f"{folder}/warehouse")
    years = lake.publish(
        headers, f"{folder}/titled_header", warehouse, lake.HEADER_TABLE
    )
    return warehouse.read(lake.HEADER_TABLE, years)


def ship_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the gold shipments for all years into the warehouse, and return control totals."""
    folder = folder or make_unique_path(spark, "shipment-load")
    shipments = gold.build_shipments(_build_silver(spark, data_dir))
    warehouse = warehouse or get_configured_warehouse(spark, f"{folder}/warehouse")
    lake.publish(shipments, f"{folder}/shipments", warehouse, lake.SHIPMENT_TABLE)
    return lake.compute_control_totals(warehouse)


def ship_lake_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the raw-to-warehouse pipeline for all years, and return row counts for each layer."""
    folder = folder or make_unique_path(spark, "manifest-lake")
    warehouse = warehouse or get_configured_warehouse(spark, f"{folder}/warehouse")
    return lake.run_lake(
        spark, data_dir, f"{folder}/silver", f"{folder}/gold", warehouse
    )


def ship_header_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each year's filings, amendments and deletions, and return the current shipments."""
    headers = read_manifest(spark, data_dir, "header")
    table = merges.filings_table(spark, folder or make_unique_path(spark, "silver"))
    for (year,) in sorted(headers.select(YEAR_COLUMN).distinct().collect()):
        merges.merge_filings(table, headers, year)
    return merges.read_current_shipments(table)


def ship_gold_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build gold without hazmat, merge hazmat as late-arriving data, and return the changed rows."""
    silver = _build_silver(spark, data_dir)
    target = lake.gold_table(spark, folder or make_unique_path(spark, "gold"))
    overwrite_years(
        target,
        gold.build_shipments(silver._replace(hazmat=silver.hazmat.where("false"))),
    )
    return merges.merge_late_hazmat(target, silver.hazmat)


def hazmat_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival delays of hazmat and non-hazmat shipments by month."""
    return reports.summarise_delay_by_month(*_clean_header_and_hazmat(spark, data_dir))


def hazmat_class_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, 90th percentile and maximum delay per year and hazard class."""
    return reports.summarise_delay_by_class(*_clean_header_and_hazmat(spark, data_dir))


def ship_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and implausible arrival dates per year."""
    return reports.audit_dates(read_input(spark, data_dir, "ship_headers"))


def ship_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments present in all three tables and those missing from each."""
    return reports.compute_join_coverage(_build_silver(spark, data_dir))


def ship_dedupe_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and conflicting lines dropped when gold deduplicates by shipment."""
    return reports.audit_dedupe_losses(read_manifests(spark, data_dir))


def _build_silver(spark: SparkSession, data_dir: str) -> Manifests[DataFrame]:
    return clean(read_manifests(spark, data_dir))


def _clean_header_and_hazmat(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        RULES.header.clean(read_manifest(spark, data_dir, "header")),
        RULES.hazmat.clean(read_manifest(spark, data_dir, "hazmat")),
    )


def _materialise_silver(
    spark: SparkSession, data_dir: str, folder: str | None, name: str
) -> DataFrame:
    raw = read_manifest(spark, data_dir, name)
    rules = getattr(RULES, name)
    target = lake.silver_table(spark, folder or make_unique_path(spark, "silver"), name)
    write_silver(raw, rules, target)
    return target.read(rules.clean(raw).schema)
