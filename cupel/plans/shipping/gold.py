"""Build shipment-level and container-level gold tables from the silver manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import days_between
from cupel.operators.joins import full_outer_first, lookup_join
from cupel.operators.shaping import convert_column_case, union_with_label
from cupel.plans.shipping.silver import (
    ARRIVAL_DATE_COLUMNS,
    CONTAINER_KEY,
    HAZMAT_DETAIL_COLUMNS,
    SHIPMENT_KEY,
    YEAR_COLUMN,
    Manifests,
)
from cupel.sources.schemas import DOUBLE, INT, TEXT, TIMESTAMP, struct_type

FILE_YEAR = "file_year"
HAZMAT_COLUMNS = ("container_number", *HAZMAT_DETAIL_COLUMNS)
SCHEMA = struct_type(
    identifier=TEXT,
    file_year=INT,
    identifier_year=DOUBLE,
    **dict.fromkeys(ARRIVAL_DATE_COLUMNS, TIMESTAMP),
    **dict.fromkeys(HAZMAT_COLUMNS, TEXT),
    description_text=TEXT,
    days_deviation=DOUBLE,
)


def build_shipments(silver: Manifests[DataFrame]) -> DataFrame:
    """Return one row per shipment by full outer joining its first line from each table.

    Each column has one source table and is null if the shipment is missing from it:
    ``identifier_year`` and the dates come from header, the container from hazmat, and the
    description from cargo. ``file_year`` is never null. Silver column names are case-insensitive.
    """
    header, hazmat, cargo = (convert_column_case(df, str.lower) for df in silver)
    line_key = (*SHIPMENT_KEY, "line_id")
    tables = {
        "header": header.select(*line_key, *ARRIVAL_DATE_COLUMNS),
        "hazmat": hazmat.select(*line_key, *HAZMAT_COLUMNS),
        "cargo": cargo.select(*line_key, "description_text"),
    }
    dates = [F.col(f"header.{name}") for name in ARRIVAL_DATE_COLUMNS]
    return full_outer_first(tables, SHIPMENT_KEY, "line_id").select(
        "identifier",
        F.col(YEAR_COLUMN).alias(FILE_YEAR),
        F.when(F.col("header").isNotNull(), F.col(YEAR_COLUMN).cast("double")).alias(
            YEAR_COLUMN
        ),
        *dates,
        *(f"hazmat.{name}" for name in HAZMAT_COLUMNS),
        "cargo.description_text",
        days_between(*dates).alias("days_deviation"),
    )


def build_arrivals(header: DataFrame) -> DataFrame:
    """Return the estimated arrival and ``days_deviation`` of each shipment's first silver header."""
    deviation = days_between(*map(F.col, ARRIVAL_DATE_COLUMNS))
    return header.groupBy(*SHIPMENT_KEY).agg(
        F.min_by("estimated_arrival_date", "line_id").alias("estimated_arrival_date"),
        F.min_by(deviation, "line_id").alias("days_deviation"),
    )


def build_containers(silver: Manifests[DataFrame]) -> DataFrame:
    """Return one row per shipment and container, with all cargo descriptions and hazard classes.

    Unlike ``build_shipments``, which keeps one line per table, this aggregates every line. Values
    are deduplicated before the shuffle, so the cost per container is bounded by its output arrays.
    """
    tables = {
        "cargo": silver.cargo.select(*CONTAINER_KEY, "description_text"),
        "hazmat": silver.hazmat.select(*CONTAINER_KEY, "hazmat_class"),
    }
    contents = (
        union_with_label(tables, "table")
        .groupBy(*CONTAINER_KEY)
        .agg(
            *(
                F.count_if(F.col("table") == name).alias(f"n_{name}_lines")
                for name in tables
            ),
            F.sort_array(F.collect_set("description_text")).alias("descriptions"),
            F.sort_array(F.collect_set("hazmat_class")).alias("hazmat_classes"),
        )
    )
    deviations = build_arrivals(silver.header).select(*SHIPMENT_KEY, "days_deviation")
    return lookup_join(contents, deviations, SHIPMENT_KEY)
