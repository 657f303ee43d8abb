"""Hazmat delay reports and data quality audits for the manifest tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import parse_date_or_time, utc_date
from cupel.operators.joins import lookup_join
from cupel.operators.quantiles import exact_quantiles, value_counts
from cupel.operators.shaping import alias_columns, unpivot_records, union_with_label
from cupel.plans.shipping.gold import build_arrivals
from cupel.plans.shipping.silver import (
    ARRIVAL_DATE_COLUMNS,
    RULES,
    SHIPMENT_KEY,
    YEAR_COLUMN,
    Manifests,
)
from cupel.sources.inputs import MANIFEST_TABLES


def summarise_delay_by_month(header: DataFrame, hazmat: DataFrame) -> DataFrame:
    """Summarise delays of hazmat and non-hazmat shipments by estimated arrival month."""
    hazmat_keys = (
        hazmat.select(*SHIPMENT_KEY).distinct().withColumn("found", F.lit(True))
    )
    arrivals = build_arrivals(header).where(F.col("days_deviation").isNotNull())
    shipments = arrivals.join(hazmat_keys, list(SHIPMENT_KEY), "left").select(
        F.trunc(utc_date(F.col("estimated_arrival_date")), "month").alias("due_month"),
        F.col("found").isNotNull().alias("is_hazmat"),
        "days_deviation",
    )
    aggregations = {
        "n_shipments": F.sum("n"),
        "n_late": _count_where(F.col("value") > 0),
        "n_early": _count_where(F.col("value") < 0),
        "mean_days": _weighted_mean(),
    }
    return _summarise(
        shipments, ["due_month", "is_hazmat"], aggregations, {"median_days": 0.5}
    )


def summarise_delay_by_class(header: DataFrame, hazmat: DataFrame) -> DataFrame:
    """Summarise delays by year and hazard class. A shipment counts once in each of its classes."""
    classes = hazmat.select(*SHIPMENT_KEY, "hazmat_class").distinct()
    shipments = lookup_join(classes, build_arrivals(header), SHIPMENT_KEY)
    aggregations = {
        "n_shipments": F.sum("n"),
        "n_timed": _count_where(F.col("value").isNotNull()),
        "mean_days": _weighted_mean(),
        "max_days": F.max("value"),
    }
    keys = [YEAR_COLUMN, "hazmat_class"]
    summary = _summarise(shipments, keys, aggregations, {"p90_days": 0.9})
    return summary.select(
        *keys, "n_shipments", "n_timed", "mean_days", "p90_days", "max_days"
    )


def _summarise(
    shipments: DataFrame,
    keys: list[str],
    aggregations: Mapping[str, Column],
    quantiles: dict[str, float],
) -> DataFrame:
    """Compute aggregates and quantiles from shared value counts, so the manifests are read once."""
    counts = value_counts(shipments, keys, "days_deviation")
    aggregated = counts.groupBy(*keys).agg(*alias_columns(aggregations))
    return lookup_join(aggregated, exact_quantiles(counts, keys, quantiles), keys)


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _weighted_mean() -> Column:
    n_non_null = _count_where(F.col("value").isNotNull())
    return F.try_divide(F.sum(F.col("value") * F.col("n")), n_non_null)


def audit_dates(raw_headers: DataFrame, max_year_diff: int = 1) -> DataFrame:
    """Count missing, unparseable and implausible dates per year and arrival date column.

    A date is implausible if its year differs from the file year by more than ``max_year_diff``.
    Such typos still parse, so they skew any mean delay that includes them.
    """
    dates = unpivot_records(
        {"column_name": F.lit(name), "text": name} for name in ARRIVAL_DATE_COLUMNS
    )
    text, parsed = F.col("text"), F.col("parsed")
    year_diff = F.abs(F.year(utc_date(parsed)) - F.col(YEAR_COLUMN).cast("long"))
    return (
        raw_headers.where(RULES.header.accepts())
        .select(YEAR_COLUMN, dates)
        .withColumn("parsed", parse_date_or_time(text))
        .groupBy(YEAR_COLUMN, "column_name")
        .agg(
            F.count("*").alias("n_filings"),
            F.count_if(text.isNull()).alias("n_missing"),
            (F.count(text) - F.count(parsed)).alias("n_unreadable"),
            F.count_if(year_diff > max_year_diff).alias("n_implausible"),
        )
    )


def compute_join_coverage(silver: Manifests[DataFrame]) -> DataFrame:
    """Count shipments and lines per year, grouped by which tables contain the shipment."""
    tables = {name: df.select(*SHIPMENT_KEY) for name, df in silver._asdict().items()}
    lines_per_table = (
        F.count_if(F.col("table") == name).alias(name) for name in tables
    )
    shipments = (
        union_with_label(tables, "table").groupBy(*SHIPMENT_KEY).agg(*lines_per_table)
    )
    return shipments.groupBy(
        YEAR_COLUMN, *((F.col(name) > 0).alias(f"in_{name}") for name in tables)
    ).agg(
        F.count("*").alias("n_shipments"),
        *(F.sum(name).alias(f"n_{name}_rows") for name in tables),
    )


def audit_dedupe_losses(raw: Manifests[DataFrame]) -> DataFrame:
    """For each multi-line shipment, count dropped lines that duplicate or conflict with the first.

    The comparison uses the raw values of the columns that silver retains for every year.
    """
    line_key = ("line_id", *SHIPMENT_KEY)
    tables = {}
    for name, df, rules in zip(MANIFEST_TABLES, raw, RULES):
        content = F.array(
            *(column for column in rules.default.keep if column not in line_key)
        )
        tables[name] = df.where(rules.accepts()).select(
            *line_key, content.alias("content")
        )

    keys = ["table_name", *SHIPMENT_KEY]
    variants = (
        union_with_label(tables, "table_name")
        .groupBy(*keys, "content")
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("n"))
    )
    n_matching_first = F.min_by("n", "line_id")
    dropped_counts = variants.groupBy(*keys).agg(
        F.min("line_id").alias("kept_line_id"),
        (n_matching_first - 1).alias("n_repeats"),
        (F.sum("n") - n_matching_first).alias("n_conflicts"),
    )
    return dropped_counts.where(F.col("n_repeats") + F.col("n_conflicts") > 0)
