"""Clean raw manifests into silver: select columns, parse types and drop rows with missing keys."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import parse_date_or_time
from cupel.operators.cleaning import CleaningRules, CleaningRuleSet
from cupel.sinks.table import Table
from cupel.sinks.yearly import truncate_years, overwrite_years
from cupel.sources.inputs import MANIFEST_TABLES, read_years

log = logging.getLogger(__name__)
T = TypeVar("T")

YEAR_COLUMN = "identifier_year"
SHIPMENT_KEY = ("identifier", YEAR_COLUMN)
CONTAINER_KEY = (*SHIPMENT_KEY, "container_number")
ARRIVAL_DATE_COLUMNS = ("estimated_arrival_date", "actual_arrival_date")
HAZMAT_DETAIL_COLUMNS = (
    "hazmat_code",
    "hazmat_class",
    "hazmat_code_qualifier",
    "hazmat_description",
)
EMPTY_PLACEHOLDER = "Empty"


class Manifests(NamedTuple, Generic[T]):
    """A tuple with one value for each of the three manifest tables."""

    header: T
    hazmat: T
    cargo: T


INPUT_NAMES = Manifests(*MANIFEST_TABLES)

_HEADER_RULES = CleaningRules(
    keep=("line_id", *SHIPMENT_KEY, *ARRIVAL_DATE_COLUMNS),
    required=("identifier",),
    parse=dict.fromkeys(ARRIVAL_DATE_COLUMNS, parse_date_or_time),
)
_HAZMAT_RULES = CleaningRules(
    keep=("line_id", *CONTAINER_KEY, *HAZMAT_DETAIL_COLUMNS),
    required=("identifier", "container_number"),
    fill=dict.fromkeys(HAZMAT_DETAIL_COLUMNS, EMPTY_PLACEHOLDER),
)
_CARGO_RULES = CleaningRules(
    keep=("line_id", *CONTAINER_KEY, "description_text"),
    required=("identifier", "container_number"),
)
_CARGO_RULE_OVERRIDES = {
    2018: replace(_CARGO_RULES, fill={"description_text": EMPTY_PLACEHOLDER}),
    2020: replace(
        _CARGO_RULES, keep=(*_CARGO_RULES.keep, "description_sequence_number")
    ),
}
RULES = Manifests(
    header=CleaningRuleSet(YEAR_COLUMN, _HEADER_RULES),
    hazmat=CleaningRuleSet(YEAR_COLUMN, _HAZMAT_RULES),
    cargo=CleaningRuleSet(YEAR_COLUMN, _CARGO_RULES, _CARGO_RULE_OVERRIDES),
)


@dataclass(frozen=True)
class CleaningReport:
    """Cleaning metrics: rows read, rows retained, and unparseable values in the retained rows."""

    n_raw: int
    n_kept: int
    n_unreadable: int


def read_manifest(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Read the raw 'header', 'hazmat' or 'cargo' table, optionally filtered to ``years``.

    A file missing a key column is rejected, since cleaning would otherwise drop all of its rows.
    """
    required_columns = getattr(RULES, table_name).default.required
    return read_years(
        spark, data_dir, getattr(INPUT_NAMES, table_name), years, required_columns
    )


def read_manifests(
    spark: SparkSession, data_dir: str, years: Collection[int] | None = None
) -> Manifests[DataFrame]:
    """Read all three raw tables; see ``read_manifest``."""
    return Manifests(
        *(read_manifest(spark, data_dir, name, years) for name in Manifests._fields)
    )


def clean(
    raw: Manifests[DataFrame], rules: Manifests[CleaningRuleSet] = RULES
) -> Manifests[DataFrame]:
    """Apply each table's cleaning rules and return the three silver tables."""
    return Manifests(*(rule_set.clean(df) for rule_set, df in zip(rules, raw)))


def write_silver(
    raw: DataFrame, rules: CleaningRuleSet, table: Table, years: Collection[int] = ()
) -> CleaningReport:
    """Clean ``raw`` and overwrite the year partitions present in it or listed in ``years``.

    Report metrics are observed during the write to avoid a second scan.
    """
    observation = Observation()
    is_accepted = F.col("accepted")
    n_unreadable = F.sum(F.when(is_accepted, F.col("n_unreadable")))
    observed = rules.judge(raw).observe(
        observation,
        F.count("*").alias("n_raw"),
        F.count_if(is_accepted).alias("n_kept"),
        F.coalesce(n_unreadable, F.lit(0)).alias("n_unreadable"),
        F.collect_set(rules.selector).alias("years"),
    )
    cleaned = observed.where(is_accepted).drop("accepted", "n_unreadable")
    written_years = overwrite_years(table, cleaned)
    metrics = dict(observation.get)
    truncate_years(
        table, cleaned.schema, {*years, *metrics.pop("years")} - written_years
    )
    report = CleaningReport(**metrics)
    log.info("Cleaned %s: %s", table.path, report)
    return report
