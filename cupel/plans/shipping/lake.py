"""Pipeline that loads raw manifests through the silver and gold layers into the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import checkpoint, run_concurrently
from cupel.operators.cleaning import CleaningRuleSet
from cupel.operators.shaping import (
    create_empty_df,
    convert_column_case,
    union_with_label,
    union_widening,
)
from cupel.plans.shipping import gold
from cupel.plans.shipping.silver import (
    INPUT_NAMES,
    RULES,
    YEAR_COLUMN,
    Manifests,
    clean,
    read_manifests,
    write_silver,
)
from cupel.sinks.journal import RunJournal
from cupel.sinks.table import Table
from cupel.sinks.warehouse import Warehouse, WarehouseTable
from cupel.sinks.yearly import overwrite_years, yearly_table
from cupel.sources.schemas import INPUTS, INT, TEXT, TIMESTAMP, struct_type

HEADER_TABLE = WarehouseTable(
    name="header",
    schema=struct_type(
        Identifier=TEXT,
        Identifier_Year=INT,
        Estimated_Arrival_Date=TIMESTAMP,
        Actual_Arrival_Date=TIMESTAMP,
    ),
    slice_column="Identifier_Year",
    time_column="Estimated_Arrival_Date",
)
SHIPMENT_TABLE = WarehouseTable(
    "shipment", gold.SCHEMA, gold.FILE_YEAR, "estimated_arrival_date"
)


def silver_table(
    spark: SparkSession, silver_folder: str, table_name: str, table_format: str = "csv"
) -> Table:
    """Return a handle to the 'header', 'hazmat' or 'cargo' silver table."""
    return yearly_table(
        spark, f"{silver_folder}/{table_name}", YEAR_COLUMN, table_format
    )


def gold_table(
    spark: SparkSession, gold_folder: str, table_format: str = "csv"
) -> Table:
    """Return a handle to the gold shipments table."""
    return yearly_table(spark, f"{gold_folder}/shipments", gold.FILE_YEAR, table_format)


def silver_to_gold(
    spark: SparkSession, silver_folder: str, gold_folder: str, table_format: str = "csv"
) -> DataFrame:
    """Build, write and return the gold shipments using only the three stored silver tables."""
    tables = [
        silver_table(spark, silver_folder, name, table_format)
        for name in Manifests._fields
    ]
    if not any(table.exists() for table in tables):
        raise FileNotFoundError(f"{silver_folder} holds no silver manifests")
    empty_silver = clean(
        Manifests(*(create_empty_df(spark, INPUTS[name]) for name in INPUT_NAMES))
    )
    silver = Manifests(
        *(table.read(df.schema) for table, df in zip(tables, empty_silver))
    )
    target = gold_table(spark, gold_folder, table_format)
    overwrite_years(target, gold.build_shipments(silver))
    return target.read(gold.SCHEMA)


def publish(
    df: DataFrame, path: str, warehouse: Warehouse, table: WarehouseTable
) -> set[int]:
    """Stage ``df`` as CSV partitioned by year, load it into the warehouse and return the years."""
    staging_table = yearly_table(df.sparkSession, path, table.slice_column)
    years = overwrite_years(staging_table, df)
    warehouse.load(staging_table.read(table.schema), table, years)
    return years


def build_warehouse_headers(silver_header: DataFrame) -> DataFrame:
    """Drop ``line_id`` and title-case the column names to match the warehouse schema."""
    return convert_column_case(silver_header.drop("line_id"), str.title)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute yearly control totals for reconciling the loaded shipments with their source."""
    counts = {
        "n_shipments": ("COUNT", "identifier"),
        "n_with_header": ("COUNT", YEAR_COLUMN),
        "n_with_hazmat": ("COUNT", "container_number"),
        "n_with_deviation": ("COUNT", "days_deviation"),
    }
    sums = {"sum_days_deviation": ("SUM", "days_deviation")}
    totals = warehouse.totals(SHIPMENT_TABLE, counts | sums)
    return totals.withColumns({name: F.col(name).cast("long") for name in counts})


def run_lake(
    spark: SparkSession,
    raw_folder: str,
    silver_folder: str,
    gold_folder: str,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    rules: Manifests[CleaningRuleSet] = RULES,
    journal_folder: str | None = None,
    table_format: str = "csv",
) -> DataFrame:
    """Clean, join and load the manifests for ``years`` (default: all years in the raw tables).

    Each layer reads the previous layer's files and overwrites only these years, so the run is
    idempotent and can be restarted at any point. If ``journal_folder`` is set, a restart skips
    completed steps. Returns row counts per year and dataset.
    """
    journal = RunJournal(spark, journal_folder)
    raw = read_manifests(spark, raw_folder, years)
    raw_counts = checkpoint(_count_by_year(_layer_datasets("raw", raw)))
    if years is None:
        years = [
            year for (year,) in raw_counts.select(gold.FILE_YEAR).distinct().collect()
        ]

    def filter_years(df: DataFrame, year_column: str) -> DataFrame:
        return df.where(F.col(year_column).isin(*years))

    def materialise_silver(
        name: str, df: DataFrame, rule_set: CleaningRuleSet
    ) -> DataFrame:
        target = silver_table(spark, silver_folder, name, table_format)
        journal.once(
            f"silver_{name}", lambda: write_silver(df, rule_set, target, years)
        )
        return filter_years(target.read(rule_set.clean(df).schema), YEAR_COLUMN)

    silver_tasks = (
        partial(materialise_silver, *args) for args in zip(raw._fields, raw, rules)
    )
    silver = Manifests(*run_concurrently(spark, *silver_tasks))

    gold_target = gold_table(spark, gold_folder, table_format)
    journal.once(
        "gold",
        lambda: overwrite_years(gold_target, gold.build_shipments(silver), years),
    )
    shipments = filter_years(gold_target.read(gold.SCHEMA), gold.FILE_YEAR)

    journal.once("warehouse", lambda: warehouse.load(shipments, SHIPMENT_TABLE, years))
    warehouse_counts = warehouse.totals(
        SHIPMENT_TABLE, {"count": ("COUNT", gold.FILE_YEAR)}
    )

    output_datasets = {**_layer_datasets("silver", silver), "gold": shipments}
    counts = [
        raw_counts,
        _count_by_year(output_datasets),
        filter_years(warehouse_counts, gold.FILE_YEAR).withColumn(
            "dataset", F.lit("warehouse")
        ),
        _zero_counts(
            spark, years, [*_layer_datasets("raw", raw), *output_datasets, "warehouse"]
        ),
    ]
    grouped_counts = union_widening(counts).groupBy(gold.FILE_YEAR, "dataset")
    return grouped_counts.agg(F.sum("count").alias("n_rows"))


def _layer_datasets(layer: str, tables: Manifests[DataFrame]) -> dict[str, DataFrame]:
    return {
        f"{layer}_{name}": df.select(F.col(YEAR_COLUMN).alias(gold.FILE_YEAR))
        for name, df in tables._asdict().items()
    }


def _count_by_year(datasets: Mapping[str, DataFrame]) -> DataFrame:
    year_dfs = {name: df.select(gold.FILE_YEAR) for name, df in datasets.items()}
    return (
        union_with_label(year_dfs, "dataset").groupBy(gold.FILE_YEAR, "dataset").count()
    )


def _zero_counts(
    spark: SparkSession, years: Collection[int], datasets: list[str]
) -> DataFrame:
    """Return a zero count for every year and dataset so that empty ones are still reported."""
    year = F.explode(F.lit(list(years)).cast("array<int>")).alias(gold.FILE_YEAR)
    dataset = F.explode(F.lit(datasets)).alias("dataset")
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(year).select("*", dataset, F.lit(0).alias("count"))
