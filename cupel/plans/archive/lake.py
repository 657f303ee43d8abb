"""Pipeline from raw event files through silver to the gold aggregates and star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import run_concurrently
from cupel.functions.times import HOUR_PARTS, calendar_hour
from cupel.operators.shaping import union_with_label
from cupel.plans.archive import bronze, gold, silver, star
from cupel.plans.language.commits import count_events_by_language
from cupel.plans.language.model import LanguageModel
from cupel.sinks.journal import RunJournal
from cupel.sinks.table import Table
from cupel.sources.inputs import read_input

_MAIN_MEASURE_COLUMNS = {
    "event_type_per_hour": "n_events",
    "events_per_user_hour": "n_events",
    "commits_per_push": "num_commits",
    "events_by_language": "n_commits",
    "fact": "size",
}


def run_lake(
    spark: SparkSession,
    bronze_folder: str,
    silver_folder: str,
    gold_folder: str,
    journal_folder: str | None = None,
    table_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Rebuild every silver and gold table from the input ``archive_lines``.

    Lines are parsed once; gold is built from persisted silver. Every table is overwritten, so the
    run is idempotent and can be restarted at any point; with ``journal_folder`` a restart skips
    completed tables. Returns the stored tables by name.
    """
    journal = RunJournal(spark, journal_folder)
    lines = read_input(spark, bronze_folder, "archive_lines")
    silver_tables = _write_silver(lines, silver_folder, table_format, journal)
    return silver_tables | _write_gold(
        silver_tables["silver_full"], gold_folder, table_format, journal
    )


def silver_to_gold(
    spark: SparkSession,
    silver_folder: str,
    gold_folder: str,
    samples: DataFrame,
    table_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Rebuild all gold tables from stored silver, including the star schema and language breakdown.

    The language model is trained on the labelled ``samples``. Returns the stored tables by name.
    """
    events = silver.read_silver_events(
        silver.events_table(spark, silver_folder, table_format)
    )
    language_table = gold.hourly_table(
        spark, gold_folder, "events_by_language", table_format
    )
    gold_tables, language_counts = run_concurrently(
        spark,
        lambda: _write_gold(events, gold_folder, table_format, RunJournal(spark)),
        lambda: language_table.store(
            count_events_by_language(events, LanguageModel.learn(samples))
        ),
    )
    return {**gold_tables, "events_by_language": language_counts}


def compute_hourly_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows and sum the main measure per hour for each ``dataset`` from ``silver_to_gold``.

    The row count is null for the language breakdown because it depends on model predictions.
    """
    totals = {}
    for name, measure in _MAIN_MEASURE_COLUMNS.items():
        df = gold.with_hour(tables[name]) if name == "fact" else tables[name]
        n_rows = F.when(F.lit(name != "events_by_language"), F.count("*"))
        grouped = df.groupBy(calendar_hour(*map(F.col, HOUR_PARTS)).alias("hour_start"))
        total = F.coalesce(F.sum(measure), F.lit(0))
        totals[name] = grouped.agg(n_rows.alias("n_rows"), total.alias("total"))
    return union_with_label(totals, "dataset")


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's name (``dataset``) and row count (``n_rows``)."""
    counts = {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_label(counts, "dataset")


def _write_silver(
    lines: DataFrame, folder: str, table_format: str, journal: RunJournal
) -> dict[str, DataFrame]:
    spark = lines.sparkSession
    parsed_table = bronze.parsed_lines_table(spark, folder)
    journal.once("parsed_lines", partial(bronze.ingest, lines, parsed_table))
    events, quarantined = bronze.read_ingested(parsed_table)

    events_table = silver.events_table(spark, folder, table_format)
    payloads_table = silver.payloads_table(spark, folder, table_format)
    payloads = silver.build_silver_payloads(events)
    run_concurrently(
        spark,
        lambda: journal.once(
            "silver_full", partial(silver.write_silver_events, events, events_table)
        ),
        lambda: journal.once(
            "silver_payload", partial(payloads_table.store_verified, payloads)
        ),
    )
    return {
        "quarantine": quarantined,
        "silver_full": events_table.read(silver.silver_events(events).schema),
        "silver_payload": payloads_table.read(payloads.schema),
    }


def _write_gold(
    events: DataFrame, folder: str, table_format: str, journal: RunJournal
) -> dict[str, DataFrame]:
    spark = events.sparkSession

    def write_table(name: str, table: Table, df: DataFrame) -> tuple[str, DataFrame]:
        journal.once(name, partial(table.overwrite, df))
        return name, table.read(df.schema)

    aggregate_tasks = (
        partial(
            write_table,
            name,
            gold.hourly_table(spark, folder, name, table_format),
            aggregate(events),
        )
        for name, aggregate in gold.AGGREGATES.items()
    )
    star_schema_tasks = (
        partial(
            write_table, name, Table(spark, f"{folder}/{name}", format=table_format), df
        )
        for name, df in star.build_star_tables(events).items()
    )
    return dict(run_concurrently(spark, *aggregate_tasks, *star_schema_tasks))
