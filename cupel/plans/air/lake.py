"""Scheduled jobs that load new silver files into the air-quality and weather gold tables.

``run_increment`` and ``run_lake`` partition their facts differently; use only one per gold folder.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import run_concurrently
from cupel.functions.times import timestamp_literal
from cupel.operators.shaping import create_empty_df, union_with_label
from cupel.plans.air import dimensions
from cupel.plans.air.buckets import station_partitioned_table, station_bucket
from cupel.plans.air.dimensions import extend_time_dimension, extend_location_dimension
from cupel.plans.air.facts import fact_table, facts
from cupel.plans.air.readings import REPORTING_PERIOD, Period, filter_for_gold
from cupel.plans.weather import gold as weather_gold
from cupel.sinks.load_log import MIN_WATERMARK, LoadLog
from cupel.sinks.table import Table
from cupel.sources import filesystem
from cupel.sources.inputs import read_input
from cupel.sources.schemas import FILE_COLUMNS, TEXT, struct_type

SOURCES = {"air": "air_readings", "weather": "weather_readings"}
# Maps each gold table to its source.
GOLD_TABLES = {"location": "air", "time": "air", "fact": "air", "weather": "weather"}


def append_increment(
    silver: DataFrame,
    gold_folder: str,
    watermark: datetime | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Append fact and dimension rows from new silver files and return the appended facts.

    Only new files are read, so the means cover only this run's readings. Within each year, a run
    writes its facts to a ``load=<n>`` partition, which a retry overwrites to avoid duplicates.
    """
    spark = silver.sparkSession
    load_log = LoadLog(spark, gold_folder, "air")
    load = load_log.next_load(silver, watermark)
    if load is None:
        return create_empty_df(spark, facts(silver).schema)

    new_readings_df = filter_for_gold(load.rows, period)
    table = Table(spark, f"{gold_folder}/fact", ("utc_year", "load"))
    new_facts_df = facts(new_readings_df).withColumn("load", F.lit(load.number))
    _validate_partition_layout(table, "rebuilt facts")
    run_concurrently(
        spark,
        lambda: table.replace_partitions(new_facts_df),
        lambda: extend_location_dimension(new_readings_df, gold_folder),
        lambda: extend_time_dimension(new_readings_df, gold_folder),
    )
    load_log.commit(load)
    return (
        table.read(new_facts_df.schema).where(F.col("load") == load.number).drop("load")
    )


def refresh_air_gold(
    silver: DataFrame,
    gold_folder: str,
    period: Period = REPORTING_PERIOD,
    buckets: int | None = None,
) -> None:
    """Load any new silver files, extending the dimensions and updating facts to match a rebuild.

    New readings change the yearly means on their stations' existing facts. Gold therefore stores
    the period's readings bucketed by station and recomputes facts for buckets with new readings.
    Silver is fully reloaded only if the period changed or a loaded file was replaced or removed.
    Facts for other years are left unchanged.
    """
    spark = silver.sparkSession
    load_log = LoadLog(spark, gold_folder, "air")
    load = load_log.next_load(silver, MIN_WATERMARK)
    if load is None:
        return

    target_table = station_partitioned_table(spark, f"{gold_folder}/fact")
    _validate_partition_layout(target_table, "facts that are not divided by station")
    readings_table = station_partitioned_table(spark, f"{gold_folder}/readings", "load")
    marker_path = f"{gold_folder}/_covered"
    n_files = silver.select(*FILE_COLUMNS).distinct().count()
    is_incremental = (
        filesystem.read_marker(spark, marker_path)
        == f"{period} {n_files - load.n_files}"
    )
    readings_df = filter_for_gold(load.rows if is_incremental else silver, period).drop(
        *FILE_COLUMNS
    )
    bucket_col = station_bucket(spark, gold_folder, buckets)
    bucketed_df = readings_df.select("*", bucket_col, F.lit(load.number).alias("load"))

    def update_facts() -> None:
        (
            readings_table.replace_partitions
            if is_incremental
            else readings_table.overwrite
        )(bucketed_df)
        affected_df = readings_table.read_partitions(
            target_table.partitions_of(bucketed_df), bucketed_df.schema
        ).drop("load")
        target_table.replace_partitions(facts(affected_df, keep=["station_bucket"]))

    filesystem.write_line(spark, marker_path, "in progress")
    run_concurrently(
        spark,
        update_facts,
        lambda: extend_location_dimension(readings_df, gold_folder),
        lambda: extend_time_dimension(readings_df, gold_folder),
    )
    load_log.commit(load)
    filesystem.write_line(spark, marker_path, f"{period} {n_files}")


def rebuild_gold(
    silver: DataFrame, gold_folder: str, period: Period, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the facts and both dimensions from all of ``silver``; return the stored facts."""
    table_args = (silver.sparkSession, gold_folder, table_format)
    readings_df = filter_for_gold(silver, period)
    stored_facts_df, *_ = run_concurrently(
        silver.sparkSession,
        lambda: fact_table(*table_args).store(facts(readings_df)),
        lambda: dimensions.location_table(*table_args).overwrite(
            dimensions.build_location_dimension(readings_df)
        ),
        lambda: dimensions.time_table(*table_args).overwrite(
            dimensions.build_time_dimension(readings_df)
        ),
    )
    return stored_facts_df


def run_lake(
    spark: SparkSession,
    silver_folder: str,
    gold_folder: str,
    until: datetime | None = None,
    period: Period = REPORTING_PERIOD,
    buckets: int | None = None,
) -> None:
    """Refresh all four gold tables from the silver files modified at or before ``until``.

    Each source has its own load log, which is committed only after its tables are written. A
    source without new files writes nothing and does not block the other.
    """
    air_df, weather_df = (
        _read_silver_until(spark, silver_folder, source, until) for source in SOURCES
    )
    run_concurrently(
        spark,
        lambda: refresh_air_gold(air_df, gold_folder, period, buckets),
        lambda: weather_gold.append_new_files(weather_df, gold_folder, MIN_WATERMARK),
    )


def run_increment(
    spark: SparkSession,
    silver_folder: str,
    gold_folder: str,
    until: datetime | None = None,
    period: Period = REPORTING_PERIOD,
    sources: Collection[str] = tuple(SOURCES),
) -> None:
    """Run an append-only ``run_lake`` for frequent loads, without recomputing existing means."""
    appenders = {
        "air": partial(append_increment, period=period),
        "weather": weather_gold.append_new_files,
    }

    def append_source(source: str) -> None:
        silver = _read_silver_until(spark, silver_folder, source, until)
        appenders[source](silver, gold_folder, MIN_WATERMARK)

    run_concurrently(spark, *(partial(append_source, source) for source in sources))


def _read_silver_until(
    spark: SparkSession, folder: str, source: str, until: datetime | None
) -> DataFrame:
    within_cutoff = (
        F.lit(True)
        if until is None
        else F.col("file_modified_at") <= timestamp_literal(until)
    )
    return read_input(spark, folder, SOURCES[source]).where(within_cutoff)


def _validate_partition_layout(table: Table, conflict_description: str) -> None:
    """Validate the stored partition layout by sampling one entry from one year partition."""
    year_dir = filesystem.find_any_entry(table.spark, table.path)
    entry = year_dir and filesystem.find_any_entry(
        table.spark, f"{table.path}/{year_dir}"
    )
    if entry and not entry.startswith(f"{table.partition_by[1]}="):
        raise ValueError(
            f"{table.path} holds {conflict_description}; use a gold folder of its own"
        )


def read_loaded_files(spark: SparkSession, gold_folder: str) -> DataFrame:
    """Return every silver file loaded into gold, with its ``source`` and load number."""
    log_dfs = {
        source: LoadLog(spark, gold_folder, source).entries() for source in SOURCES
    }
    return union_with_label(log_dfs, "source")


def get_gold_status(spark: SparkSession, gold_folder: str) -> DataFrame:
    """Return the row count and source watermark of each ``gold_table``."""
    minimal_schema = struct_type(location_id=TEXT)
    status_dfs = {}
    for name, source in GOLD_TABLES.items():
        watermark = (
            LoadLog(spark, gold_folder, source)
            .entries()
            .agg(F.max("modified_at"))
            .scalar()
        )
        table_df = Table(spark, f"{gold_folder}/{name}").read(minimal_schema)
        count_df = table_df.agg(F.count("*").alias("n_rows"))
        status_dfs[name] = count_df.withColumn("watermark", watermark)
    return union_with_label(status_dfs, "gold_table")
