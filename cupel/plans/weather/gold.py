"""Scheduled incremental load of new silver weather files into gold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.keys import has_keyable_coordinates, location_id, time_id_at
from cupel.functions.times import from_epoch
from cupel.operators.shaping import alias_columns
from cupel.plans.weather.observations import GOLD_MEASURES
from cupel.sinks.load_log import LoadLog
from cupel.sinks.merge import append_missing
from cupel.sinks.table import FileLayout, Table
from cupel.sources.schemas import DOUBLE, TEXT, struct_type

_GOLD_SCHEMA = struct_type(
    **dict.fromkeys(GOLD_MEASURES, DOUBLE), time_id=TEXT, location_id=TEXT
)
# Also stored in gold to distinguish a new observation from a redelivered duplicate.
_EXTRA_DEDUP_COLUMNS = ("lat", "lon", "grnd_level", "datetime")


def append_new_files(
    silver: DataFrame, gold_folder: str, watermark: datetime | None = None
) -> None:
    """Append observations from files newer than ``watermark`` (default: the table's watermark).

    Observations already in gold are skipped, whether duplicated in a later file or written by an
    interrupted run. This check reads only the hourly partitions of the new observations.
    """
    spark = silver.sparkSession
    load_log = LoadLog(spark, gold_folder, "weather")
    load = load_log.next_load(silver, watermark)
    if load is None:
        return

    coordinates = (F.col("lat"), F.col("lon"))
    observations = load.rows.where(has_keyable_coordinates(*coordinates))
    deduplicated = observations.select(
        *alias_columns(GOLD_MEASURES), *_EXTRA_DEDUP_COLUMNS
    ).distinct()
    time_id = time_id_at(from_epoch(F.col("datetime")))
    keys = {
        "time_id": time_id,
        "location_id": location_id(*coordinates),
        "time_id_folder": time_id,
    }
    append_missing(
        _table(spark, gold_folder), deduplicated.withColumns(keys), deduplicated.columns
    )
    load_log.commit(load)


def read_gold(spark: SparkSession, gold_folder: str) -> DataFrame:
    """Read the gold observations with their time and location keys."""
    return _table(spark, gold_folder).read(_GOLD_SCHEMA)


def _table(spark: SparkSession, gold_folder: str) -> Table:
    """Return the gold table, partitioned by a copy of ``time_id`` so data files retain the key."""
    return Table(
        spark, f"{gold_folder}/weather", ("time_id_folder",), FileLayout.BALANCED
    )
