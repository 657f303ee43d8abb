"""Sync the four air-quality and weather gold tables to a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import run_concurrently
from cupel.operators.shaping import union_with_label
from cupel.plans.air.facts import MEAN_COLUMNS
from cupel.plans.air.readings import HOUR_COLUMNS, POSITION_COLUMNS, READING_COLUMNS
from cupel.plans.weather.observations import GOLD_MEASURES
from cupel.sinks.mirror import WarehouseMirror
from cupel.sinks.table import Table
from cupel.sinks.warehouse import Warehouse
from cupel.sources.schemas import DOUBLE, INT, LONG, TEXT, struct_type

_KEY_FIELDS = {"time_id": TEXT, "location_id": TEXT}
_LOCATION_FIELDS = {
    **dict.fromkeys(POSITION_COLUMNS, DOUBLE),
    **dict.fromkeys(("location", "city", "country"), TEXT),
}
_MEASURE_FIELDS = dict.fromkeys((*READING_COLUMNS, *MEAN_COLUMNS), DOUBLE)
_WEATHER_FIELDS = dict.fromkeys((*GOLD_MEASURES, "lat", "lon", "grnd_level"), DOUBLE)

# Slices match each table's update pattern: facts by station bucket, hours and weather by time.
MIRRORS = {
    "location": WarehouseMirror(
        "air_location",
        struct_type(location_id=TEXT, **_LOCATION_FIELDS),
        "pmod(hash(location_id), 256)",
    ),
    "time": WarehouseMirror(
        "air_time",
        struct_type(time_id=TEXT, **dict.fromkeys(HOUR_COLUMNS, INT)),
        "12 * utc_year + utc_month",
    ),
    "fact": WarehouseMirror(
        "air_fact",
        struct_type(**_KEY_FIELDS, utc_year=INT, station_bucket=INT, **_MEASURE_FIELDS),
        "100 * station_bucket + pmod(utc_year, 100)",
    ),
    "weather": WarehouseMirror(
        "weather",
        struct_type(**_KEY_FIELDS, **_WEATHER_FIELDS, datetime=LONG),
        "datetime div 86400",
    ),
}
_CONTROL_SUM_COLUMNS = {"fact": "pm25_ppm_yearly", "weather": "temperature"}


def publish(spark: SparkSession, gold_folder: str, warehouse: Warehouse) -> None:
    """Load changes into the warehouse from the tables ``run_lake`` maintains in ``gold_folder``."""

    def sync_table(name: str, mirror: WarehouseMirror) -> None:
        mirror.update(
            warehouse, Table(spark, f"{gold_folder}/{name}").read(mirror.schema)
        )

    run_concurrently(spark, *(partial(sync_table, *entry) for entry in MIRRORS.items()))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per ``warehouse_table`` and hour, for reconciliation against gold."""
    totals = {}
    for name, mirror in MIRRORS.items():
        df = mirror.read(warehouse)
        agg_exprs = [F.count("*").alias("n_rows")]
        if "location_id" in df.columns:
            agg_exprs.append(F.count_distinct("location_id").alias("n_positions"))
        if name in _CONTROL_SUM_COLUMNS:
            agg_exprs.append(F.sum(_CONTROL_SUM_COLUMNS[name]).alias("control_sum"))
        hour_key = (
            F.col("time_id") if "time_id" in df.columns else F.lit(None).cast("string")
        )
        totals[name] = df.groupBy(hour_key.alias("time_id")).agg(*agg_exprs)
    return union_with_label(totals, "warehouse_table")
