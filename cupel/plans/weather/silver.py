"""Convert API responses into the typed silver observations that the gold jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import run_concurrently, repartition_small_input
from cupel.functions.times import HOUR_PARTS
from cupel.operators.json_documents import parse_objects
from cupel.operators.shaping import alias_columns, conform_to_schema
from cupel.sinks.quarantine import QuarantineStore
from cupel.sinks.table import Table
from cupel.sources.schemas import (
    DOUBLE,
    FILE_COLUMNS,
    LONG,
    TEXT,
    WEATHER_READINGS,
    struct_type,
)

_OBSERVATION_SCHEMA = struct_type(
    cod=TEXT,
    coord=struct_type(lon=DOUBLE, lat=DOUBLE),
    main=struct_type(
        temp=DOUBLE,
        feels_like=DOUBLE,
        humidity=DOUBLE,
        sea_level=DOUBLE,
        grnd_level=DOUBLE,
    ),
    wind=struct_type(speed=DOUBLE, gust=DOUBLE),
    dt=LONG,
)
_BRONZE_COLUMNS = {
    "lon": "coord_lon",
    "lat": "coord_lat",
    **{name: f"main_{name}" for name in _OBSERVATION_SCHEMA["main"].dataType.names},
    "wind_speed": "wind_speed",
    "wind_gust": "wind_gust",
    "datetime": "dt",
}


def is_successful_response(response: Column) -> Column:
    """Check a parsed response for a success code, which the API sends as a number or a string."""
    return _is_success_code(response["cod"])


def write_silver(
    responses: DataFrame, silver_folder: str, delivery: str = "all"
) -> DataFrame:
    """Write a delivery of responses to silver, quarantine failures and return the silver rows.

    Observations are deduplicated across sites and runs, keeping the earliest run time. Files are
    written to the gold jobs' input path. Rewriting a delivery with the same name overwrites it,
    unless nothing has changed.
    """
    spark = responses.sparkSession
    is_success = is_successful_response(F.col("reply"))
    parsed = parse_objects(
        repartition_small_input(responses), "body", _OBSERVATION_SCHEMA, "reply"
    )
    response_store = QuarantineStore(
        spark, f"{silver_folder}/weather_replies/{delivery}"
    )
    response_store.overwrite(
        parsed.withColumn("body", F.when(~is_success, F.col("body"))), usable=is_success
    )

    observations = response_store.read(parsed.schema).kept.select(
        "reply.coord.*",
        "reply.main.*",
        F.col("reply.wind.speed").alias("wind_speed"),
        F.col("reply.wind.gust").alias("wind_gust"),
        F.col("reply.dt").alias("datetime"),
        "run_at",
    )
    dedup_columns = observations.drop("run_at").columns
    deduplicated = observations.groupBy(*dedup_columns).agg(
        F.min("run_at").alias("first_run_at")
    )
    return Table(spark, f"{silver_folder}/weather_readings/{delivery}").store_changed(
        deduplicated
    )


def write_silver_from_bronze(
    bronze: DataFrame, silver_folder: str, delivery: str, table_format: str = "parquet"
) -> DataFrame:
    """Like ``write_silver``, but from bronze rows, where the pressure levels are extra columns."""
    spark = bronze.sparkSession
    is_success = _is_success_code(F.col("cod"))
    errors = bronze.where(~is_success).select(
        "site_id", "list_index", *HOUR_PARTS, "cod"
    )
    quarantine = Table(
        spark, f"{silver_folder}/weather_errors/{delivery}", format=table_format
    )
    silver = Table(
        spark, f"{silver_folder}/weather_readings/{delivery}", format=table_format
    )
    column_mapping = {
        target: source
        for target, source in _BRONZE_COLUMNS.items()
        if source in bronze.columns
    }
    typed = conform_to_schema(
        bronze.where(is_success).select(*alias_columns(column_mapping)),
        WEATHER_READINGS,
    )
    stored, _ = run_concurrently(
        spark,
        lambda: silver.store_changed(typed.drop(*FILE_COLUMNS).distinct()),
        lambda: quarantine.overwrite(errors),
    )
    return stored


def _is_success_code(code: Column) -> Column:
    numeric_code = F.when(
        code.rlike(r"\A[1-9]\d*(\.\d+)?([eE][-+]?\d+)?\z"), code.try_cast("double")
    )
    return numeric_code.eqNullSafe(200)
