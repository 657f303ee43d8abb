"""Readers for source data in its delivered format. Each supports batch and streaming reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from cupel.functions.times import calendar_hour
from cupel.operators.json_documents import parse_objects
from cupel.operators.shaping import alias_columns, conform_to_schema
from cupel.sources import filesystem, schemas

Reader = DataFrameReader | DataStreamReader

_MODIFIED_AT = "_metadata.file_modification_time"


def event_lines(reader: Reader, path: str) -> DataFrame:
    """Read raw lines from hourly files such as ``2020/01/2020-01-03-7.json[.gz]``.

    ``file_hour`` is parsed from the file name, falling back to the file's modification time.
    ``line_id`` is unique within a batch read and null for streaming reads.
    """
    lines_df = _with_recursive_lookup(reader).text(path, lineSep="\n")
    file_name = F.col("_metadata.file_name")
    datetime_parts = (
        F.regexp_extract(
            file_name, r"(\d{4})-(\d{2})-(\d{2})-(\d{1,2})", group
        ).try_cast("int")
        for group in (1, 2, 3, 4)
    )
    line_id = F.lit(None) if lines_df.isStreaming else F.monotonically_increasing_id()
    columns = {
        "line_id": line_id.cast("long"),
        "file_hour": F.coalesce(calendar_hour(*datetime_parts), _MODIFIED_AT),
        "raw_line": "value",
    }
    return lines_df.select(*alias_columns(columns))


def events(reader: Reader, path: str) -> DataFrame:
    """Parse ``event_lines`` into nested events. Use the ingest job to inspect unparseable lines."""
    parsed_df = parse_objects(
        event_lines(reader, path), "raw_line", schemas.EVENT, "event"
    )
    return parsed_df.where(F.col("event").isNotNull()).select("event.*", "file_hour")


def silver_files(
    reader: Reader, path: str, schema: StructType, table_format: str = "parquet"
) -> DataFrame:
    """Read columnar files, adding each file's modification time and name relative to ``path``.

    Filters on ``file_modified_at`` are pushed down to the listing, so older files are never opened.
    """
    file_schema = StructType(
        [field for field in schema if field.name not in schemas.FILE_COLUMNS]
    )
    df = (
        _with_recursive_lookup(reader)
        .schema(file_schema)
        .format(table_format)
        .load(path)
    )
    metadata_columns = {
        "source_file": _relative_file_path(df.sparkSession, path),
        "file_modified_at": _MODIFIED_AT,
    }
    return df.select("*", *alias_columns(metadata_columns))


def air_files(reader: Reader, path: str) -> DataFrame:
    """Read silver air-quality files, coalescing name variants like ``pm25_ppm`` and ``pm25 ppm``."""
    aliases = {f"{name}_ppm": f"{name} ppm" for name in schemas.POLLUTANTS}
    alias_fields = [StructField(name, schemas.DOUBLE) for name in aliases.values()]
    df = silver_files(reader, path, StructType([*schemas.AIR_READINGS, *alias_fields]))
    coalesced_columns = {
        name: F.coalesce(name, alias) for name, alias in aliases.items()
    }
    return df.withColumns(coalesced_columns).drop(*aliases.values())


def stored_objects(reader: Reader, path: str) -> DataFrame:
    """Read one row per text file at ``<path>/<bucket>/<key>``. Spark skips empty files."""
    files_df = _with_recursive_lookup(reader).text(path, wholetext=True)
    bucket_and_key = F.split(_relative_file_path(files_df.sparkSession, path), "/", 2)
    columns = {
        "bucket_name": F.get(bucket_and_key, 0),
        "object_key": F.get(bucket_and_key, 1),
        "modified_at": _MODIFIED_AT,
        "body": "value",
    }
    return conform_to_schema(
        files_df.select(*alias_columns(columns)), schemas.FEED_OBJECTS
    )


def coordinate_lists(reader: Reader, path: str) -> DataFrame:
    """Read the poller's CSV site lists, taking the index from file names like ``coordinates_2.csv``.

    Headers vary, so columns are resolved by position: site, city, latitude and longitude, then
    optionally state and country.
    """
    columns = ("site_id", "city", "lat", "lon", "state", "country")
    positional_schema = schemas.struct_type(**dict.fromkeys(columns, schemas.TEXT))
    sites_df = reader.schema(positional_schema).csv(path, header=True, escape='"')
    list_index = F.regexp_extract("_metadata.file_name", r"(\d+)\D*\z", 1)
    return conform_to_schema(
        sites_df.withColumn("list_index", list_index), schemas.POLL_SITES
    )


def json_rows(reader: Reader, path: str, schema: StructType) -> DataFrame:
    """Read the JSON Lines log of a poller or subscriber, failing on malformed records."""
    return (
        _with_recursive_lookup(reader)
        .schema(schema)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(path)
    )


def _with_recursive_lookup(reader: Reader) -> Reader:
    return reader.option("recursiveFileLookup", "true")


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each row's source file path relative to ``path``."""
    # The path is a URI in which "+" is literal; escape it so it is not decoded as a space.
    decoded_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substring_index(
        decoded_path, f"{filesystem.qualify_path(spark, path)}/", -1
    )
