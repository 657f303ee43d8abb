"""Flatten JSON API responses into wide CSV rows, partitioned by run hour and coordinate list."""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import (
    Materializer,
    run_concurrently,
    scratch,
    repartition_small_input,
)
from cupel.functions.times import HOUR_PARTS, hour_parts
from cupel.operators.joins import lookup_join
from cupel.operators.json_documents import (
    as_text,
    is_object,
    flatten_one_level,
    parse_objects,
    get_top_level_members,
)
from cupel.operators.shaping import (
    conform_to_schema,
    create_empty_df,
    flatten_struct,
    leaf_paths,
)
from cupel.sinks.quarantine import append_to_quarantine
from cupel.sinks.table import FileLayout, Table
from cupel.sources.csv_files import read_csv_by_header, read_leading_columns
from cupel.sources.schemas import INT, LONG, TEXT, WEATHER_RESPONSE_BODY, struct_type

# Year, month, day and hour.
Hour = tuple[int, int, int, int]

_PARTITION_COLUMNS = (*HOUR_PARTS, "list_index")
_BRONZE_BASE_SCHEMA = struct_type(
    site_id=LONG,
    list_index=INT,
    **dict.fromkeys(HOUR_PARTS, INT),
    reply=WEATHER_RESPONSE_BODY,
)
_DECLARED_PATHS = [".".join(path) for path in leaf_paths(WEATHER_RESPONSE_BODY)]
_DECLARED_STRUCTS = {
    path[0] for path in leaf_paths(WEATHER_RESPONSE_BODY) if len(path) > 1
}


def write_bronze(
    responses: DataFrame, sites: DataFrame, bronze_folder: str
) -> list[Hour]:
    """Flatten responses into bronze, overwriting only the affected hour and list partitions.

    Every file starts with the declared columns, followed by one string column per extra field; see
    ``column_names``. Responses that are not JSON objects are quarantined. Returns the hours that
    were written.
    """
    spark = responses.sparkSession
    table = Table(
        spark,
        f"{bronze_folder}/weather",
        _PARTITION_COLUMNS,
        FileLayout.BALANCED,
        "csv",
    )
    quarantine = Table(spark, f"{bronze_folder}/weather_quarantine")
    is_malformed = F.col("reply").isNull()
    parsed_responses = parse_objects(
        repartition_small_input(responses), "body", WEATHER_RESPONSE_BODY, "reply"
    ).withColumns(
        {
            "further": F.when(
                ~is_malformed,
                _filter_extra_fields(
                    flatten_one_level(get_top_level_members(F.col("body")))
                ),
            ),
            "body": F.when(is_malformed, F.col("body")),
        }
    )

    def write_responses(parsed: DataFrame, materialize: Materializer) -> list[Hour]:
        flattened, extra_paths = _flatten_extra_fields(
            parsed.where(~is_malformed), materialize
        )
        with_list_index = lookup_join(
            flattened, sites.select("site_id", "list_index"), ["site_id"]
        )
        with_hour_parts = with_list_index.withColumns(
            hour_parts(F.col("run_at"))
        ).select(*_BRONZE_BASE_SCHEMA.names, "further")
        wide = _pivot_extra_fields(
            flatten_struct(with_hour_parts, "reply"), extra_paths
        )
        csv_rows = wide.withColumn("weather", F.to_json("weather"))
        metrics = table.replace_partitions(
            csv_rows, hours=F.collect_set(F.array(*HOUR_PARTS))
        )
        return sorted(map(tuple, metrics["hours"]))

    with scratch(spark, "replies") as materialize:
        materialized = materialize(parsed_responses)
        written_hours, _ = run_concurrently(
            spark,
            lambda: write_responses(materialized, materialize),
            lambda: append_to_quarantine(
                quarantine, materialized.where(is_malformed).select(*responses.columns)
            ),
        )
    return written_hours


def read_bronze(
    spark: SparkSession,
    bronze_folder: str,
    further: bool = False,
    hours: Collection[Hour] = (),
) -> DataFrame:
    """Read the bronze table and cast the declared columns to their schema types.

    If ``further`` is set, extra columns from any partition are appended as strings. Discovering
    them requires reading each file's header, so pass ``hours`` to limit the partitions scanned.
    """
    path = f"{bronze_folder}/weather"
    declared_schema = flatten_struct(
        create_empty_df(spark, _BRONZE_BASE_SCHEMA), "reply"
    ).schema
    if further or hours:
        partition_dirs = [
            "year={}/month={}/day={}/hour={}".format(*hour) for hour in hours
        ]
        csv_rows = read_csv_by_header(
            spark, path, keep_empty_text=True, subfolders=partition_dirs
        )
        names = [*declared_schema.names, *(csv_rows.columns if further else [])]
        untyped = conform_to_schema(csv_rows, struct_type(**dict.fromkeys(names, TEXT)))
    else:
        untyped = read_leading_columns(spark, path, declared_schema.names)
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in declared_schema
    }
    typed_columns["weather"] = F.from_json(
        "weather", declared_schema["weather"].dataType
    )
    return untyped.withColumns(typed_columns)


def column_names(
    paths: Iterable[str], reserved_names: Collection[str]
) -> dict[str, str]:
    """Map each dotted path to a column name: ``rain.1h`` becomes ``rain_1h``.

    A name that is not ASCII snake_case, is already in use, or could be mistaken for a field of a
    declared struct is sanitized and suffixed with a checksum of the original path:
    ``uv_index__f3492378``.
    """
    names, used_names = {}, set(reserved_names)
    for path in sorted(paths):
        name = path.replace(".", "_")
        prefix = name.partition("_")[0]
        is_ambiguous = prefix in _DECLARED_STRUCTS and name.replace("_", ".", 1) != path
        if (
            is_ambiguous
            or name in used_names
            or not re.fullmatch(r"[a-z0-9]+(_[a-z0-9]+)*", name)
        ):
            sanitized = "_".join(re.findall(r"[a-z0-9]+", name.lower())) or "field"
            name = f"{sanitized}__{zlib.crc32(path.encode()):08x}"
        names[path] = name
        used_names.add(name)
    return names


def _filter_extra_fields(members: Column) -> Column:
    return F.filter(
        members, lambda member: member["value"].isNotNull() & _is_extra_field(member)
    )


def _is_extra_field(member: Column) -> Column:
    return is_object(member["value"]) | ~member["path"].isin(_DECLARED_PATHS)


def _flatten_extra_fields(
    responses: DataFrame, materialize: Materializer
) -> tuple[DataFrame, list[str]]:
    """Flatten all nested objects in ``further`` and return the result with its leaf paths.

    Responses usually nest two levels deep, which the initial pass has already flattened.
    """
    while True:
        members = responses.select(F.inline("further"))
        fields = members.select("path", is_object(F.col("value"))).distinct().collect()
        if not any(is_nested for _, is_nested in fields):
            return responses, [path for path, _ in fields]
        flattened = flatten_one_level(flatten_one_level(F.col("further")))
        responses = materialize(
            responses.withColumn("further", _filter_extra_fields(flattened))
        )


def _pivot_extra_fields(df: DataFrame, paths: list[str]) -> DataFrame:
    """Pivot ``further`` into one column per path, keeping the last value for duplicate keys."""
    reversed_members = F.reverse("further")
    string_values = F.transform(reversed_members["value"], as_text)
    with_arrays = df.withColumns(
        {"_paths": reversed_members["path"], "_texts": string_values}
    )
    extra_columns = (
        F.get("_texts", (F.array_position("_paths", path) - 1).cast("int")).alias(name)
        for path, name in column_names(paths, df.columns).items()
    )
    return with_arrays.select(*df.drop("further").columns, *extra_columns)
