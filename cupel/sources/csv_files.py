"""The CSV dialect used across the lake, and a reader that resolves columns by header name.

The dialect is RFC 4180: quotes are escaped by doubling, backslashes are literal, whitespace is
preserved, and quoted fields may contain line breaks. Multiline CSV is not splittable, so each file
is read by one task and parallelism depends on the file count; the writer keeps files small for that
reason. If source files have no multiline fields, set ``spark.cupel.csv.splitDeliveries`` to true to
read even a single large file in parallel. Files with multiline fields are then rejected.
"""

from __future__ import annotations

import codecs
import csv
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.shaping import (
    alias_columns,
    conform_to_schema,
    create_empty_df,
    snake_case,
    union_widening,
)
from cupel.sources import filesystem
from cupel.sources.schemas import TEXT, struct_type

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": "1000000"}
# Lake files encode null as an empty field and the empty string as "". Spark distinguishes them on
# read only if nullValue is non-empty, so use a sentinel that never appears in a file.
_LOSSLESS_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}
READ_OPTIONS = {**_LOSSLESS_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST"}

SPLIT_SETTING = "spark.cupel.csv.splitDeliveries"

_HEADER_READERS = 16
_MAX_BROADCAST_CHARACTERS = 50_000_000
# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_POSITION_BITS = 33


class MalformedFileError(ValueError):
    """A source file cannot be read without dropping rows or producing spurious ones."""


def read_csv_by_header(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    line_id_column: str | None = None,
    keep_empty_text: bool = False,
    where: Column | None = None,
    required: Collection[str] = (),
    subfolders: Sequence[str] = (),
) -> DataFrame:
    """Read all CSV files under ``folder`` into one DataFrame, regardless of column order.

    Spark resolves CSV columns by position, so files are grouped by header, with one scan per
    group. Names are normalized to lower snake case, ``name=value`` folders become partition
    columns, unnamed columns (exported row indexes) are dropped, and empty fields are null. For
    files written by this library, ``keep_empty_text`` distinguishes empty strings from nulls.

    With ``schema``, the result has exactly its columns; missing columns and values that cannot be
    cast are null. Without it, all discovered columns are returned as strings.
    ``line_id_column`` names a column that defines line order; files without it get unique IDs that
    increase by file name, then by position in the file. Generating the IDs blocks predicate
    pushdown, so pass partition filters as ``where``. If ``subfolders`` is given, only those
    folders are listed.

    Raises ``MalformedFileError`` if rows would come from a file missing a ``required`` column.
    """
    roots = [f"{folder}/{name}" for name in subfolders] or [folder]
    files = sorted(spark.read.text(roots, recursiveFileLookup=True).inputFiles())
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(pool.map(partial(_read_header, spark), files))
    ranks_by_header = defaultdict(dict)
    for rank, (file, header) in enumerate(zip(files, headers)):
        if header:
            ranks_by_header[header][file] = rank
    if not ranks_by_header:
        return create_empty_df(spark, schema or struct_type())

    options = _LOSSLESS_OPTIONS if keep_empty_text else _get_source_read_options(spark)
    dfs = []
    for header, file_ranks in ranks_by_header.items():
        paths = [filesystem.literal(unquote(file)) for file in file_ranks]
        df = _scan_files(spark.read.options(**options, basePath=folder), paths, header)
        if where is not None:
            df = df.where(where)
        if (missing_columns := set(required) - set(df.columns)) and (row := df.first()):
            raise MalformedFileError(
                f"{row['_file']} has no column {min(missing_columns)}, only {header}"
            )
        if not options["multiLine"]:
            _reject_quoted_line_breaks(
                spark.read.option("basePath", folder).text(paths), where
            )
        if line_id_column and line_id_column not in header:
            df = _add_line_ids(df, file_ranks, len(files), line_id_column)
        dfs.append(df.drop("_file", "_block_start"))
    combined_df = union_widening(dfs)
    return combined_df if schema is None else conform_to_schema(combined_df, schema)


def read_leading_columns(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read, as strings, the leading columns shared by all lake CSV files under ``folder``.

    Any trailing columns are ignored. ``columns`` includes the partition columns.
    """
    # With one extra, unselected column in the schema, the parser skips the rest of each line.
    schema = struct_type(**dict.fromkeys([*columns, "_rest"], TEXT))
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_OPTIONS)
        .csv(folder)
        .select(*columns)
    )


def _get_source_read_options(spark: SparkSession) -> dict[str, str | bool]:
    return {
        **_DIALECT,
        "multiLine": spark.conf.get(SPLIT_SETTING, "false").lower() != "true",
    }


def _reject_quoted_line_breaks(lines_df: DataFrame, where: Column | None) -> None:
    unbalanced_df = lines_df.where(F.regexp_count("value", F.lit('"')) % 2 == 1)
    filtered_df = unbalanced_df if where is None else unbalanced_df.where(where)
    if row := filtered_df.select("_metadata.file_path").first():
        raise MalformedFileError(
            f"{row[0]} has a line with an open quote; turn {SPLIT_SETTING} off"
        )


def _read_header(spark: SparkSession, file_uri: str) -> tuple[str, ...]:
    line = filesystem.read_first_line(spark, unquote(file_uri)) or ""
    (names,) = csv.reader([line.removeprefix(codecs.BOM_UTF8.decode())])
    return tuple(map(snake_case, names))


def _scan_files(
    reader: DataFrameReader, paths: list[str], header: tuple[str, ...]
) -> DataFrame:
    positional_schema = struct_type(
        **{f"_c{index}": TEXT for index in range(len(header))}
    )
    df = reader.schema(positional_schema).csv(paths)
    partition_columns = df.columns[len(header) :]
    data_columns = [
        F.col(f"_c{index}").alias(name)
        for index, name in enumerate(header)
        if name and name not in partition_columns
    ]
    metadata_columns = {
        "_file": "_metadata.file_path",
        "_block_start": "_metadata.file_block_start",
    }
    return df.select(
        *data_columns, *partition_columns, *alias_columns(metadata_columns)
    )


def _add_line_ids(
    df: DataFrame, file_ranks: dict[str, int], n_files: int, line_id_column: str
) -> DataFrame:
    """Add line IDs with the file rank in the high bits and block offset plus row index in the low.

    IDs are ordered and unique because a block is read sequentially and has fewer rows than bytes.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    position = F.col("_block_start") + row_index
    # Normalize the join key: the same file is file:///a in a listing but file:/a in a scan.
    normalized_uri = F.regexp_replace("_file", r"\A(\w+:)/+", "$1/")
    ranks_df = df.sparkSession.createDataFrame(
        list(file_ranks.items()), "_file string, _rank long"
    )
    # Spark has no size estimate for this lookup, so without a hint it would shuffle all rows by file.
    if sum(map(len, file_ranks)) <= _MAX_BROADCAST_CHARACTERS:
        ranks_df = F.broadcast(ranks_df)
    lines_df = df.withColumns({"_file": normalized_uri, "_position": position})
    line_id = F.shiftleft("_rank", 63 - n_files.bit_length()) + F.col("_position")
    ranked_df = lines_df.join(ranks_df.withColumn("_file", normalized_uri), "_file")
    return ranked_df.select(line_id.alias(line_id_column), "*").drop(
        "_rank", "_position"
    )
