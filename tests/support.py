"""Helpers to build test data and compare results, ignoring row order and floating-point error."""

from __future__ import annotations

import gzip
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sinks.table import Table
from cupel.sources.schemas import INPUTS


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Dicts may omit null fields; timestamps are UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, to_arrow_schema(schema)), schema)


def write_parquet(
    path: Path, schema: StructType, rows: Iterable[tuple | Mapping]
) -> None:
    """Write rows to a single Parquet file with timezone-naive timestamps."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, to_arrow_schema(schema, timestamp_utc=False)), path)


def write_inputs(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write each input table to ``folder`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", INPUTS[name], rows)
    return str(folder)


def add_file(data_dir: Path, table_name: str, file_index: int, rows: list) -> None:
    """Add a Parquet file to a table, setting its mtime so files arrive in index order."""
    path = data_dir / f"{table_name}.parquet/{file_index}.parquet"
    write_parquet(path, INPUTS[table_name], rows)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def write_text_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files to ``folder``, gzipping those ending in ``.gz``, and return its path."""
    for name, content in files.items():
        path, data = folder / name, content.encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order as plain tuples, with timestamps converted to naive UTC."""
    return _to_tuples(df.toArrow())


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    """Return the result of ``run_sql`` as plain tuples."""
    return _to_tuples(run_sql(sql, folder))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, folder)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, _to_tuples(expected))


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each file's relative path to its modification time, excluding checksum files."""
    paths = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def list_folders_with_files(folder: str | Path) -> set[str]:
    """Return the relative paths of directories that directly contain a file."""
    return {str(Path(file).parent) for file in get_file_mtimes(folder)}


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


@contextmanager
def stopping_at(
    path_end: str, after_writing: bool = False, skip: int = 0
) -> Iterator[None]:
    """Inject a write failure for the table whose path ends with ``path_end``.

    The first ``skip`` matching writes succeed. The enclosed block is expected to raise.
    """
    original_write = Table._write
    write_counter = count()

    def write_or_fail(table: Table, *args: Any, **kwargs: Any) -> Any:
        if not table.path.endswith(path_end) or next(write_counter) < skip:
            return original_write(table, *args, **kwargs)
        if after_writing:
            original_write(table, *args, **kwargs)
        raise SimulatedFailure("stopped on purpose")

    with patch.object(Table, "_write", write_or_fail):
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def _to_arrow(rows: Iterable[tuple | Mapping], schema: pa.Schema) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (column.to_pylist() for column in table.columns)
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so rounding error cannot reorder otherwise distinct rows."""
    floats = [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)]
    return (
        repr(["float" if isinstance(value, float) else value for value in row]),
        floats,
    )


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(one, (tuple, list)) and type(one) is type(other):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return type(one) is type(other) and one == other
