"""Load warehouse tables idempotently, slice by slice.

A slice is the set of rows that share a value in an integer column, such as a year.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.execution import runs_in_one_process
from cupel.operators.shaping import conform_to_schema, create_empty_df
from cupel.sinks.table import Table, VerificationError
from cupel.sinks.yearly import overwrite_years
from cupel.sources import filesystem

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.cupel.warehouse."
# Some databases limit IN lists to this many values.
_VALUES_PER_STATEMENT = 1_000

# Maps output names to a standard SQL aggregate and its input column, e.g. ("SUM", "days_deviation").
AggregateSpecs = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table and the slice column used to load it.

    JDBC reads are also partitioned on that column. Yearly slices give too little parallelism, so
    tables sliced by year specify a ``time_column`` to partition reads on instead.
    """

    name: str
    schema: StructType
    slice_column: str
    time_column: str | None = None


class Warehouse(Protocol):
    """A serving layer where gold tables are published for other tools to query."""

    def create(self, table: WarehouseTable) -> None:
        """Create an empty table if it does not exist."""

    def load(
        self, df: DataFrame, table: WarehouseTable, slices: Collection[int]
    ) -> None:
        """Replace the given slices with their rows from ``df``, leaving other slices unchanged."""

    def read(self, table: WarehouseTable, slices: Collection[int]) -> DataFrame:
        """Read the given slices of the table."""

    def totals(self, table: WarehouseTable, totals: AggregateSpecs) -> DataFrame:
        """Return the ``totals`` aggregates for each stored slice, computed in the warehouse."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """A SQL database. Executors insert in batches, using at most ``connections`` connections.

    Spark commits each task separately, so an interrupted load leaves a partial slice, and a task
    lost just after its commit inserts duplicates on retry. Each slice is therefore deleted,
    inserted and verified by row count, then reloaded on a mismatch.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    connections: int = 8
    attempts: int = 3

    def create(self, table: WarehouseTable) -> None:
        self._append(create_empty_df(self.spark, table.schema), table)

    def load(
        self, df: DataFrame, table: WarehouseTable, slices: Collection[int]
    ) -> None:
        self.create(table)
        expected_counts, pending = dict(
            df.groupBy(table.slice_column).count().collect()
        ), sorted(slices)
        for _ in range(self.attempts):
            self._clear(table, pending)
            pending_df = df.where(F.col(table.slice_column).isin(pending))
            self._append(pending_df.select(*table.schema.names), table)
            actual_counts = dict(
                self.totals(table, {"n_rows": ("COUNT", table.slice_column)}).collect()
            )
            if not (
                pending := [
                    slice_id
                    for slice_id in pending
                    if actual_counts.get(slice_id) != expected_counts.get(slice_id)
                ]
            ):
                return
            log.warning("%s holds the wrong number of rows for %s", table.name, pending)
        raise VerificationError(
            f"Could not load exactly the rows of {pending} into {table.name}"
        )

    def read(self, table: WarehouseTable, slices: Collection[int]) -> DataFrame:
        if not slices:
            return create_empty_df(self.spark, table.schema)
        # The bounds only set the JDBC partition stride; rows outside them are still read.
        lower_bound, upper_bound = min(slices), max(slices)
        if table.time_column:
            lower_bound, upper_bound = (
                f"{min(max(year, 1), 9999):04}-01-01"
                for year in (lower_bound, upper_bound + 1)
            )
        reader = self.spark.read.options(
            partitionColumn=table.time_column or table.slice_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
            fetchsize=self.batch_size,
        )
        df = reader.jdbc(self.url, table.name, properties=dict(self.properties))
        return conform_to_schema(
            df.where(F.col(table.slice_column).isin(*slices)), table.schema
        )

    def totals(self, table: WarehouseTable, totals: AggregateSpecs) -> DataFrame:
        with self._connection() as connection:
            key = _quote_identifier(connection, table.slice_column)
            aggregates = ", ".join(
                f"{function}({_quote_identifier(connection, column)}) AS {_quote_identifier(connection, name)}"
                for name, (function, column) in totals.items()
            )
        query = f"(SELECT {key}, {aggregates} FROM {table.name} GROUP BY {key}) totals"
        return self.spark.read.jdbc(self.url, query, properties=dict(self.properties))

    def _clear(self, table: WarehouseTable, slices: Sequence[int]) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            key = _quote_identifier(connection, table.slice_column)
            for start in range(0, len(slices), _VALUES_PER_STATEMENT):
                in_list = ", ".join(
                    f"{slice_id:d}"
                    for slice_id in slices[start:][:_VALUES_PER_STATEMENT]
                )
                statement.executeUpdate(
                    f"DELETE FROM {table.name} WHERE {key} IN ({in_list})"
                )

    def _append(self, df: DataFrame, table: WarehouseTable) -> None:
        """Insert rows, creating the table if it does not exist."""
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table.name, "append", dict(self.properties))

    def _connection(self) -> closing[JavaObject]:
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        return closing(driver_manager.getConnection(self.url, properties))


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{name}{quote}"


@dataclass(frozen=True)
class FolderWarehouse:
    """Parquet tables partitioned by slice, for warehouses that query files as external tables."""

    spark: SparkSession
    folder: str

    def create(self, table: WarehouseTable) -> None:
        """A table that was never written reads as empty, so there is nothing to do."""

    def load(
        self, df: DataFrame, table: WarehouseTable, slices: Collection[int]
    ) -> None:
        filtered_df = df.where(F.col(table.slice_column).isin(*slices))
        overwrite_years(
            self._files(table), filtered_df.select(*table.schema.names), slices
        )

    def read(self, table: WarehouseTable, slices: Collection[int]) -> DataFrame:
        return (
            self._files(table)
            .read(table.schema)
            .where(F.col(table.slice_column).isin(*slices))
        )

    def totals(self, table: WarehouseTable, totals: AggregateSpecs) -> DataFrame:
        aggregates = (
            F.call_function(function, F.col(column)).alias(name)
            for name, (function, column) in totals.items()
        )
        return (
            self._files(table)
            .read(table.schema)
            .groupBy(table.slice_column)
            .agg(*aggregates)
        )

    def _files(self, table: WarehouseTable) -> Table:
        return Table(self.spark, f"{self.folder}/{table.name}", (table.slice_column,))


def get_configured_warehouse(spark: SparkSession, fallback_folder: str) -> Warehouse:
    """Return the warehouse configured by the session's ``spark.cupel.warehouse.*`` settings.

    ``kind`` is 'jdbc', 'embedded' or 'files'. For 'jdbc', ``url`` is the JDBC URL, and all other
    settings, such as ``user`` and ``password``, are passed as connection properties. The other two
    store data in ``fallback_folder``: 'embedded' uses the Derby database bundled with Spark, which
    is limited to a single process on a local disk, and 'files' uses Parquet tables.

    If ``kind`` is unset, the first available option is used, in that order. Falling back to
    'files' logs a warning, since no SQL table is loaded in that case.
    """
    properties = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    kind = properties.pop("kind", None)
    url = properties.pop("url", None)
    if url and kind in (None, "jdbc"):
        return JdbcWarehouse(spark, url, properties)
    scheme, _, path = filesystem.qualify_path(spark, fallback_folder).partition(":")
    if runs_in_one_process(spark) and scheme == "file" and kind in (None, "embedded"):
        return JdbcWarehouse(spark, f"jdbc:derby:{path};create=true")
    if kind not in (None, "files"):
        raise ValueError(f"This session cannot use a warehouse of kind '{kind}'")
    if kind is None:
        log.warning(
            "%surl is not set; writing Parquet tables to %s", SETTINGS_PREFIX, path
        )
    return FolderWarehouse(spark, fallback_folder)
