"""Tables partitioned by year, where a rerun overwrites only the years it processes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.shaping import create_empty_df
from cupel.sinks.table import Table


def yearly_table(
    spark: SparkSession, path: str, year_column: str, table_format: str = "csv"
) -> Table:
    """Return a table partitioned as ``<year_column>=<year>``, by default CSV with a header."""
    return Table(spark, path, (year_column,), format=table_format)


def overwrite_years(
    table: Table, df: DataFrame, years: Collection[int] = ()
) -> set[int]:
    """Overwrite each year partition present in ``df``, and truncate any others in ``years``.

    Returns the years for which rows were written.
    """
    (year_column,) = table.partition_by
    written_years = set(
        table.replace_partitions(df, years=F.collect_set(year_column))["years"]
    )
    truncate_years(table, df.schema, set(years) - written_years)
    return written_years


def truncate_years(table: Table, schema: StructType, years: Collection[int]) -> None:
    """Truncate the given years. A dynamic partition overwrite alone would keep their old files."""
    (year_column,) = table.partition_by
    for year in years:
        partition_table = Table(
            table.spark, f"{table.path}/{year_column}={year}", format=table.format
        )
        if partition_table.exists():
            partition_table.overwrite(
                create_empty_df(table.spark, schema).drop(year_column)
            )
