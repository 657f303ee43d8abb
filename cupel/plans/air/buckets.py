"""Partition gold tables by station, so that a run rewrites only the affected partitions.

A new reading changes the yearly mean on every fact of its station, but not on those of other
stations. Readings and facts are therefore partitioned by year and by a hash of the station name.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cupel.sinks.table import FileLayout, Table
from cupel.sources import filesystem

# Enough for a few hundred stations. When sizing a gold folder, use about one bucket per ten stations.
DEFAULT_BUCKETS = 8


def station_bucket(
    spark: SparkSession, gold_folder: str, buckets: int | None = None
) -> Column:
    """Return the ``station_bucket`` column. A folder's bucket count is fixed on its first run."""
    marker_path = f"{gold_folder}/_station_buckets"
    stored_buckets = filesystem.read_marker(spark, marker_path)
    if stored_buckets is None:
        stored_buckets = str(buckets or DEFAULT_BUCKETS)
        filesystem.write_line(spark, marker_path, stored_buckets)
    if buckets and buckets != int(stored_buckets):
        raise ValueError(
            f"{gold_folder} is divided into {stored_buckets} buckets, not {buckets}"
        )
    return (
        F.pmod(F.xxhash64("location"), F.lit(int(stored_buckets)))
        .cast("int")
        .alias("station_bucket")
    )


def station_partitioned_table(
    spark: SparkSession, path: str, *subpartition_cols: str
) -> Table:
    """Return a table partitioned by year, station bucket and then ``subpartition_cols``."""
    return Table(
        spark,
        path,
        ("utc_year", "station_bucket", *subpartition_cols),
        FileLayout.BALANCED,
    )
