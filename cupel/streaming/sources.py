"""Streaming readers for the inputs in a data directory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.sources import filesystem
from cupel.sources.inputs import FILE_READERS, has_parquet_input, read_input, table_path
from cupel.sources.schemas import INPUTS

# Split even a small backlog into about this many batches to limit the work lost on interruption.
TARGET_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 1_000
_MIN_ROWS_PER_FILE = 10_000


def stream_input(
    spark: SparkSession,
    folder: str,
    name: str,
    job_folder: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read an input as a stream with its declared schema.

    Directories of raw or Parquet files are read in place and monitored for new files. A
    single-file table is replayed as a stream.
    """
    if name in FILE_READERS and not has_parquet_input(spark, folder, name):
        reader = spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        return FILE_READERS[name](reader, f"{folder}/{name}").select(*columns)
    if filesystem.is_folder(spark, table_path(folder, name)):
        return read_parquet_stream(
            spark, table_path(folder, name), INPUTS[name]
        ).select(*columns)
    return replay_as_stream(
        read_input(spark, folder, name).select(*columns), f"{job_folder}/replay/{name}"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = (
        min(math.ceil(num_files / TARGET_BATCH_COUNT), MAX_FILES_PER_BATCH)
        or MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(df: DataFrame, path: str) -> DataFrame:
    """Replay a static DataFrame as a stream, e.g. for a backfill.

    Micro-batches read whole files, so the rows are first copied to ``path`` in files sized to let
    each batch use all cores. A restart reuses the completed copy and resumes with the same files.
    """
    spark = df.sparkSession
    marker_path = f"{path}/_complete"
    if not filesystem.exists(spark, marker_path):
        rows_per_batch = math.ceil(df.count() / TARGET_BATCH_COUNT)
        files_per_batch = min(
            rows_per_batch // _MIN_ROWS_PER_FILE, spark.sparkContext.defaultParallelism
        )
        rows_per_file = math.ceil(rows_per_batch / max(files_per_batch, 1))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, mode="overwrite"
        )
        filesystem.write_line(spark, marker_path, "done")
    return read_parquet_stream(spark, path, df.schema)
