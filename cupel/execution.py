"""Utilities for shared scratch storage, checkpointing, caching and concurrent Spark actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cupel.sources import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

# Files up to this size are usually a single row group or gzip stream, so they are not splittable.
_SMALL_INPUT_BYTES = 128 << 20
# Parsing this much compressed text outweighs the task startup overhead.
_MIN_PARTITION_BYTES = 256 << 10
# Enough for several waves of tasks on a few thousand cores.
_MAX_AGGREGATION_TASKS = 16_384
# Each vectored read thread retains an off-heap buffer the size of a column chunk.
_NON_VECTORED_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}
# A batch includes the row that exceeds this limit, and Arrow rounds buffers up to a power of two.
BATCH_BYTES = 2_000_000


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    On a cluster, it must be configured via ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory when it is unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cupel/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so downstream steps benefit from column pruning."""
    return write_parquet(rows, make_unique_path(rows.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer like ``checkpoint_to_parquet`` whose output is deleted on exit."""
    with filesystem.temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/cupel", label
    ) as temp_dir:
        yield lambda rows: write_parquet(rows, f"{temp_dir}/{uuid.uuid4().hex}")


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read them back.

    Shuffle files are no longer needed after the write, so they are cleaned up immediately. If left
    to garbage collection, they would accumulate on executor disks over the steps of a long job.
    """
    spark = rows.sparkSession
    # Only toggle the setting if it was disabled, so concurrent writes cannot leave it enabled.
    if was_disabled := spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "false":
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return (
        spark.read.schema(rows.schema)
        .options(**_NON_VECTORED_READ_OPTIONS)
        .parquet(filesystem.literal(path))
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable vectored Parquet reads and limit the Arrow batch size.

    Spark's defaults suit small rows. With full documents, they allocate off-heap buffers of tens
    of megabytes, which the executor process retains long after the task finishes.
    """
    arrow_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    return configured(spark, _NON_VECTORED_READ_OPTIONS | arrow_settings)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files to parallelize expensive per-row work.

    Spark reads a few megabytes of compressed text in one task, which can take many seconds to
    parse. Input that is already large enough to use all cores is returned as is, with no shuffle.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(files) >= parallelism:
        return rows
    total_bytes = sum(filesystem.get_file_size(spark, unquote(file)) for file in files)
    num_partitions = min(parallelism, total_bytes // _MIN_PARTITION_BYTES)
    if (
        num_partitions <= 2 * len(files)
        or total_bytes > len(files) * _SMALL_INPUT_BYTES
    ):
        return rows
    return rows.repartition(num_partitions)


def limit_aggregation_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count before an aggregation with large state, such as a sketch.

    Each task sends its partial state per group to a single merge task. With one task per block of
    a huge table, the merge task would receive hundreds of gigabytes. Coalescing adds no shuffle.
    """
    return rows.coalesce(_MAX_AGGREGATION_TASKS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave executors idle.

    Results are returned in order. If an action fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
