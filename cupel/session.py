"""Build Spark sessions with sensible defaults for the jobs.

The jobs give the same results in any session; none of them leaves a session setting changed.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Merges and micro-batches run the same plans repeatedly. Cache their generated code, and let
    # streams share it instead of giving each its own class loader.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LOCAL_DEFAULTS = {
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.host": "127.0.0.1",
    "spark.ui.showConsoleProgress": "false",
    # Task overhead is low in local mode, so even small shuffles benefit from parallel reads.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a local directory on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Without its native library, Hadoop spawns a process for every local file it creates or
    # renames. These three settings disable checksum files and avoid the more expensive rename.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
# Batch jobs favor throughput over short GC pauses and load a lot of generated code.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)
_JVM_OPTIONS_ON_LINUX = (
    "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)


def build_session(
    app_name: str = "cupel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def local_session(
    cores: int,
    checkpoint_dir: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session on the loopback interface, for small datasets and tests."""
    platform_jvm_options = _JVM_OPTIONS_ON_LINUX if sys.platform == "linux" else ""
    local_settings = {
        **_LOCAL_DEFAULTS,
        "spark.driver.defaultJavaOptions": f"{_JVM_OPTIONS} {platform_jvm_options}",
        "spark.sql.shuffle.partitions": str(cores),
    }
    if checkpoint_dir:
        local_settings["spark.checkpoint.dir"] = checkpoint_dir
    return build_session(
        master=f"local[{cores}]", settings={**local_settings, **(settings or {})}
    )
