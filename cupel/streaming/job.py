"""Shared utilities for streaming jobs.

Spark checkpoints the files in each micro-batch and reruns an unfinished batch after a restart.
All jobs write idempotently, which gives end-to-end exactly-once semantics.
No job sets an event-time watermark, since that would drop late rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cupel.execution import persisted
from cupel.sinks.merge import upsert
from cupel.sinks.table import FileLayout, Table


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries and a callable that reads their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. Stop all if one fails."""
        try:
            while any(query.isActive for query in self.queries):
                for query in self.queries:
                    query.awaitTermination(1)
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with trigger interval ``every``, e.g. '1 minute', or availableNow if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its ID.

    Disable ``cache`` if the callback reads the batch only once.
    """

    def process_with_cache(batch_df: DataFrame, number: int) -> None:
        with persisted(batch_df):
            process_batch(batch_df, number)

    writer = build_stream_writer(stream, f"{folder}/checkpoint", every).outputMode(
        "update"
    )
    return writer.foreachBatch(process_with_cache if cache else process_batch).start()


def batch_table(
    spark: SparkSession,
    path: str,
    *partition_by: str,
    layout: FileLayout = FileLayout.AS_COMPUTED,
) -> Table:
    """Return a table for ``append_batch``, partitioned by ``partition_by`` and then by batch ID."""
    return Table(spark, path, (*partition_by, "batch"), layout)


def append_batch(
    table: Table, df: DataFrame, number: int, **metrics: Column
) -> dict[str, Any]:
    """Append a batch and return its ``metrics``. A retry overwrites the batch's partitions."""
    return table.replace_partitions(df.withColumn("batch", F.lit(number)), **metrics)


def upsert_stream(
    stream: DataFrame,
    folder: str,
    table: Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert a stream into ``table``, keeping the row with the highest ``order_by`` values per key.

    Order by time to keep the latest observation, or by count to keep the current value of a
    running aggregate.
    """
    return start_foreach_batch(
        stream,
        folder,
        lambda batch_df, _: upsert(table, batch_df, keys, order_by),
        every,
    )
