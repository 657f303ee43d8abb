"""Track which silver files have been loaded into a gold table, for incremental loading."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.execution import checkpoint, checkpoint_to_parquet
from cupel.functions.times import from_micros, timestamp_literal
from cupel.operators.pruning import build_key_range_filter
from cupel.operators.shaping import union_with_label
from cupel.sinks.table import FileLayout, Table
from cupel.sources.schemas import FILE_COLUMNS, INT, LONG, TEXT, TIMESTAMP, struct_type

log = logging.getLogger(__name__)

# Default watermark for the first load of a gold table.
INITIAL_WATERMARK = datetime(2012, 8, 30, tzinfo=timezone.utc)
# Watermark that selects every file not yet loaded, regardless of its modification time.
MIN_WATERMARK = datetime.min.replace(tzinfo=timezone.utc)

_LOAD_LOG_SCHEMA = struct_type(
    source_file=TEXT, modified_at=TIMESTAMP, n_rows=LONG, load=INT
)


@dataclass(frozen=True)
class Load:
    """An incremental batch: the ``n_files`` files ingested by one run, and their ``rows``."""

    number: int
    n_files: int
    files: DataFrame
    rows: DataFrame


class LoadLog:
    """A small control table in the gold folder, with one row per file loaded from a source.

    Files are identified by name and modification time, so a late-arriving file can still be
    detected as new. A run calls ``next_load``, writes the batch idempotently, and only then
    commits it. A restarted run therefore gets the same load number.
    """

    def __init__(self, spark: SparkSession, gold_folder: str, source: str):
        self._table = Table(
            spark, f"{gold_folder}/load_log/{source}", layout=FileLayout.ONE_FILE
        )

    def entries(self) -> DataFrame:
        """Return every loaded file with its modification time, row count and load number."""
        return self._table.read(_LOAD_LOG_SCHEMA)

    def next_load(
        self, silver_df: DataFrame, watermark: datetime | None = None
    ) -> Load | None:
        """Return the batch of unprocessed files strictly after the watermark, or None if empty.

        The watermark defaults to the latest modification time in the log, or ``INITIAL_WATERMARK``
        on the first load. Already loaded files after the watermark are only read for row counts.
        """
        n_loads, default_watermark = self._progress()
        modified_at = F.col("file_modified_at")
        candidates_df = silver_df.where(
            modified_at > timestamp_literal(watermark or default_watermark)
        )
        loaded_df = (
            self.entries().select("source_file", "modified_at").toDF(*FILE_COLUMNS)
        )
        row_counts_df = candidates_df.groupBy(*FILE_COLUMNS).agg(
            F.count("*").alias("n_rows")
        )
        new_files_df = checkpoint_to_parquet(
            row_counts_df.join(loaded_df, list(FILE_COLUMNS), "left_anti"), "new-files"
        )
        n_files, earliest_micros = new_files_df.agg(
            F.count("*"), F.unix_micros(F.min(modified_at))
        ).first()
        if not n_files:
            log.info("No file is new for %s", self._table.path)
            return None
        recent_df = silver_df.where(
            modified_at >= timestamp_literal(from_micros(earliest_micros))
        )
        batch_df = recent_df.join(new_files_df, list(FILE_COLUMNS), "left_semi").select(
            *silver_df.columns
        )
        return Load(n_loads + 1, n_files, new_files_df, batch_df)

    def commit(self, load: Load) -> None:
        """Record a completed load. The commit is atomic because it writes a single file."""
        self._table.append(
            load.files.withColumn("load", F.lit(load.number)).toDF(
                *_LOAD_LOG_SCHEMA.names
            )
        )
        log.info(
            "Load %d of %s took %d files", load.number, self._table.path, load.n_files
        )

    def _progress(self) -> tuple[int, datetime]:
        aggregates = F.max("load"), F.unix_micros(F.max("modified_at"))
        n_loads, latest_micros = (
            self.entries().agg(*aggregates).first() if self._table.exists() else (0, 0)
        )
        return (
            (n_loads, from_micros(latest_micros)) if n_loads else (0, INITIAL_WATERMARK)
        )


def summarize_files_after(
    sources: Mapping[str, DataFrame], watermark: datetime
) -> DataFrame:
    """Return each source's files strictly after ``watermark``, along with its next watermark."""
    files_by_source = {
        name: _find_files_after(silver_df, watermark)
        for name, silver_df in sources.items()
    }
    new_files_df = checkpoint(union_with_label(files_by_source, "source"))
    watermarks_df = new_files_df.groupBy("source").agg(
        F.max("modified_at").alias("next_watermark")
    )
    return new_files_df.join(F.broadcast(watermarks_df), "source")


def _find_files_after(silver_df: DataFrame, watermark: datetime) -> DataFrame:
    """Find files by modification time, then count by name to include each file's earlier rows."""
    new_df = silver_df.where(F.col("file_modified_at") > timestamp_literal(watermark))
    files_df = (
        silver_df.where(build_key_range_filter(new_df, "source_file"))
        .groupBy("source_file")
        .agg(
            F.max("file_modified_at").alias("modified_at"), F.count("*").alias("n_rows")
        )
    )
    return files_df.where(F.col("modified_at") > timestamp_literal(watermark))
