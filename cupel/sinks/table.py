"""Data lake tables, stored as folders of files that any Spark reader can open."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.shaping import alias_columns, column, create_empty_df
from cupel.sources import csv_files, filesystem

_READ_OPTIONS = {"csv": csv_files.READ_OPTIONS}
_WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS}
# Marker and summary files break warehouse loads that copy every file under a prefix.
_NO_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.summary.metadata.level": "NONE",
}
# Appends stage task output in a folder named after this attempt ID and commit everything in it.
# With the default ID of 0, that would include files left over from an earlier killed append.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
# Hive-style partition naming: the placeholder for missing values and the characters to escape.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Partition values as strings, for all partition columns or only the leading ones.
Partition = tuple[str | None, ...]


class FileLayout(Enum):
    """How rows are distributed across a table's files."""

    AS_COMPUTED = auto()
    """No shuffle. Suitable when each task writes to only a few partitions."""
    BALANCED = auto()
    """Evenly sized files: small partitions are coalesced and large ones are split across tasks."""
    ONE_FILE = auto()
    """One file per partition. Only for tables with inherently small partitions."""


class VerificationError(RuntimeError):
    """The data read back does not match the data written."""


@dataclass(frozen=True)
class Table:
    """A table's location and storage settings. ``sort_by`` orders the rows within each file."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    layout: FileLayout = FileLayout.AS_COMPUTED
    format: str = "parquet"
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The rows stored now. With a schema, a table that was never written reads as empty."""
        if schema is None:
            return self._reader().load(self.path)
        return self._read_folders([self.path], schema)

    def read_partitions(
        self, partitions: Iterable[Partition], schema: StructType
    ) -> DataFrame:
        """Read the given partitions without listing any other partition folders."""
        return self._read_folders(map(self._folder, partitions), schema)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in ``df``, which fetches less than a file listing."""
        partitions_df = df.select(*self.partition_by).distinct()
        strings_df = partitions_df.select(
            *(F.col(name).cast("string") for name in self.partition_by)
        )
        return [tuple(row) for row in strings_df.collect()]

    def overwrite(self, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite the whole table and return the ``metrics`` observed during the write."""
        return self._write(
            df, metrics, mode="overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Like ``overwrite``, but replace only the partitions present in ``df``."""
        return self._write(
            df, metrics, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent; use ``merge.append_missing`` to avoid duplicates."""
        self._write(
            df, {}, mode="append", **{_ATTEMPT_ID_KEY: str(secrets.randbits(31))}
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(df)
        return self.read(df.schema)

    def store_changed(
        self, df: DataFrame, source: DataFrame | None = None
    ) -> DataFrame:
        """Like ``store``, but skip the write if the data's fingerprint is unchanged.

        Downstream jobs track files and would treat rewritten ones as new data. If rounding can
        make ``df`` vary between runs, pass the ``source`` it is derived from to fingerprint instead.
        """
        hashes_df = (df if source is None else source).select(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        hash_sum = F.sum(F.col("lot").cast("decimal(38)"))
        fingerprint = "{} {}".format(
            *hashes_df.toDF("lot").agg(F.count("*"), hash_sum).first()
        )
        marker_path = f"{self.path}/_fingerprint"
        if (
            filesystem.read_marker(self.spark, marker_path)
            != f"{self.format} {fingerprint}"
        ):
            self.overwrite(df)
            filesystem.write_line(
                self.spark, marker_path, f"{self.format} {fingerprint}"
            )
        return self.read(df.schema)

    def store_verified(self, df: DataFrame) -> DataFrame:
        """Like ``store``, but also verify the schema and row count of the written files.

        Requires a self-describing format such as Parquet.
        """
        n_rows = self.overwrite(df, n_rows=F.count("*"))["n_rows"]
        if n_rows:
            file_schema = df.drop(*self.partition_by).schema
            verify_write(self.read().drop(*self.partition_by), file_schema, n_rows)
        return self.read(df.schema)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).options(
            **_READ_OPTIONS.get(self.format, {})
        )

    def _read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        existing_folders = [
            folder for folder in set(folders) if filesystem.exists(self.spark, folder)
        ]
        if not existing_folders:
            return create_empty_df(self.spark, schema)
        reader = self._reader().schema(schema).option("basePath", self.path)
        return reader.load(list(map(filesystem.literal, existing_folders))).select(
            *map(column, schema.names)
        )

    def _folder(self, partition: Partition) -> str:
        def escape_value(value: str | None) -> str:
            return _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
            )

        segments = (
            f"{name}={escape_value(value)}"
            for name, value in zip(self.partition_by, partition)
        )
        return "/".join([self.path, *segments])

    def _write(
        self, df: DataFrame, metrics: dict[str, Column], **write_options: str
    ) -> dict[str, Any]:
        # Observe after the layout shuffle: Spark drops metrics observed upstream of an empty shuffle.
        df, observation = self._arrange(df), Observation()
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        if metrics:
            df = df.observe(observation, *alias_columns(metrics))
        options = {
            **_NO_MARKER_OPTIONS,
            **_WRITE_OPTIONS.get(self.format, {}),
            **write_options,
        }
        df.write.partitionBy(*self.partition_by).save(self.path, self.format, **options)
        return observation.get if metrics else {}

    def _arrange(self, df: DataFrame) -> DataFrame:
        if self.layout is FileLayout.BALANCED:
            return df.hint("rebalance", *self.partition_by)
        if self.layout is FileLayout.ONE_FILE:
            n_tasks = (
                self.spark.sparkContext.defaultParallelism if self.partition_by else 1
            )
            return df.repartition(n_tasks, *self.partition_by)
        return df


def verify_write(
    written_df: DataFrame, schema: StructType, expected_count: int
) -> None:
    """Raise ``VerificationError`` unless ``written_df`` has the expected schema and row count."""
    actual_schema = written_df.schema.simpleString()
    expected_schema = schema.simpleString()
    if actual_schema != expected_schema:
        raise VerificationError(
            f"Wrote {expected_schema} but read back {actual_schema}"
        )
    if (actual_count := written_df.count()) != expected_count:
        raise VerificationError(
            f"Wrote {expected_count} rows but read back {actual_count}"
        )
