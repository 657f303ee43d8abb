"""Quarantine invalid rows so that they are never silently dropped."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.sinks.merge import append_missing
from cupel.sinks.table import Table
from cupel.sources.schemas import TEXT, struct_type


class QuarantineSplit(NamedTuple):
    """Valid and quarantined rows. Each input row appears in exactly one of the two."""

    kept: DataFrame
    quarantined: DataFrame


class QuarantineStore:
    """Parsed rows in the two folders ``outcome=kept`` and ``outcome=quarantined``.

    One pass writes both, so text is parsed once. Later steps start from these files, which unlike
    a cache outlive the executors that made them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, ("outcome",))

    def overwrite(self, df: DataFrame, usable: Column) -> None:
        """Overwrite the store, keeping rows that satisfy ``usable`` and quarantining the rest."""
        outcome = F.when(usable, "kept").otherwise("quarantined")
        self._table.overwrite(df.withColumn("outcome", outcome))

    def read(self, schema: StructType) -> QuarantineSplit:
        """Read back the valid and quarantined rows."""
        stored_df = self._table.read(StructType([*schema, *struct_type(outcome=TEXT)]))
        return QuarantineSplit(
            *(
                stored_df.where(F.col("outcome") == name).drop("outcome")
                for name in QuarantineSplit._fields
            )
        )


def append_to_quarantine(table: Table, rejected_df: DataFrame) -> None:
    """Append deduplicated rejected rows to a persistent table, with counts in ``n_copies``."""
    append_missing(
        table,
        rejected_df.groupBy(*rejected_df.columns).agg(F.count("*").alias("n_copies")),
    )
