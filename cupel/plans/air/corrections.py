"""A fact table that upserts late-arriving and corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import all_not_null
from cupel.plans.air.buckets import station_partitioned_table, station_bucket
from cupel.plans.air.facts import MEAN_COLUMNS, CALENDAR_PERIOD_KEYS, with_period_means
from cupel.plans.air.readings import (
    HOUR_COLUMNS,
    POSITION_COLUMNS,
    READING_COLUMNS,
    location_id,
    time_id,
)
from cupel.sources.schemas import DOUBLE, INT, TEXT, struct_type

_MERGE_KEY = ("station_bucket", "location", *POSITION_COLUMNS, *HOUR_COLUMNS)
_FACT_SCHEMA = struct_type(
    location=TEXT,
    location_id=TEXT,
    time_id=TEXT,
    utc_year=INT,
    **dict.fromkeys((*READING_COLUMNS, *MEAN_COLUMNS), DOUBLE),
)


class CorrectedFacts:
    """Fact table with one row per station, position and hour, and means by calendar period.

    Each merge appends its readings to a narrow version table, then recomputes the wide facts from
    the latest versions. Only the buckets of the affected stations are recomputed.
    """

    def __init__(
        self, spark: SparkSession, gold_folder: str, buckets: int | None = None
    ):
        self.versions = station_partitioned_table(
            spark, f"{gold_folder}/reading_versions"
        )
        self.facts = station_partitioned_table(spark, f"{gold_folder}/corrected_fact")
        self._bucket = station_bucket(spark, gold_folder, buckets)

    def merge(self, readings_df: DataFrame) -> None:
        """Upsert readings from ``filter_for_gold``, in any order. Rerun if interrupted."""
        valid_df = readings_df.where(all_not_null("location", *HOUR_COLUMNS)).select(
            "*", self._bucket
        )
        updates_df = _get_latest_readings(valid_df)
        self.versions.append(updates_df)
        affected_partitions = self.versions.partitions_of(valid_df)
        latest_df = _get_latest_readings(
            self.versions.read_partitions(affected_partitions, updates_df.schema)
        )
        facts_df = with_period_means(latest_df, latest_df, CALENDAR_PERIOD_KEYS).select(
            "*", location_id(), time_id()
        )
        self.facts.replace_partitions(
            facts_df.select(*_FACT_SCHEMA.names, "station_bucket")
        )

    def read(self) -> DataFrame:
        """Read the fact table."""
        return self.facts.read(_FACT_SCHEMA)


def _get_latest_readings(df: DataFrame) -> DataFrame:
    """Return each pollutant's maximum reading from the latest file for each merge key."""
    version_col = "file_modified_at"
    per_file_df = df.groupBy(*_MERGE_KEY, version_col).agg(
        *(F.max(name).alias(name) for name in READING_COLUMNS)
    )
    return per_file_df.groupBy(*_MERGE_KEY).agg(
        F.max(version_col).alias(version_col),
        *(F.max_by(name, version_col).alias(name) for name in READING_COLUMNS),
    )
