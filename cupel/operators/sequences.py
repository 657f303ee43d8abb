"""Change and gap detection for per-key time series.

Both operators reduce a key's rows before sorting them, so the data sorted by one task is bounded
by the time range or the output size, regardless of how many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.times import SECONDS_PER_HOUR, epoch_hour, utc_date


def build_scd2_history(
    df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per interval in which a key's value is unchanged.

    Returns the key, ``version`` (starting at 1), the value, ``valid_from``, ``valid_to`` and
    ``is_current``. If several values share a timestamp, the maximum is used. Changes are first
    detected within each day; only those and each day's first row are then sorted across days.
    """

    def filter_changes(states_df: DataFrame, window: WindowSpec) -> DataFrame:
        is_unchanged = F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
        return (
            states_df.withColumn("_same", is_unchanged)
            .where(~F.col("_same"))
            .drop("_same")
        )

    states_df = df.groupBy(key_col, time_col).agg(F.max(value_col).alias(value_col))
    daily_window = Window.partitionBy(key_col, utc_date(F.col(time_col))).orderBy(
        time_col
    )
    key_window = Window.partitionBy(key_col).orderBy(time_col)
    valid_to = F.lead(time_col).over(key_window)
    return filter_changes(filter_changes(states_df, daily_window), key_window).select(
        key_col,
        F.row_number().over(key_window).alias("version"),
        value_col,
        F.col(time_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def find_hourly_gaps(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Find ranges of consecutive missing hours between the first and last row of each key.

    Returns the key, ``gap_start`` (the first missing hour), ``gap_end`` (the next hour with a
    row) and ``missing_hours``.
    """

    def hour_to_timestamp(hour: Column) -> Column:
        return F.timestamp_seconds(hour * SECONDS_PER_HOUR)

    hours_df = df.select(key_col, epoch_hour(F.col(time_col)).alias("hour")).distinct()
    expected_hour = F.lag("hour").over(Window.partitionBy(key_col).orderBy("hour")) + 1
    gaps_df = hours_df.withColumn("expected", expected_hour).where(
        F.col("hour") > F.col("expected")
    )
    return gaps_df.select(
        key_col,
        hour_to_timestamp(F.col("expected")).alias("gap_start"),
        hour_to_timestamp(F.col("hour")).alias("gap_end"),
        (F.col("hour") - F.col("expected")).alias("missing_hours"),
    )
