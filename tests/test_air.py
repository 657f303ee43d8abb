"""Tests for air-quality job outputs, idempotency and failure recovery."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.plans.air import facts, lake, queries, sql
from cupel.plans.air.corrections import CorrectedFacts
from cupel.plans.air.readings import Period, filter_for_gold
from cupel.sources.inputs import read_input
from cupel.sources.schemas import AIR_READINGS, POLLUTANTS
from tests.builders import utc_datetime, weather_observation, air_reading
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_file_mtimes,
    list_folders_with_files,
    create_df,
    run_sql,
    sql_rows,
    stopping_at,
    write_inputs,
)


@pytest.fixture
def readings(spark, odd_dir):
    return read_input(spark, odd_dir, "air_readings")


def assert_stored(spark, path, expected_sql, data_dir):
    columns = run_sql(expected_sql, data_dir).column_names
    assert_matches_sql(
        spark.read.parquet(str(path)).select(columns), expected_sql, data_dir
    )


def test_default_means_group_by_day_of_month_and_include_duplicates(spark):
    rows = [air_reading(pm25_ppm=1.0)] * 2 + [
        air_reading(hour=(2022, 9, 1, 0), pm25_ppm=7.0)
    ]
    filtered_df = filter_for_gold(create_df(spark, AIR_READINGS, rows))
    columns = ["time_id", "pm25_ppm_daily", "pm25_ppm_monthly", "pm25_ppm_yearly"]
    default_df = facts.facts(filtered_df).select(columns)
    assert_rows_equal(
        default_df, [("2022-8-1-0", 3.0, 1.0, 3.0), ("2022-9-1-0", 3.0, 7.0, 3.0)]
    )
    calendar_df = facts.facts(
        filtered_df, facts.CALENDAR_PERIOD_KEYS, count_repeats=False
    ).select(columns)
    assert_rows_equal(
        calendar_df, [("2022-8-1-0", 1.0, 1.0, 4.0), ("2022-9-1-0", 7.0, 7.0, 4.0)]
    )


def test_feed_quarantines_invalid_lines_and_loads_valid_ones_into_gold(
    spark, odd_dir, tmp_path
):
    queries.air_feed_to_silver(spark, odd_dir, str(tmp_path), delivery="day 1")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/air_measurements/day 1/outcome=quarantined"
    )
    assert quarantined_df.where("rejected.line LIKE '{%'").count() == 6

    silver_df = read_input(spark, str(tmp_path), "air_readings")
    appended_df = lake.append_increment(
        silver_df, f"{tmp_path}/gold", period=Period(2022, (10,))
    )
    expected = [("2022-10-6-7", 15.0, 3.0), ("2022-10-6-8", 1.0, None)]
    assert_rows_equal(appended_df.select("time_id", "pm25_ppm", "o3_ppm"), expected)


def test_incremental_load_reads_watermark_from_gold_and_loads_each_file_once(
    spark, readings, odd_dir, tmp_path
):
    gold_dir = str(tmp_path)
    earlier_df = readings.where(
        F.col("file_modified_at") <= timestamp_literal(queries.WATERMARK)
    )
    n_earlier = lake.append_increment(
        earlier_df, gold_dir, utc_datetime("2000-01-01")
    ).count()
    with stopping_at("load_log/air"):
        lake.append_increment(readings, gold_dir)
    appended_df = lake.append_increment(readings, gold_dir)

    assert_matches_sql(appended_df, sql.NEW_FACTS, odd_dir)
    assert (
        spark.read.parquet(f"{gold_dir}/fact").count()
        == n_earlier + appended_df.count()
    )
    assert_stored(spark, tmp_path / "location", sql.LOCATION_DIMENSION, odd_dir)
    assert_stored(spark, tmp_path / "time", sql.TIME_DIMENSION, odd_dir)
    assert (
        "utc_year"
        in pq.read_schema(next(tmp_path.glob("time/year=2022/*.parquet"))).names
    )

    mtimes_before = get_file_mtimes(gold_dir)
    assert all(name.endswith(".parquet") for name in mtimes_before)
    assert lake.append_increment(readings, gold_dir, queries.WATERMARK).isEmpty()
    assert get_file_mtimes(gold_dir) == mtimes_before


def test_lake_run_matches_rebuild_after_failure_between_table_writes(
    spark, odd_dir, tmp_path
):
    gold_dir = str(tmp_path)
    lake.run_lake(spark, odd_dir, gold_dir, until=queries.WATERMARK)
    with stopping_at("/time"):
        lake.run_lake(spark, odd_dir, gold_dir)
    lake.run_lake(spark, odd_dir, gold_dir)
    assert_matches_sql(lake.get_gold_status(spark, gold_dir), sql.GOLD_STATUS, odd_dir)
    assert_stored(spark, tmp_path / "fact", sql.ALL_FACTS, odd_dir)

    mtimes_before = get_file_mtimes(gold_dir)
    lake.run_lake(spark, odd_dir, gold_dir)
    assert get_file_mtimes(gold_dir) == mtimes_before


def test_dimensions_are_updated_when_period_is_extended(spark, odd_dir, tmp_path):
    lake.run_lake(spark, odd_dir, str(tmp_path), queries.WATERMARK, Period(2022, (9,)))
    lake.run_lake(spark, odd_dir, str(tmp_path))
    assert_stored(spark, tmp_path / "location", sql.LOCATION_DIMENSION, odd_dir)
    assert_stored(spark, tmp_path / "time", sql.TIME_DIMENSION, odd_dir)


def test_rebuild_is_idempotent_and_rejects_incremental_appends(
    spark, odd_dir, tmp_path
):
    queries.air_fact_rebuild(spark, odd_dir, str(tmp_path))
    rebuilt_df = queries.air_fact_rebuild(spark, odd_dir, str(tmp_path))
    with pytest.raises(ValueError, match="rebuilt facts"):
        queries.air_gold_increment(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rebuilt_df, sql.ALL_FACTS, odd_dir)
    assert list_folders_with_files(tmp_path) == {"fact/utc_year=2022"}


def test_weather_is_loaded_without_new_air_files(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "silver", air_readings=[], weather_readings=[weather_observation()]
    )
    lake.run_lake(spark, data_dir, f"{tmp_path}/gold")
    non_empty_tables_df = lake.get_gold_status(spark, f"{tmp_path}/gold").where(
        "n_rows > 0"
    )
    assert collect_rows(non_empty_tables_df) == [
        ("weather", 1, utc_datetime("2022-08-31 12:00"))
    ]


def test_corrections_merge_handles_out_of_order_batches_and_retries(
    spark, readings, odd_dir, tmp_path
):
    table = CorrectedFacts(spark, str(tmp_path))
    filtered_df = filter_for_gold(readings)
    is_earlier = F.col("file_modified_at") <= timestamp_literal(queries.WATERMARK)
    table.merge(filtered_df.where(~is_earlier))
    with stopping_at("/corrected_fact"):
        table.merge(filtered_df.where(is_earlier))
    table.merge(filtered_df.where(is_earlier))
    assert_matches_sql(table.read(), sql.CORRECTED_FACTS, odd_dir)

    mtimes_before = get_file_mtimes(table.facts.path)
    table.merge(filtered_df.where("location = 'Quay'"))
    rewritten_files = get_file_mtimes(table.facts.path).keys() - mtimes_before.keys()
    assert len({path.split("/")[1] for path in rewritten_files}) == 1
    assert_matches_sql(table.read(), sql.CORRECTED_FACTS, odd_dir)


def test_pm25_regression_matches_numpy(spark, sample_dir):
    observations = defaultdict(list)
    hourly_sql = f"SELECT country, temp, humidity, wind_speed, pm25_ppm FROM ({sql.HOURLY_OBSERVATIONS})"
    for country, *values in sql_rows(hourly_sql, sample_dir):
        if None not in values:
            observations[country].append([1.0, *values])

    expected = {}
    for country, rows in observations.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        if len(y) >= 30:
            coefficients, (residual,), *_ = np.linalg.lstsq(x, y)
            expected[country, len(y)] = pytest.approx(
                (*coefficients, 1 - residual / (len(y) * y.var()))
            )
    actual = collect_rows(queries.pm25_weather_regression(spark, sample_dir))
    assert actual and {row[:2]: row[2:] for row in actual} == expected


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    exact_sql = " UNION ALL ".join(
        f"""SELECT country, utc_year, utc_month, '{name}', list({name}_ppm ORDER BY {name}_ppm)
            FROM air_readings WHERE {name}_ppm >= 0 AND utc_year + utc_month IS NOT NULL
            GROUP BY ALL"""
        for name in POLLUTANTS
    )
    groups = {row[:4]: row[4] for row in sql_rows(exact_sql, sample_dir)}
    actual = {
        row[:4]: row[4:]
        for row in collect_rows(queries.approx_air_percentiles(spark, sample_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (n, *estimates) in actual.items():
        assert n == len(groups[key]) and estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(groups[key], estimate) + 1
            max_rank = bisect_right(groups[key], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.005 * n - 1 <= probability * n <= max_rank + 0.005 * n + 1
            )
