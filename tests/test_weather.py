"""Tests for weather job outputs, idempotent reruns and failure recovery."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cupel.plans.weather import bronze, gold, queries, sql
from cupel.sources.inputs import read_input
from cupel.sources.schemas import WEATHER_RESPONSES
from tests.builders import response_body, response
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_file_mtimes,
    list_folders_with_files,
    create_df,
    stopping_at,
)


@pytest.fixture
def write_bronze(spark, odd_dir, tmp_path):
    def write(*responses):
        sites = read_input(spark, odd_dir, "poll_sites")
        bronze.write_bronze(
            create_df(spark, WEATHER_RESPONSES, responses), sites, str(tmp_path)
        )

    return write


def test_rerun_evolves_bronze_schema_and_replaces_only_affected_partitions(
    spark, write_bronze, tmp_path
):
    # The error page is synthetic test data.
    malformed_response = response(1, "<html>")
    write_bronze(
        response(1, response_body(name="first")),
        response(3, response_body(name="other list")),
        malformed_response,
    )
    write_bronze(
        response(1, response_body(name="second", rain={"1h": 0.5})), malformed_response
    )

    hour_partition = "year=2022/month=9/day=3/hour=6"
    assert list_folders_with_files(tmp_path / "weather") == {
        f"{hour_partition}/list_index=2",
        f"{hour_partition}/list_index=3",
    }
    declared_df, evolved_df = (
        bronze.read_bronze(spark, str(tmp_path), include_extra)
        for include_extra in (False, True)
    )
    assert_rows_equal(
        evolved_df.select("name", "rain_1h"), [("second", "0.5"), ("other list", None)]
    )
    assert_rows_equal(evolved_df.select(declared_df.columns), declared_df)
    quarantined_df = spark.read.parquet(f"{tmp_path}/weather_quarantine")
    assert collect_rows(quarantined_df.select("body")) == [("<html>",)]


def test_each_undeclared_field_maps_to_a_unique_column(spark, write_bronze, tmp_path):
    numbered_fields = {f"extra_{number}": number for number in range(230)}
    edge_case_fields = {
        "Name": "a",
        "uv-index": "b",
        "main_sea_level": "c",
        "rain.1h": "d",
        "雪": "e",
        "": "f",
    }
    regular_fields = {
        "uv": [2, "~"],
        "code": "12",
        "a": {"b": {"c": {"d": {"e": "{deep}"}, "none": None}}},
    }
    write_bronze(
        response(
            1, response_body(**numbered_fields, **edge_case_fields, **regular_fields)
        ),
        response(1, response_body(rain={"1h": 0.5})),
    )

    declared_df, evolved_df = (
        bronze.read_bronze(spark, str(tmp_path), include_extra)
        for include_extra in (False, True)
    )
    extra_df = evolved_df.drop(*declared_df.columns)
    actual = {
        k: v
        for row in extra_df.collect()
        for k, v in row.asDict().items()
        if v is not None
    }
    assert set(actual) == set(extra_df.columns)
    assert sorted(
        actual.pop(name) for name in extra_df.columns if "__" in name
    ) == list("abcdef")
    expected = {
        "uv": '[2,"~"]',
        "code": '"12"',
        "a_b_c_d_e": "{deep}",
        "rain_1h": "0.5",
    }
    assert actual == expected | {
        name: str(value) for name, value in numbered_fields.items()
    }


def test_silver_quarantines_invalid_responses_and_feeds_gold_job(
    spark, odd_dir, tmp_path
):
    queries.weather_bronze_to_silver(spark, odd_dir, str(tmp_path), delivery="day 1")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/weather_replies/day 1/outcome=quarantined"
    )
    assert_rows_equal(quarantined_df.select("site_id"), [(1,), *[(4,)] * 6])

    gold.append_new_files(
        read_input(spark, str(tmp_path), "weather_readings"), f"{tmp_path}/gold"
    )
    time_ids = gold.read_gold(spark, f"{tmp_path}/gold").select("time_id")
    assert_rows_equal(time_ids, [("2022-9-3-6",), ("1970-1-1-0",), (None,)])


def test_gold_load_is_idempotent_and_keeps_time_id_in_data_files(
    spark, odd_dir, tmp_path
):
    readings = read_input(spark, odd_dir, "weather_readings")
    gold_dir = f"{tmp_path}/gold"
    with stopping_at("load_log/weather"):
        gold.append_new_files(readings, gold_dir)
    gold.append_new_files(readings, gold_dir)
    assert_matches_sql(gold.read_gold(spark, gold_dir), sql.GOLD_OBSERVATIONS, odd_dir)

    mtimes_before = get_file_mtimes(gold_dir)
    gold.append_new_files(readings, gold_dir)
    assert get_file_mtimes(gold_dir) == mtimes_before
    (file,) = (tmp_path / "gold/weather/time_id_folder=2022-8-1-5").glob("*.parquet")
    assert pq.ParquetFile(file).read()["time_id"].to_pylist() == ["2022-8-1-5"]
