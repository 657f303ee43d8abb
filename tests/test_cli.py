"""Tests for the command-line interface."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from cupel.cli import discover_jobs, main
from cupel.plans.weather import sql as weather_sql
from tests.support import assert_matches_sql, write_text_files


@pytest.fixture
def cupel(spark, settings, capsys):
    """Run a CLI command in the test Spark session and return its stdout with spaces removed."""
    timezone_key = "spark.sql.session.timeZone"
    settings({timezone_key: spark.conf.get(timezone_key)})

    def run(*args, **options):
        main([*args, *(f"--{name}={value}" for name, value in options.items())])
        return re.sub(" +", "", capsys.readouterr().out)

    return run


def test_list_shows_every_job_with_its_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())
    assert descriptions["ship_gold"].startswith("Gold shipments")


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_run_writes_output_and_rejects_existing_directory(
    cupel, spark, odd_dir, tmp_path
):
    cupel("run", "city_coordinates", data=odd_dir, output=tmp_path / "out")
    with pytest.raises(SystemExit, match="exists already"):
        cupel("run", "city_coordinates", data=odd_dir, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), weather_sql.CITY_COORDINATES, odd_dir
    )


def test_any_table_can_be_profiled(cupel, odd_dir):
    assert "|lang|3|string|8|7|" in cupel("profile", "message_samples", data=odd_dir)


def test_profile_infers_and_summarizes_numeric_csv_columns(cupel, tmp_path):
    data_dir = write_text_files(
        tmp_path, {"tariff/1.csv": "code,pieces,value,none\n01,1,2,\n2,-3,0.5,\n"}
    )
    stdout = cupel("profile", "tariff", data=data_dir)
    assert re.findall("string|bigint|double", stdout) == [
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert "|value|2|1.25|" in cupel("profile", "tariff", "--numbers", data=data_dir)


def test_streaming_job_writes_tables_to_given_directory(
    cupel, spark, odd_dir, tmp_path
):
    assert "|a1|Jobfailed|true|" in cupel(
        "run", "alert_forwarding", data=odd_dir, folder=tmp_path
    )
    assert spark.read.parquet(f"{tmp_path}/outgoing").count() == 1


def test_run_forwards_supported_options_and_rejects_unsupported_ones(cupel, odd_dir):
    stdout = cupel("run", "new_silver_files", data=odd_dir, watermark="2022-10-01")
    assert re.findall(r"\w+/\w+\.parquet", stdout) == ["weather/blank.parquet"]
    with pytest.raises(SystemExit, match="takes no --watermark"):
        cupel("run", "city_coordinates", data=odd_dir, watermark="2022-10-01")


def test_lake_commands_report_table_row_counts(cupel, odd_dir, tmp_path):
    layer_dirs = {"silver": tmp_path / "silver", "gold": tmp_path / "gold"}
    assert "|2021|warehouse|1|" in cupel(
        "shipping-lake", raw=odd_dir, years=2021, **layer_dirs
    )
    assert "|quarantine|12|" in cupel("archive-lake", bronze=odd_dir, **layer_dirs)
    assert "|fact|1|" in cupel(
        "air-lake", silver=odd_dir, gold=tmp_path / "air", months=7
    )
