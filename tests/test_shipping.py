"""Tests for manifest job outputs, idempotent reruns and failure recovery."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from cupel.operators.shaping import convert_column_case
from cupel.plans.shipping import gold, lake, merges, queries, sql
from cupel.plans.shipping.silver import (
    RULES,
    YEAR_COLUMN,
    CleaningReport,
    Manifests,
    clean,
    read_manifests,
    write_silver,
)
from cupel.sinks.warehouse import FolderWarehouse
from cupel.sinks.yearly import overwrite_years, yearly_table
from cupel.sources.csv_files import MalformedFileError
from tests.builders import utc_datetime
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_text_files,
    collect_rows,
    get_file_mtimes,
    list_folders_with_files,
    sql_rows,
    stopping_at,
)


@pytest.fixture
def raw(spark, odd_dir):
    return read_manifests(spark, odd_dir)


def test_write_silver_reports_unparseable_dates_and_partitions_csv_by_year(
    spark, raw, tmp_path
):
    silver_table = yearly_table(spark, str(tmp_path), YEAR_COLUMN)
    report = write_silver(raw.header, RULES.header, silver_table)
    assert report == CleaningReport(n_raw=15, n_kept=14, n_unreadable=6)
    assert list_folders_with_files(tmp_path) == {
        f"{YEAR_COLUMN}={year}" for year in range(2018, 2022)
    }
    csv_headers = {path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")}
    assert csv_headers == {
        "line_id,identifier,estimated_arrival_date,actual_arrival_date"
    }

    mtimes_2018 = get_file_mtimes(tmp_path / f"{YEAR_COLUMN}=2018")
    write_silver(raw.header.where("line_id = 1"), RULES.header, silver_table)
    assert silver_table.read().where(f"{YEAR_COLUMN} = 2019").count() == 1
    assert get_file_mtimes(tmp_path / f"{YEAR_COLUMN}=2018") == mtimes_2018


def test_gold_accepts_title_case_silver_columns(raw, odd_dir):
    title_case_silver = Manifests(
        *(convert_column_case(df, str.title) for df in clean(raw))
    )
    assert_matches_sql(
        gold.build_shipments(title_case_silver), sql.GOLD_SHIPMENTS, odd_dir
    )


def test_lake_pipeline_runs_on_csv_partitioned_by_year(spark, tmp_path):
    files = {
        f"ship_headers/{YEAR_COLUMN}=2018/1.csv": (
            "Actual_Arrival_Date,Identifier,Estimated_Arrival_Date\n"
            "2018-05-03 12:00:00,001,2018-05-01\n"
            "2018-06-30,001,2018-05-01\n"
        ),
        f"ship_hazmat/{YEAR_COLUMN}=2018/1.csv": "identifier,container_number,hazmat_code\n001,C,03\n",
        f"ship_cargo/{YEAR_COLUMN}=2018/1.csv": "identifier,container_number\n002,NC\n003,\n",
        f"ship_cargo/{YEAR_COLUMN}=2019/1.csv": "identifier,container_number\n004,NC\n",
    }
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    layer_dirs = (
        write_text_files(tmp_path / "raw", files),
        f"{tmp_path}/silver",
        f"{tmp_path}/gold",
    )
    counts = collect_rows(
        lake.run_lake(spark, *layer_dirs, warehouse, years=[2018, 2020])
    )

    dates = (utc_datetime("2018-05-01"), utc_datetime("2018-05-03 12:00"))
    expected = [
        ("001", 2018, 2018.0, *dates, "C", "03", "Empty", "Empty", "Empty", None, 2.5),
        ("002", 2018, *[None] * 8, "Empty", None),
    ]
    assert_rows_equal(warehouse.read(lake.SHIPMENT_TABLE, [2018, 2019]), expected)
    assert [n_rows for year, _, n_rows in counts if year == 2020] == [0] * 8


def test_input_missing_key_column_is_rejected_before_any_write(spark, tmp_path):
    csv_path = f"ship_cargo/{YEAR_COLUMN}=2019/1.csv"
    silver_dir = f"{tmp_path}/silver"
    raw_dir = write_text_files(
        tmp_path / "raw", {csv_path: "identifier,container_number\n1,C\n"}
    )
    queries.ship_cargo_silver(spark, raw_dir, silver_dir)
    mtimes_before = get_file_mtimes(silver_dir)
    write_text_files(tmp_path / "raw", {csv_path: "identifier;container_number\n1;C\n"})
    with pytest.raises(MalformedFileError, match="no column container_number"):
        queries.ship_cargo_silver(spark, raw_dir, silver_dir)
    assert get_file_mtimes(silver_dir) == mtimes_before


@pytest.mark.parametrize("table_format", ["csv", "orc"])
def test_gold_is_built_from_stored_silver_only(spark, odd_dir, tmp_path, table_format):
    for name, raw_df, rules in zip(
        Manifests._fields, read_manifests(spark, odd_dir), RULES
    ):
        write_silver(
            raw_df,
            rules,
            lake.silver_table(spark, f"{tmp_path}/silver", name, table_format),
        )
    shipments = lake.silver_to_gold(
        spark, f"{tmp_path}/silver", f"{tmp_path}/gold", table_format
    )
    assert_matches_sql(shipments, sql.GOLD_SHIPMENTS, odd_dir)
    assert all(file.endswith(f".{table_format}") for file in get_file_mtimes(tmp_path))


def test_interrupted_lake_pipeline_resumes_after_completed_steps(
    spark, odd_dir, tmp_path
):
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    layer_dirs = (odd_dir, f"{tmp_path}/silver", f"{tmp_path}/gold")
    run_pipeline = partial(lake.run_lake, spark, *layer_dirs, warehouse)
    with stopping_at("warehouse/shipment", after_writing=True):
        run_pipeline(journal_folder=f"{tmp_path}/journal")
    silver_mtimes = get_file_mtimes(tmp_path / "silver")

    assert_matches_sql(
        run_pipeline(journal_folder=f"{tmp_path}/journal"), sql.LAYER_COUNTS, odd_dir
    )
    assert get_file_mtimes(tmp_path / "silver") == silver_mtimes
    assert_matches_sql(run_pipeline(), sql.LAYER_COUNTS, odd_dir)
    loaded_df = warehouse.read(lake.SHIPMENT_TABLE, range(2017, 2022))
    assert_matches_sql(loaded_df, sql.GOLD_SHIPMENTS, odd_dir)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (queries.ship_header_warehouse, sql.WAREHOUSE_HEADERS),
        (queries.ship_warehouse_load, sql.WAREHOUSE_TOTALS),
    ],
    ids=["headers", "shipments"],
)
def test_load_into_provided_warehouse_is_idempotent(
    spark, odd_dir, tmp_path, job, expected
):
    warehouse = FolderWarehouse(spark, f"{tmp_path}/given")
    job(spark, odd_dir, str(tmp_path), warehouse)
    assert_matches_sql(job(spark, odd_dir, str(tmp_path), warehouse), expected, odd_dir)
    assert get_file_mtimes(warehouse.folder)


def test_merge_filings_is_order_independent_and_recovers_from_failure(
    spark, raw, odd_dir, tmp_path
):
    table = merges.filings_table(spark, str(tmp_path))
    merges.merge_filings(table, raw.header, 2020)
    with stopping_at("/filings"):
        merges.merge_filings(table, raw.header, 2019)
    for year in (2019, 2021, 2018):
        merges.merge_filings(table, raw.header, year)
    assert_matches_sql(
        merges.read_current_shipments(table), sql.CURRENT_SHIPMENTS, odd_dir
    )


def test_late_arriving_hazmat_merges_into_gold_idempotently(
    spark, raw, odd_dir, tmp_path
):
    silver = clean(raw)
    gold_table = lake.gold_table(spark, str(tmp_path))
    overwrite_years(
        gold_table, gold.build_shipments(silver._replace(hazmat=silver.hazmat.limit(0)))
    )
    no_hazmat_mtimes = get_file_mtimes(Path(gold_table.path, "file_year=2020"))

    merges.merge_late_hazmat(gold_table, silver.hazmat)
    assert_matches_sql(gold_table.read(gold.SCHEMA), sql.GOLD_SHIPMENTS, odd_dir)
    assert get_file_mtimes(Path(gold_table.path, "file_year=2020")) == no_hazmat_mtimes

    mtimes_after_merge = get_file_mtimes(gold_table.path)
    assert merges.merge_late_hazmat(gold_table, silver.hazmat).isEmpty()
    assert get_file_mtimes(gold_table.path) == mtimes_after_merge


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    profile = collect_rows(queries.approx_ship_profile(spark, sample_dir))
    assert len(profile) == 54
    exact_counts_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count({column}), count(DISTINCT {column}) FROM {table}"
        for table, column, _, _ in profile
    )
    for actual, expected in zip(
        sorted(profile), sorted(sql_rows(exact_counts_sql, sample_dir))
    ):
        assert actual[:3] == expected[:3]
        assert actual[2] >= actual[3] == pytest.approx(expected[3], rel=0.05)
