"""Tests for warehouse loads, using Spark's embedded Derby database, which opens no port."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from cupel.sinks import warehouse as warehouses
from cupel.sinks.table import VerificationError
from cupel.sinks.warehouse import FolderWarehouse, JdbcWarehouse, WarehouseTable
from cupel.sources.schemas import DOUBLE, INT, TEXT, TIMESTAMP, struct_type
from tests.builders import utc_datetime
from tests.support import assert_rows_equal, create_df

_SCHEMA = struct_type(Year=INT, Due=TIMESTAMP, Text=TEXT, Days=DOUBLE)
_ROWS = [
    (2018, utc_datetime("2018-03-11 02:30"), "crème\n'", 1.5),
    (2018, utc_datetime("2018-03-11 02:30"), "crème\n'", 1.5),
    (2018, None, None, None),
    (2019, utc_datetime("2919-01-01"), "", None),
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return warehouses.get_configured_warehouse(
        spark, f"{tmp_path_factory.mktemp('derby')}/db"
    )


@pytest.fixture(params=["database", "folder"])
def warehouse(request, spark, database, tmp_path):
    return (
        database
        if request.param == "database"
        else FolderWarehouse(spark, str(tmp_path))
    )


def test_load_replaces_only_requested_years(spark, warehouse):
    table = WarehouseTable("reloaded", _SCHEMA, "Year", "Due")
    warehouse.load(
        create_df(spark, _SCHEMA, [*_ROWS, (2020,)]), table, [2018, 2019, 2020]
    )
    warehouse.load(create_df(spark, _SCHEMA, _ROWS), table, [2018, 2020])
    assert_rows_equal(warehouse.read(table, [2018, 2019, 2020]), _ROWS)
    totals = warehouse.totals(table, {"n": ("COUNT", "Text"), "days": ("SUM", "Days")})
    assert_rows_equal(totals, [(2018, 2, 3.0), (2019, 1, None)])


def test_load_detects_and_recovers_from_duplicate_task_commit(spark, database):
    table = WarehouseTable("doubled", _SCHEMA, "Year", "Due")
    original_append = JdbcWarehouse._append
    repeat_counts = iter([1, 2, 1])

    def append_repeatedly(*args):
        for _ in range(next(repeat_counts)):
            original_append(*args)

    with patch.object(JdbcWarehouse, "_append", append_repeatedly):
        database.load(create_df(spark, _SCHEMA, _ROWS), table, [2018])
    assert_rows_equal(database.read(table, [2018]), _ROWS[:3])


def test_load_fails_on_persistent_row_count_mismatch(spark, database):
    table = WarehouseTable("lossy", _SCHEMA, "Year", "Due")
    df = create_df(spark, _SCHEMA, _ROWS)
    database.load(df, table, [])
    with patch.object(JdbcWarehouse, "_append"), pytest.raises(VerificationError):
        database.load(df, table, [2018])


def test_connection_uses_session_config_and_repr_hides_password(spark, settings):
    # The URL and password are dummy values.
    url = "jdbc:postgresql://db.example/lake"
    password = "not-a-real-password"
    settings(
        {"spark.cupel.warehouse.url": url, "spark.cupel.warehouse.password": password}
    )
    jdbc_warehouse = warehouses.get_configured_warehouse(spark, "unused")
    assert (jdbc_warehouse.url, jdbc_warehouse.properties) == (
        url,
        {"password": password},
    )
    assert jdbc_warehouse.batch_size == 10_000
    assert password not in repr(jdbc_warehouse)


def test_cluster_without_jdbc_url_falls_back_to_files_with_warning(spark, caplog):
    with patch.object(warehouses, "runs_in_one_process", return_value=False):
        assert warehouses.get_configured_warehouse(spark, "/lake") == FolderWarehouse(
            spark, "/lake"
        )
    assert "url is not set" in caplog.text


def test_kind_setting_selects_warehouse_backend(spark, settings, caplog):
    settings({"spark.cupel.warehouse.kind": "files"})
    assert warehouses.get_configured_warehouse(spark, "/lake") == FolderWarehouse(
        spark, "/lake"
    )
    assert not caplog.text
    settings({"spark.cupel.warehouse.kind": "jdbc"})
    with pytest.raises(ValueError, match="jdbc"):
        warehouses.get_configured_warehouse(spark, "/lake")
