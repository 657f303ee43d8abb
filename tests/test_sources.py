"""Tests for reading inputs in their raw source formats."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.times import timestamp_literal
from cupel.plans.archive import queries as archive
from cupel.sources.csv_files import (
    SPLIT_SETTING,
    MalformedFileError,
    read_csv_by_header,
)
from cupel.sources.inputs import read_input, read_without_schema
from cupel.sources.schemas import INPUTS
from tests.builders import utc_datetime, raw_event, epoch
from tests.support import (
    assert_rows_equal,
    write_text_files,
    collect_rows,
    write_parquet,
)


def test_csv_columns_resolve_by_name_regardless_of_order_and_case(spark, tmp_path):
    files = {
        "year=2018/a.csv": '\ufeffId,Text,n\r\n007,"a,""b""\nc",1\r\n',
        "year=2018/b [copy].csv": "n,text,id\nmany, x\\ ,008\n",
        "year=2019/exported.csv.gz": ',id,text,other\n0,009,"",z\n',
        "year=2019/empty.csv": "",
    }
    schema = StructType.fromDDL("id string, year int, text string, n long")
    expected = [
        ("007", 2018, 'a,"b"\nc', 1),
        ("008", 2018, " x\\ ", None),
        ("009", 2019, None, None),
    ]
    assert_rows_equal(
        read_csv_by_header(spark, write_text_files(tmp_path, files), schema), expected
    )


def test_missing_manifest_line_ids_are_assigned_in_file_order(spark, tmp_path):
    files = {
        "ship_cargo/identifier_year=2018/1 early.csv": "identifier\nz\ny\n",
        "ship_cargo/identifier_year=2018/2.csv": "piece_count,identifier\n"
        + "1,x\n" * 50,
        "ship_cargo/identifier_year=2019/1.csv": "identifier\nw\n",
    }
    cargo = read_input(spark, write_text_files(tmp_path, files), "ship_cargo")
    assert cargo.columns == INPUTS["ship_cargo"].names
    identifiers_by_line_id = dict(
        sorted(collect_rows(cargo.select("line_id", "identifier")))
    )
    assert "".join(identifiers_by_line_id.values()) == "zy" + "x" * 50 + "w"


def test_split_read_parallelizes_large_input_and_preserves_order(
    spark, settings, tmp_path
):
    settings({SPLIT_SETTING: "true", "spark.sql.files.maxPartitionBytes": "1k"})
    identifiers = [str(number) for number in range(3_000)]
    files = {
        "ship_cargo/1.csv": "\r\n".join(["identifier", *identifiers[:2_000]]),
        "ship_cargo/2.csv": "\n".join(["identifier", *identifiers[2_000:]]),
    }
    cargo = read_input(spark, write_text_files(tmp_path, files), "ship_cargo")
    identifiers_by_line_id = dict(
        sorted(collect_rows(cargo.select("line_id", "identifier")))
    )
    assert list(identifiers_by_line_id.values()) == identifiers
    assert cargo.select(F.spark_partition_id()).distinct().count() > 10


def test_split_read_rejects_quoted_newline(spark, settings, tmp_path):
    settings({SPLIT_SETTING: "true"})
    data_dir = write_text_files(
        tmp_path, {"1.csv": 'id,box,text\n1,C,"one\ntwo,three"\n'}
    )
    with pytest.raises(MalformedFileError, match="open quote"):
        read_csv_by_header(spark, data_dir)


def test_read_without_schema_merges_columns_across_directories(spark, tmp_path):
    files = {
        "shipper/2018/a.csv": "Shipper Name\nAcme\n",
        "shipper/2019/raw/b.csv": "city\nPorthaven\n",
    }
    shippers = read_without_schema(spark, write_text_files(tmp_path, files), "shipper")
    assert shippers.columns == ["shipper_name", "city"]
    assert_rows_equal(shippers, [("Acme", None), (None, "Porthaven")])


def test_event_files_are_discovered_in_year_and_month_partitions(spark, tmp_path):
    files = {
        "archive_lines/year=2019/month=12/2019-12-31-23.json.gz": "{}\n\n",
        "archive_lines/year=2020/month=01/2020-01-01-2.json": '{"id":\r"1"}',
    }
    actual = collect_rows(
        read_input(spark, write_text_files(tmp_path, files), "archive_lines")
    )
    assert len({line_id for line_id, _, _ in actual}) == 3
    earlier_hour = utc_datetime("2019-12-31 23:00")
    later_hour = utc_datetime("2020-01-01 02:00")
    assert_rows_equal(
        [row[1:] for row in actual],
        [(earlier_hour, "{}"), (earlier_hour, ""), (later_hour, '{"id":\r"1"}')],
    )


def test_watermark_filter_prunes_older_silver_files(spark, tmp_path):
    # Synthetic corrupt file: reading it would fail the job.
    write_text_files(tmp_path, {"air_readings/old.parquet": "broken"})
    old_path = tmp_path / "air_readings/old.parquet"
    new_path = tmp_path / "air_readings/day 2/a+b.parquet"
    write_parquet(
        new_path,
        StructType.fromDDL("location string, `pm25 ppm` double"),
        [("Quay", 1.5)],
    )
    for path, modified_at in {
        old_path: "2022-09-01 00:00:00",
        new_path: "2022-09-01 00:00:01",
    }.items():
        os.utime(path, (epoch(modified_at),) * 2)

    readings = read_input(spark, str(tmp_path), "air_readings")
    assert readings.columns == INPUTS["air_readings"].names
    new_readings = readings.where(
        F.col("file_modified_at") > timestamp_literal(utc_datetime("2022-09-01"))
    )
    actual = collect_rows(
        new_readings.select("location", "pm25_ppm", "source_file", "file_modified_at")
    )
    assert actual == [
        ("Quay", 1.5, "day 2/a+b.parquet", utc_datetime("2022-09-01 00:00:01"))
    ]


def test_coordinate_list_columns_resolve_by_position(spark, tmp_path):
    files = {
        "poll_sites/coordinates_2.csv": ",name,y,x\n1,Porthaven,41.5,-81\n",
        "poll_sites/coordinates_3.csv": 'id,city,lat,lon,st,ctry\n2,"Quay, The",?,2.5,Ohio,US\n',
    }
    expected = [
        (1, "Porthaven", 41.5, -81.0, 2, None, None, None),
        (2, "Quay, The", None, 2.5, 3, "Ohio", "US", None),
    ]
    assert_rows_equal(
        read_input(spark, write_text_files(tmp_path, files), "poll_sites"), expected
    )


def test_jobs_handle_raw_event_line_truncated_mid_character(spark, tmp_path):
    # The truncated line is synthetic test data.
    content = f'{json.dumps(raw_event("1"))}\n{{"id": "é'.encode()[:-1]
    for name in ("archive_events", "archive_lines"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "2020-01-01-10.json").write_bytes(content)
    counts = archive.event_type_per_hour(spark, str(tmp_path))
    assert collect_rows(counts) == [(2020, 1, 1, 10, "PushEvent", 1)]
    assert ("id", "string", 1) in collect_rows(
        archive.archive_schema_discovery(spark, str(tmp_path))
    )
