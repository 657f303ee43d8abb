"""Tests for table writes, merges and logs, including recovery from interrupted runs."""

from __future__ import annotations

import string
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.sinks.journal import RunJournal
from cupel.sinks.load_log import LoadLog
from cupel.sinks.merge import append_missing, upsert
from cupel.sinks.quarantine import QuarantineStore, append_to_quarantine
from cupel.sinks.table import FileLayout, Table, VerificationError, verify_write
from cupel.sinks.yearly import overwrite_years, yearly_table
from cupel.sources.schemas import AIR_READINGS
from tests.builders import utc_datetime, air_reading
from tests.odd_rows import EDGE_CASE_STRINGS
from tests.support import (
    SimulatedFailure,
    assert_rows_equal,
    collect_rows,
    get_file_mtimes,
    list_folders_with_files,
    create_df,
    stopping_at,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "part int, key string, version int", values)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", ("part",), FileLayout.BALANCED)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    values = [
        (1, text, utc_datetime("0219-03-01 00:00:00.000001"), 0.1 + 0.2)
        for text in EDGE_CASE_STRINGS
    ]
    values += [
        (2, None, None, None),
        (None, "x", utc_datetime("2019-11-03 04:00"), -1e-300),
    ]
    input_df = create_df(spark, "part int, text string, t timestamp, x double", values)
    assert_rows_equal(
        Table(spark, f"{tmp_path}/t", ("part",), format=file_format).store(input_df),
        values,
    )


def test_table_directory_contains_only_data_files(spark, rows, tmp_path):
    single_file_table = Table(spark, f"{tmp_path}/t", layout=FileLayout.ONE_FILE)
    stored_df = single_file_table.store_verified(
        rows((1, "a", 1), (2, "b", 1)).repartition(2)
    )
    (file,) = get_file_mtimes(single_file_table.path)
    assert file.endswith(".parquet")
    assert stored_df.count() == 2


def test_overwrite_drops_all_partitions_and_replace_drops_only_matching_ones(
    table, rows
):
    table.overwrite(rows((1, "a", 1), (2, "b", 1)))
    table.replace_partitions(rows((2, "c", 1)))
    assert_rows_equal(table.read(rows().schema), [(1, "a", 1), (2, "c", 1)])
    assert_rows_equal(table.store(rows((3, "d", 1))), [(3, "d", 1)])


def test_read_partitions_handles_special_values_and_prunes_other_partitions(
    spark, rows, tmp_path
):
    partitioned_table = Table(spark, f"{tmp_path}/t", ("key", "part"))
    expected_df = rows(
        *[(-1, f"a{char}b", 1) for char in f"{string.punctuation} \t\n"],
        (None, None, 1),
    )
    partitioned_table.overwrite(expected_df.union(rows((1, "other", 1))))
    partitions = [*partitioned_table.partitions_of(expected_df), ("never written",)]
    actual_df = partitioned_table.read_partitions(partitions, expected_df.schema)
    assert_rows_equal(actual_df, expected_df)
    assert not any("key=other" in file for file in actual_df.inputFiles())


def test_empty_write_returns_metrics(spark, table):
    empty_df = spark.range(9).where("id < 0").selectExpr("id AS part", "id")
    assert table.replace_partitions(empty_df, n=F.count("*")) == {"n": 0}


def test_verify_write_detects_schema_or_row_count_mismatch(rows):
    df = rows((1, "a", 1))
    with pytest.raises(VerificationError, match="2 rows"):
        verify_write(df, df.schema, 2)
    with pytest.raises(VerificationError, match="version"):
        verify_write(df.drop("version"), df.schema, 1)


def test_overwrite_years_clears_requested_years_with_no_rows(spark, rows, tmp_path):
    target_table = yearly_table(spark, f"{tmp_path}/t", "part")
    overwrite_years(target_table, rows((2018, "a", 1), (2019, "b", 1), (2020, "c", 1)))
    assert overwrite_years(target_table, rows((2019, "b", 2)), years=[2019, 2020]) == {
        2019
    }
    assert_rows_equal(
        target_table.read(rows().schema), [(2018, "a", 1), (2019, "b", 2)]
    )


def test_append_missing_uses_null_safe_equality(table, rows):
    append_missing(table, rows((1, None, 1), (1, None, 1), (None, "a", 1)))
    append_missing(table, rows((1, None, 1), (None, "a", 1), (None, "a", 2)))
    assert_rows_equal(
        table.read(rows().schema), [(1, None, 1), (None, "a", 1), (None, "a", 2)]
    )


def test_upsert_rewrites_only_affected_partitions(table, rows):
    keys = ["part", "key"]
    upsert(
        table,
        rows((1, "a", 1), (2, "b", 5), (2, "c", 1), (None, "d", 1)),
        keys,
        ["version"],
    )
    mtimes_before = get_file_mtimes(f"{table.path}/part=1")
    upsert(table, rows((2, "b", 4), (2, "c", 2), (None, "e", 1)), keys, ["version"])
    expected = [(1, "a", 1), (2, "b", 5), (2, "c", 2), (None, "d", 1), (None, "e", 1)]
    assert_rows_equal(table.read(rows().schema), expected)
    assert get_file_mtimes(f"{table.path}/part=1") == mtimes_before


def test_upsert_keeps_key_in_its_original_partition(table, rows):
    upsert(table, rows((5, "a", 1), (6, "b", 1)), ["key"], ["version"])
    mtimes_before = get_file_mtimes(f"{table.path}/part=6")
    upsert(table, rows((1, "a", 2), (3, "c", 1), (2, "c", 0)), ["key"], ["version"])
    assert_rows_equal(
        table.read(rows().schema), [(5, "a", 2), (6, "b", 1), (2, "c", 1)]
    )
    assert get_file_mtimes(f"{table.path}/part=6") == mtimes_before


_ROW_VERSION_STRATEGY = st.tuples(
    st.sampled_from([None, 1, 2]), st.sampled_from("abc"), st.integers(0, 3)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    runs=st.lists(st.lists(_ROW_VERSION_STRATEGY, max_size=5), min_size=2, max_size=3)
)
def test_any_upsert_sequence_keeps_only_latest_version_per_key(
    spark, tmp_path_factory, runs
):
    target_table = Table(
        spark, f"{tmp_path_factory.mktemp('upserts')}/table", ("part",)
    )
    for run in runs:
        batch_df = create_df(spark, "part int, key string, version int", run)
        upsert(target_table, batch_df, ["key"], ["version"])
    latest_versions = dict(
        sorted((key, version) for run in runs for _, key, version in run)
    )
    assert_rows_equal(
        target_table.read(batch_df.schema).drop("part"), latest_versions.items()
    )


def test_next_upsert_restores_partition_lost_in_interrupted_swap(spark, table, rows):
    keys = ["part", "key"]
    upsert(table, rows((1, "old", 1)), keys, ["version"])
    with stopping_at("/table"):
        upsert(table, rows((1, "new", 1)), keys, ["version"])
    Table(spark, f"{table.path}/part=1").overwrite(rows().drop("part"))

    upsert(table, rows((2, "other", 1)), keys, ["version"])
    assert_rows_equal(
        table.read(rows().schema), [(1, "old", 1), (1, "new", 1), (2, "other", 1)]
    )


def test_quarantine_split_preserves_all_rows(spark, rows, tmp_path):
    store = QuarantineStore(spark, f"{tmp_path}/t")
    store.overwrite(
        rows((1, "a", 1), (1, "b", 0), (1, "c", None)), F.col("version") > 0
    )
    valid_df, quarantined_df = store.read(rows().schema)
    assert_rows_equal(valid_df, [(1, "a", 1)])
    assert_rows_equal(quarantined_df, [(1, "b", 0), (1, "c", None)])
    assert list_folders_with_files(tmp_path / "t") == {
        "outcome=kept",
        "outcome=quarantined",
    }


def test_append_to_quarantine_is_idempotent(table, rows):
    for _ in range(2):
        append_to_quarantine(table, rows((1, "a", 1), (1, "a", 1)))
    assert collect_rows(table.read().select("key", "n_copies")) == [("a", 2)]


def test_next_load_returns_pending_load_only_until_committed(spark, tmp_path):
    days = ["2012-08-30", "2022-09-01", "2022-09-02", "2022-09-03"]
    silver_df = create_df(
        spark, AIR_READINGS, [air_reading(day, arrived=day) for day in days]
    )
    log = LoadLog(spark, str(tmp_path), "air")

    def summarize_load(load):
        return load.number, sorted(
            day for (day,) in collect_rows(load.rows.select("location"))
        )

    for _ in range(2):
        load = log.next_load(silver_df, utc_datetime("2022-09-01"))
        assert summarize_load(load) == (1, days[2:])
    log.commit(load)
    assert log.next_load(silver_df) is None

    backfill = log.next_load(silver_df, utc_datetime("2012-08-30"))
    assert summarize_load(backfill) == (2, ["2022-09-01"])
    log.commit(backfill)
    assert log.next_load(silver_df, utc_datetime("2012-08-30")) is None
    assert log.entries().count() == 3


def test_journal_skips_only_completed_steps(spark, tmp_path):
    step = Mock(side_effect=[SimulatedFailure, None])
    with pytest.raises(SimulatedFailure):
        RunJournal(spark, str(tmp_path)).once("step", step)
    for _ in range(2):
        RunJournal(spark, str(tmp_path)).once("step", step)
    assert step.call_count == 2


def test_append_ignores_uncommitted_files_from_killed_job(spark, rows, tmp_path):
    unpartitioned_table = Table(spark, f"{tmp_path}/t")
    # A completed task's output is staged at this path until the whole job commits.
    Table(
        spark, f"{unpartitioned_table.path}/_temporary/0/task_1_0001_m_000000"
    ).overwrite(rows((1, "a", 1)))
    append_missing(unpartitioned_table, rows((1, "a", 1)))
    assert_rows_equal(unpartitioned_table.read(), [(1, "a", 1)])
