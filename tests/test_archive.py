"""Tests for event-archive job outputs, failure recovery and approximation accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_literal
from cupel.plans.archive import bronze, gold, lake, merges, queries, silver, sql, star
from cupel.sinks.quarantine import QuarantineStore
from cupel.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_file_mtimes,
    list_folders_with_files,
    sql_rows,
    stopping_at,
)


@pytest.fixture
def events(spark, odd_dir):
    return read_input(spark, odd_dir, "archive_events")


@pytest.fixture
def earlier_and_later(events):
    is_earlier = F.col("file_hour") < timestamp_literal(queries.SECOND_RUN_START)
    return events.where(is_earlier), events.where(~is_earlier)


def test_every_line_is_ingested_or_quarantined_unchanged(spark, odd_dir, tmp_path):
    lines_df = read_input(spark, odd_dir, "archive_lines")
    store = QuarantineStore(spark, str(tmp_path))
    bronze.ingest(lines_df, store)
    valid_df, quarantined_df = bronze.read_ingested(store)
    assert_rows_equal(
        valid_df.select("line_id"), [(line_id,) for line_id in range(1, 10)]
    )
    assert_rows_equal(quarantined_df, lines_df.where("line_id >= 10"))


def test_silver_counts_unparseable_timestamps_but_not_nulls(spark, events, tmp_path):
    _, n_unparseable = silver.write_silver_events(
        events, silver.events_table(spark, str(tmp_path))
    )
    assert n_unparseable == 3


def test_failed_lake_run_resumes_and_preserves_referential_integrity(
    spark, odd_dir, tmp_path
):
    lake_dirs = (
        odd_dir,
        f"{tmp_path}/silver",
        f"{tmp_path}/gold",
        f"{tmp_path}/journal",
    )
    with stopping_at("gold/fact", after_writing=True):
        lake.run_lake(spark, *lake_dirs)
    mtimes_before = get_file_mtimes(tmp_path / "silver")
    tables = lake.run_lake(spark, *lake_dirs)

    assert get_file_mtimes(tmp_path / "silver") == mtimes_before
    assert set(sql_rows(sql.TABLE_COUNTS, odd_dir)) < set(
        collect_rows(lake.count_table_rows(tables))
    )
    for name in gold.AGGREGATES:
        assert "year=2020/month=1/day=1/hour=10" in list_folders_with_files(
            tmp_path / "gold" / name
        )
    for name, (join_key, *_) in star.DIMENSIONS.items():
        assert (
            tables["fact"].join(tables[f"dim_{name}"], join_key, "left_anti").isEmpty()
        )


def test_event_merge_handles_out_of_order_batches_and_retries(
    spark, earlier_and_later, odd_dir, tmp_path
):
    earlier_df, later_df = earlier_and_later
    table = merges.DeduplicatedEvents(spark, str(tmp_path))
    table.merge(later_df)
    with stopping_at("/unique_events", after_writing=True):
        table.merge(earlier_df)
    table.merge(earlier_df)
    assert_matches_sql(table.read(), sql.DEDUPLICATED_EVENTS, odd_dir)
    assert_rows_equal(table.without_id.read().select("n_copies"), [(1,), (2,)])


def test_refresh_rewrites_only_affected_partitions_and_matches_rebuild(
    spark, earlier_and_later, odd_dir, tmp_path
):
    earlier_df, later_df = map(silver.silver_events, earlier_and_later)
    table = gold.hourly_table(spark, str(tmp_path), "event_type_per_hour")
    counts_df = gold.event_type_per_hour(earlier_df).where("hour IS NOT NULL")
    table.overwrite(counts_df)
    mtimes_before = get_file_mtimes(table.path)

    for _ in range(2):
        merges.refresh_hourly_counts(table, later_df, "second day")
    expected_sql = f"SELECT * FROM ({sql.EVENT_TYPE_PER_HOUR}) WHERE hour IS NOT NULL"
    assert_matches_sql(table.read(counts_df.schema), expected_sql, odd_dir)
    unchanged_files = mtimes_before.items() & get_file_mtimes(table.path).items()
    assert {path.split("/")[3] for path, _ in unchanged_files} == {"hour=11", "hour=23"}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_gold_is_built_from_existing_silver_tables(
    spark, events, odd_dir, tmp_path, table_format
):
    lake_dirs = f"{tmp_path}/silver", f"{tmp_path}/gold"
    silver.write_silver_events(
        events, silver.events_table(spark, lake_dirs[0], table_format)
    )
    samples_df = read_input(spark, odd_dir, "message_samples")
    mtimes_before = get_file_mtimes(lake_dirs[0])
    for _ in range(2):
        tables = lake.silver_to_gold(spark, *lake_dirs, samples_df, table_format)
    assert_matches_sql(
        lake.compute_hourly_totals(tables), sql.HOURLY_GOLD_TOTALS, odd_dir
    )
    assert_matches_sql(tables["fact"], sql.STAR_FACT, odd_dir)
    assert len(tables) == 11 and get_file_mtimes(lake_dirs[0]) == mtimes_before
    assert all(
        file.endswith(f".{table_format}") for file in get_file_mtimes(lake_dirs[1])
    )
    with pytest.raises(FileNotFoundError):
        lake.silver_to_gold(
            spark, f"{tmp_path}/mistyped", lake_dirs[1], samples_df, table_format
        )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (queries.event_type_per_hour, "n_events", True),
        (queries.events_per_user_hour, "actor_login", False),
        (queries.commits_per_push, "num_commits", True),
    ],
)
def test_gold_aggregates_are_sorted_with_nulls_last(
    spark, odd_dir, job, column, descending
):
    values = [value for (value,) in collect_rows(job(spark, odd_dir).select(column))]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values[: len(sorted_non_null)] == sorted_non_null


def test_active_users_are_estimated_within_five_percent(spark, sample_dir):
    exact_sql = f"""
        SELECT kind, start, count(*), count(DISTINCT actor.login), count(DISTINCT repo.id)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS kind,
                     unnest([date_trunc('hour', happened), date_trunc('day', happened), NULL])
                         AS start
              FROM {sql.TIMESTAMPED_EVENTS} WHERE happened IS NOT NULL)
        GROUP BY ALL"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05)
        for row in sql_rows(exact_sql, sample_dir)
    }
    actual = collect_rows(queries.approx_active_users(spark, sample_dir))
    assert {row[:3]: row[3:] for row in actual} == expected


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(
    spark, sample_dir
):
    exact_sql = """
        SELECT dimension, key, count(*), CAST(sum(count(*)) OVER (PARTITION BY dimension) AS INT)
        FROM (SELECT unnest(['actor', 'repo']) AS dimension,
                     unnest([actor.login, CAST(repo.id AS VARCHAR)]) AS key
              FROM archive_events)
        WHERE key IS NOT NULL GROUP BY dimension, key"""
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_busiest_actors(spark, sample_dir))
    }
    for dimension, key, n_events, n_total in sql_rows(exact_sql, sample_dir):
        if (dimension, key) in actual:
            assert n_events >= 0.001 * n_total
            assert actual[dimension, key] == (
                pytest.approx(n_events, abs=0.001 * n_total),
                n_total,
            )
        else:
            assert n_events < 0.002 * n_total
