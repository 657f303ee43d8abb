"""Incremental loads reach gold exactly once and avoid unnecessary reads and rewrites."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.operators.pruning import build_key_range_filter
from cupel.plans.air import lake, publishing, sql
from cupel.plans.air import queries as air
from cupel.plans.air.corrections import CorrectedFacts
from cupel.plans.air.readings import Period
from cupel.plans.archive.merges import DeduplicatedEvents
from cupel.plans.weather import queries as weather
from cupel.plans.weather import sql as weather_sql
from cupel.sinks.mirror import WarehouseMirror
from cupel.sinks.warehouse import FolderWarehouse, get_configured_warehouse
from cupel.sources.inputs import read_input
from cupel.sources.schemas import AIR_READINGS, ARCHIVE_EVENTS, INPUTS
from cupel.streaming import queries as streaming
from cupel.streaming import sql as streaming_sql
from cupel.streaming.air_weather import join_incrementally
from tests.builders import (
    utc_datetime,
    object_created_envelope,
    epoch,
    event,
    feed_object,
    notification,
    weather_observation,
    air_reading,
    topic_envelope,
)
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_file_mtimes,
    create_df,
    stopping_at,
    write_parquet,
)


def write_silver_files(
    silver_dir: Path, file_name: str, modified_at: str, value: float = 0.0
) -> None:
    """Write one air and one weather Parquet file, each with a single row."""
    rows = {
        "air_readings": air_reading(pm25_ppm=value),
        "weather_readings": weather_observation(temp=value),
    }
    for table, row in rows.items():
        write_parquet(path := silver_dir / table / file_name, INPUTS[table], [row])
        os.utime(path, (epoch(modified_at),) * 2)


def corrupt_parquet_pages(path: Path) -> None:
    """Corrupt a Parquet file's data pages, leaving only the footer statistics readable."""
    content = path.read_bytes()
    file_stat = path.stat()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def get_rewritten_folders(
    root_dir: str | Path, mtimes_before: dict[str, int]
) -> set[str]:
    return {
        str(Path(file).parent)
        for file, _ in get_file_mtimes(root_dir).items() - mtimes_before.items()
    }


@pytest.mark.parametrize("run", [lake.run_lake, lake.run_increment])
def test_late_arriving_files_are_loaded_once(spark, tmp_path, run):
    silver_dir = tmp_path / "silver"
    gold_dir = f"{tmp_path}/gold"
    write_silver_files(silver_dir, "a", "2022-09-01 12:00:00", 1.0)
    run(spark, str(silver_dir), gold_dir)
    write_silver_files(silver_dir, "same time", "2022-09-01 12:00:00", 2.0)
    write_silver_files(silver_dir, "older", "2022-09-01 11:59:50", 6.0)
    for _ in range(2):
        run(spark, str(silver_dir), gold_dir)
    expected = [(1.0,), (2.0,), (6.0,)]
    assert_rows_equal(
        spark.read.parquet(f"{gold_dir}/fact").select("pm25_ppm"), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{gold_dir}/weather").select("temperature"), expected
    )


def test_lake_run_rereads_silver_only_when_file_is_replaced(spark, tmp_path):
    silver_dir = tmp_path / "silver"
    gold_dir = f"{tmp_path}/gold"

    def run_and_read_means():
        lake.run_lake(spark, str(silver_dir), gold_dir)
        return spark.read.parquet(f"{gold_dir}/fact").select(
            "pm25_ppm", "pm25_ppm_yearly"
        )

    write_silver_files(silver_dir, "a", "2022-09-01", 1.0)
    assert_rows_equal(run_and_read_means(), [(1.0, 1.0)])
    write_silver_files(silver_dir, "a", "2022-09-02", 3.0)
    assert_rows_equal(run_and_read_means(), [(3.0, 3.0)])
    corrupt_parquet_pages(silver_dir / "air_readings/a")
    write_silver_files(silver_dir, "b", "2022-09-03", 5.0)
    assert_rows_equal(run_and_read_means(), [(3.0, 4.0), (5.0, 4.0)])


def test_notification_loads_file_older_than_last_run(spark, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = f"{tmp_path}/job"
    for i, (name, modified_at) in enumerate(
        [("new", "2022-09-02"), ("old", "2022-09-01")]
    ):
        write_silver_files(data_dir, name, modified_at, i)
        add_file(
            data_dir,
            "notifications",
            i,
            [notification(name, "store", object_created_envelope(f"air/{name}"))],
        )
        log_df = streaming.notified_gold_refresh(spark, str(data_dir), job_dir)
    expected = [("air/new", "loaded", 1), ("air/old", "loaded", 2)]
    assert_rows_equal(log_df.select("object_key", "status", "run"), expected)


def test_sample_notifications_load_each_file_once(spark, sample_dir):
    log_df = streaming.notified_gold_refresh(spark, sample_dir)
    silver_dfs = (read_input(spark, sample_dir, name) for name in lake.SOURCES.values())
    file_row_counts = dict(
        row
        for df in silver_dfs
        for row in collect_rows(df.groupBy("source_file").count())
    )
    log_rows = collect_rows(log_df.select("object_key", "status", "n_rows"))
    assert len({key for key, *_ in log_rows}) == len(log_rows)
    for key, status, n_rows in log_rows:
        assert (status == "loaded", n_rows) == (
            key in file_row_counts,
            file_row_counts.get(key),
        )
    assert sum(status == "loaded" for _, status, _ in log_rows) > 0.9 * len(
        file_row_counts
    )


def test_reprocessing_delivery_does_not_duplicate_facts(spark, odd_dir, tmp_path):
    for _ in range(2):
        air.air_feed_to_silver(spark, odd_dir, str(tmp_path), delivery="day 1")
        readings_df = read_input(spark, str(tmp_path), "air_readings")
        lake.append_increment(
            readings_df, f"{tmp_path}/gold", period=Period(2022, (10,))
        )
    assert spark.read.parquet(f"{tmp_path}/gold/fact").count() == 2


def test_small_batch_rewrites_only_affected_buckets(spark, tmp_path):
    old_rows = [air_reading(f"station {i}") for i in range(200)]
    new_rows = [
        air_reading(f"station {i}", arrived="2022-09-05", pm25_ppm=20.0)
        for i in range(5)
    ]
    corrected_facts = CorrectedFacts(spark, str(tmp_path), buckets=32)
    corrected_facts.merge(create_df(spark, AIR_READINGS, old_rows))
    lake.refresh_air_gold(create_df(spark, AIR_READINGS, old_rows), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    CorrectedFacts(spark, str(tmp_path)).merge(create_df(spark, AIR_READINGS, new_rows))
    lake.refresh_air_gold(
        create_df(spark, AIR_READINGS, old_rows + new_rows), str(tmp_path)
    )
    rewrite_counts = Counter(
        folder.split("/")[0]
        for folder in get_rewritten_folders(tmp_path, mtimes_before)
    )
    assert 0 < rewrite_counts["corrected_fact"] == rewrite_counts["fact"] <= 5
    assert_rows_equal(
        corrected_facts.read().groupBy("pm25_ppm_yearly").count(),
        [(10.0, 195), (20.0, 5)],
    )
    facts_df = spark.read.parquet(f"{tmp_path}/fact")
    assert_rows_equal(
        facts_df.groupBy("pm25_ppm_yearly").count(), [(10.0, 195), (15.0, 10)]
    )
    with pytest.raises(ValueError, match="32 buckets"):
        CorrectedFacts(spark, str(tmp_path), buckets=8)


def test_file_discovery_does_not_open_old_files(spark, tmp_path):
    write_silver_files(tmp_path, "new", "2022-09-02")
    # This synthetic old file is not valid Parquet, so reading it would fail.
    (old_file := tmp_path / "air_readings/old").write_text("never opened")
    os.utime(old_file, (epoch("2022-08-01"),) * 2)
    new_files_df = air.new_silver_files(spark, str(tmp_path)).select(
        "source", "source_file", "n_rows"
    )
    assert_rows_equal(new_files_df, [("air", "new", 1), ("weather", "new", 1)])


def test_key_range_filter_matches_only_batch_range(spark):
    target_df = spark.range(100_000)
    assert (
        target_df.where(
            build_key_range_filter(spark.range(40_000, 45_000), "id")
        ).count()
        == 5_000
    )
    assert target_df.where(build_key_range_filter(spark.range(0), "id")).count() == 0


def test_merging_new_ids_skips_existing_data_pages(spark, tmp_path):
    table = DeduplicatedEvents(spark, str(tmp_path))
    table.merge(
        create_df(spark, ARCHIVE_EVENTS, [event(f"1{i:03}") for i in range(300)])
    )
    for file in Path(table.table.path).rglob("*.parquet"):
        corrupt_parquet_pages(file)
    new_events = [event(f"2{i:03}", file_hour="2020-01-02 00:00") for i in range(300)]
    table.merge(create_df(spark, ARCHIVE_EVENTS, new_events))
    assert table.read().where("unique_id >= '2'").count() == 300


def test_large_notification_batch_prunes_unrelated_objects(spark, tmp_path):
    keys = [f"today/{i}" for i in range(500)]
    add_file(
        tmp_path,
        "feed_objects",
        0,
        [feed_object(f"before/{i}", "old") for i in range(50)],
    )
    add_file(tmp_path, "feed_objects", 1, [feed_object(key, "new") for key in keys])
    add_file(
        tmp_path,
        "notifications",
        0,
        [
            notification(k, "feed", topic_envelope(object_created_envelope(k)))
            for k in keys
        ],
    )
    corrupt_parquet_pages(tmp_path / "feed_objects.parquet/0.parquet")
    assert streaming.feed_landing(spark, str(tmp_path)).count() == 500


def test_daily_means_rewrite_only_affected_partitions(spark, tmp_path):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    add_file(
        data_dir,
        "air_readings",
        0,
        [air_reading(hour=(2022, 8, day, 0)) for day in (1, 2, 3)],
    )
    streaming.stream_air_daily_means(spark, str(data_dir), str(job_dir))
    mtimes_before = get_file_mtimes(job_dir / "gold")
    add_file(data_dir, "air_readings", 1, [air_reading(hour=(2022, 8, 2, 5))])
    assert (
        streaming.stream_air_daily_means(spark, str(data_dir), str(job_dir)).count()
        == 3
    )
    assert get_rewritten_folders(job_dir / "gold", mtimes_before) == {
        "utc_year=2022/utc_month=8/utc_day=2"
    }


def test_incremental_join_spreads_hot_key_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    measure_cols = dict.fromkeys(
        ["pm25_ppm", "temperature", "humidity", "wind_speed"], F.col("id")
    )
    constant_cols = dict.fromkeys(
        ["latitude", "longitude", "location", "batch"], F.lit(0)
    )
    time_cols = dict.fromkeys(
        ["hour_start", "observed_at"], F.lit(utc_datetime("2022-08-01"))
    )
    side = F.when(F.col("id") < 5, "weather").otherwise("air")
    readings_df = spark.range(8_005).withColumns(
        {**measure_cols, **constant_cols, **time_cols, "side": side}
    )
    rows_per_task = Counter(
        collect_rows(join_incrementally(readings_df, 0).select(F.spark_partition_id()))
    )
    assert rows_per_task.total() == 40_000 and max(rows_per_task.values()) < 20_000


@pytest.mark.parametrize("kind", ["embedded", "files"])
def test_mirror_reloads_only_changed_partitions(spark, settings, tmp_path, kind):
    settings({"spark.cupel.warehouse.kind": kind})
    warehouse = get_configured_warehouse(spark, f"{tmp_path}/warehouse")
    initial_df = create_df(
        spark, "day int, text string", [(1, "a"), (2, "b"), (3, "c"), (None, None)]
    )
    updated_df = create_df(
        spark, initial_df.schema, [(1, "a"), (2, "b"), (2, "b"), (4, "d"), (None, None)]
    )
    mirror = WarehouseMirror("mirrored", initial_df.schema, "day")
    assert mirror.update(warehouse, initial_df) == {-1, 1, 2, 3}
    assert mirror.update(warehouse, updated_df) == {2, 3, 4}
    assert mirror.update(warehouse, updated_df) == set()
    assert_rows_equal(mirror.read(warehouse), updated_df)


def test_interrupted_warehouse_load_completes_on_rerun(spark, odd_dir, tmp_path):
    warehouse = FolderWarehouse(spark, f"{tmp_path}/warehouse")
    with stopping_at(publishing.MIRRORS["fact"].name, skip=1):
        air.air_weather_warehouse_load(spark, odd_dir, str(tmp_path), warehouse)
    totals_df = air.air_weather_warehouse_load(spark, odd_dir, str(tmp_path), warehouse)
    assert_matches_sql(totals_df, sql.WAREHOUSE_TOTALS, odd_dir)


def test_air_feed_to_gold_recovers_from_failure_and_sorts_hours(
    spark, sample_dir, tmp_path
):
    with stopping_at("gold/time"):
        streaming.air_feed_to_gold(spark, sample_dir, str(tmp_path), "orc")
    facts_df = streaming.air_feed_to_gold(spark, sample_dir, str(tmp_path), "orc")
    assert_matches_sql(facts_df, streaming_sql.FACTS_FROM_FEED, sample_dir)
    (file,) = tmp_path.glob("gold/time/year=2022/*.orc")
    hours = collect_rows(
        spark.read.orc(str(file)).select("utc_month", "utc_day", "utc_hour")
    )
    assert len(hours) > 10 and hours == sorted(hours)


def test_weather_to_gold_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    with stopping_at("load_log/weather"):
        weather.weather_replies_to_gold(spark, odd_dir, str(tmp_path))
    weather.weather_replies_to_gold(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "gold")
    gold_df = weather.weather_replies_to_gold(spark, odd_dir, str(tmp_path))
    assert_matches_sql(gold_df, weather_sql.GOLD_FROM_RESPONSES, odd_dir)
    assert not get_rewritten_folders(tmp_path / "gold", mtimes_before)
    assert list(tmp_path.glob("silver/weather_readings/*/*.orc"))
