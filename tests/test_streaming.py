"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

from __future__ import annotations

import json
from contextlib import suppress

import pytest

from cupel.streaming import archive, queries, sql
from cupel.streaming.sources import TARGET_BATCH_COUNT, stream_input
from tests import odd_rows
from tests.builders import (
    object_created_envelope,
    raw_event,
    notification,
    weather_observation,
    air_reading,
    topic_envelope,
)
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_rows_equal,
    write_text_files,
    collect_rows,
    sql_rows,
    stopping_at,
    write_inputs,
)


@pytest.fixture(scope="module")
def dealt_dir(tmp_path_factory):
    """Write reversed edge-case rows round-robin to two files so duplicates arrive separately."""
    data_dir = tmp_path_factory.mktemp("dealt")
    for name, rows in odd_rows.TABLES.items():
        for file_index in range(2):
            add_file(data_dir, name, file_index, rows[::-1][file_index::2])
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "expected", "last_write", "side_tables"),
    [
        (queries.stream_event_type_per_hour, sql.HOURLY_COUNTS, "/gold", {}),
        (queries.stream_closed_hours, sql.CLOSED_HOURS, "/gold", {"too_late": 2}),
        (
            queries.stream_archive_silver,
            sql.DISTINCT_EVENTS,
            "/silver",
            {"quarantine": 15},
        ),
        (queries.stream_air_daily_means, sql.DAILY_MEANS, "/gold", {}),
        (queries.stream_weather_gold, sql.LATEST_WEATHER, "/gold", {}),
        (queries.stream_air_weather_join, sql.PM25_WITH_WEATHER, "/matches", {}),
        (
            queries.feed_landing,
            sql.LANDED_FILES,
            "/bronze",
            {"notices/outcome=set_aside": 4},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, dealt_dir, odd_dir, tmp_path, job, expected, last_write, side_tables
):
    with stopping_at(last_write, after_writing=True, skip=1):
        job(spark, dealt_dir, str(tmp_path))
    assert_matches_sql(job(spark, dealt_dir, str(tmp_path)), expected, odd_dir)
    for name, n_rows in side_tables.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == n_rows
    assert not (tmp_path / "replay").exists()


def test_forwarded_alerts_match_python_json_parsing(spark, sample_dir, tmp_path):
    expected = []
    alerts_sql = "SELECT DISTINCT message_id, envelope FROM notifications WHERE channel = 'alert'"
    for message_id, envelope in sql_rows(alerts_sql, sample_dir):
        with suppress(ValueError, LookupError):
            sns_record = json.loads(envelope)["Records"][0]["Sns"]
            subject = (
                "None" if sns_record.get("Subject") is None else sns_record["Subject"]
            )
            expected.append((message_id, subject, False, sns_record["Message"]))
            body = json.loads(sns_record["Message"])
            if isinstance(body, dict):
                subject = body.get("detail-type", subject)
            expected[-1] = (message_id, subject, True, json.dumps(body, indent=4))
    assert_rows_equal(
        queries.alert_forwarding(spark, sample_dir, str(tmp_path)), expected
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == TARGET_BATCH_COUNT


def test_edge_case_alerts_are_forwarded_exactly_once_across_restart(spark, tmp_path):
    # The alerts are synthetic test data.
    alerts = [
        notification("own", "alert", topic_envelope({"detail-type": ""}, "Given")),
        notification("number", "alert", topic_envelope({"detail-type": 7}, "Given")),
        notification("list", "alert", topic_envelope('["detail-type"]')),
        notification("cut", "alert", topic_envelope('{"detail-type": "Lost"', "")),
        notification("no text", "alert", {"Records": [{"Sns": {"Message": {}}}]}),
    ]
    data_dir = tmp_path / "data"
    job_dir = f"{tmp_path}/job"
    add_file(data_dir, "notifications", 0, alerts)
    with stopping_at("/outgoing", after_writing=True):
        queries.alert_forwarding(spark, str(data_dir), job_dir)
    add_file(data_dir, "notifications", 1, alerts[:2])
    expected = [
        ("own", "", True, '{\n    "detail-type": ""\n}'),
        ("number", "Given", True, '{\n    "detail-type": 7\n}'),
        ("list", "None", True, '[\n    "detail-type"\n]'),
        ("cut", "", False, '{"detail-type": "Lost"'),
    ]
    assert_rows_equal(queries.alert_forwarding(spark, str(data_dir), job_dir), expected)
    assert collect_rows(
        spark.read.parquet(f"{job_dir}/set_aside").select("message_id")
    ) == [("no text",)]


def test_running_stream_ingests_json_files_as_they_arrive(spark, tmp_path):
    first_event, second_event = (json.dumps(raw_event(event_id)) for event_id in "12")
    data_dir = write_text_files(
        tmp_path / "data", {"archive_lines/2020/2020-01-01-10.json": first_event}
    )
    lines = stream_input(spark, data_dir, "archive_lines", f"{tmp_path}/job")
    job = archive.deduplicate_to_silver(
        lines, f"{tmp_path}/job", every="100 milliseconds"
    )
    (query,) = job.queries
    try:
        query.processAllAvailable()
        assert job.read().count() == 1
        write_text_files(
            tmp_path / "next", {"2021-01-01-0.json": f"{first_event}\n{second_event}"}
        )
        (tmp_path / "next").rename(tmp_path / "data/archive_lines/2021")
        # The first call may return early if a poll started just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert_rows_equal(job.read().select("unique_id"), [("1",), ("2",)])
    finally:
        query.stop()


def test_feed_landing_ingests_files_referenced_by_json_lines_notifications(
    spark, tmp_path
):
    feed_notification = notification(
        "m1", "feed", topic_envelope(object_created_envelope("live/a b+c.ndjson"))
    )
    files = {
        "notifications/1.json": json.dumps(feed_notification, default=str),
        "feed_objects/feed.example/live/a b+c.ndjson": "one\ntwo\n",
        "feed_objects/feed.example/live/unannounced.ndjson": "three\n",
    }
    landed_df = queries.feed_landing(spark, write_text_files(tmp_path, files))
    assert collect_rows(landed_df) == [
        ("a b+c.ndjson", "feed.example", "live/a b+c.ndjson", "one\ntwo\n", 1)
    ]


def test_notifications_trigger_runs_and_log_records_run_per_file(spark, tmp_path):
    air = [
        air_reading(day, arrived=f"2022-09-0{day}", source_file=f"air/{day}")
        for day in "1234"
    ]
    weather = [weather_observation(arrived="2022-09-02", source_file="weather/a b")]
    data_dir = write_inputs(
        tmp_path / "data", air_readings=air, weather_readings=weather
    )
    first_notification = notification(
        "m1", "store", object_created_envelope("air/1"), "2022-09-01 00:01"
    )
    later_notifications = [
        notification(
            "m2", "store", object_created_envelope("weather/a+b"), "2022-09-02 00:01"
        ),
        notification(
            "m3", "store", object_created_envelope("air/3"), "2022-09-03 00:01"
        ),
        notification(
            "m4",
            "store",
            object_created_envelope("air/never written"),
            "2022-09-03 00:01",
        ),
        notification(
            "m5", "store", object_created_envelope("elsewhere/5"), "2022-09-05 00:01"
        ),
    ]
    for file_index, notifications in enumerate(
        [[first_notification], [first_notification, *later_notifications]]
    ):
        add_file(tmp_path / "data", "notifications", file_index, notifications)

    log_df = queries.notified_gold_refresh(spark, data_dir, f"{tmp_path}/job")
    expected = [
        ("air/1", "loaded", 1, 1),
        ("air/2", "loaded", 2, 0),
        ("air/3", "loaded", 2, 1),
        ("air/never written", "not_found", None, 1),
        ("weather/a b", "loaded", 1, 1),
        ("elsewhere/5", "not_silver", None, 1),
    ]
    assert_rows_equal(
        log_df.select("object_key", "status", "run", "n_notices"), expected
    )
    assert spark.read.parquet(f"{tmp_path}/job/gold/fact").count() == 3
