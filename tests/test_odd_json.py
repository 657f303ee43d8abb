"""Rows with well-formed but unusual JSON are not dropped. All test data is synthetic."""

from __future__ import annotations

import json

import pytest

from cupel.cli import discover_jobs
from tests.builders import (
    object_created_envelope,
    feed_object,
    lines,
    measurement,
    notification,
    topic_envelope,
    response_body,
    response,
)
from tests.support import assert_rows_equal, write_inputs


def with_duplicate_key(document: dict) -> str:
    return '{"x": 1, "x": 2, ' + json.dumps(document)[1:]


def with_malformed_second_record(envelope: dict) -> str:
    return json.dumps(envelope)[:-2] + ', {"x": 1, "x": 2}, 5]}'


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    commits = [
        {"message": "[a]"},
        5,
        '{"message": "no"}',
        {"message": ["b"]},
        {"message": 7},
    ]
    type_mismatch_body = response_body(
        name={"a": 1}, base=True, sys={"country": ["US"]}, weather=[{"id": 1}, "x"]
    )
    notification_body = with_malformed_second_record(object_created_envelope("k"))
    data_dir = write_inputs(
        tmp_path_factory.mktemp("json"),
        archive_lines=lines(
            with_duplicate_key({"id": "1", "payload": {"size": "three"}}),
            {"id": "2", "payload": {"commits": commits}},
            {"id": "true", "type": True, "actor": {"login": '{"\\"}'}},
            '{"id": "4", "payload": {"size": "three"}, "x": [1,]}',
        ),
        poll_sites=[],
        weather_responses=[
            response(1, type_mismatch_body),
            response(
                2,
                with_duplicate_key(response_body(cod=200.0, dt="noon", name='["US"]')),
            ),
        ],
        feed_objects=[feed_object("k", with_duplicate_key(measurement(coordinates=7)))],
        notifications=[
            notification("s", "store", notification_body),
            notification("n", "store", object_created_envelope(7)),
            notification(
                "f",
                "feed",
                with_malformed_second_record(topic_envelope(notification_body)),
            ),
            notification(
                "a",
                "alert",
                with_malformed_second_record(
                    topic_envelope("[12345678901234567.89,1e400]")
                ),
            ),
        ],
    )
    return lambda job_name, *columns: discover_jobs()[job_name](spark, data_dir).select(
        *columns
    )


def test_archive_ingest_tolerates_unusual_json(run):
    actual_df = run(
        "archive_json_ingest",
        "unique_id",
        "event_type",
        "actor_login",
        "commits_message",
    )
    expected = [
        ("1", None, None, None),
        ("2", None, None, ["[a]", None, None, None, "7"]),
        ("true", None, '{"\\"}', None),
    ]
    assert_rows_equal(actual_df, expected)


def test_weather_response_parsing_tolerates_unusual_json(run):
    expected = [
        (None, None, None, [(1, None, None), None]),
        ('["US"]', None, None, [(800, "Clear", "clear sky")]),
    ]
    assert_rows_equal(
        run("weather_bronze", "name", "base", "sys_country", "weather"), expected
    )
    silver_df = run("weather_bronze_to_silver", "temp", "datetime")
    assert_rows_equal(silver_df, [(20.5, response_body()["dt"]), (20.5, None)])


def test_air_feed_parsing_tolerates_unusual_json(run):
    assert_rows_equal(run("air_feed_to_silver", "latitude", "pm25_ppm"), [(None, 10.0)])
    assert_rows_equal(run("air_feed_rejections", "reason"), [])


def test_envelope_parsing_tolerates_unusual_json(run):
    lookup_df = run("object_event_lookup", "message_id", "status")
    assert_rows_equal(lookup_df, [("s", "found"), ("n", "unreadable")])
    assert_rows_equal(run("feed_landing", "base_name"), [("k",)])
    indented_json = "[\n    12345678901234567.89,\n    1e400\n]"
    assert_rows_equal(run("alert_forwarding", "message"), [(indented_json,)])
