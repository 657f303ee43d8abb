"""Check reports on small inputs against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from cupel.cli import discover_jobs
from tests.builders import (
    utc_datetime,
    cargo_line,
    object_created_envelope,
    event,
    feed_object,
    header,
    measurement,
    notification,
    weather_observation,
    push_payload,
    air_reading,
    topic_envelope,
    response_body,
    response,
)
from tests.support import assert_rows_equal, write_inputs

# Based on each shipment's first header: A is 2 days late, B 1 day early, C 5 days late; D has no valid dates.
_MANIFESTS = {
    "ship_headers": [
        header(9, "A", actual="2019-03-30"),
        header(1, "A"),
        header(8, "A"),
        header(2, "B", actual="2019-02-28"),
        header(3, "C", actual="2019-03-06"),
        header(4, "D", estimated=None, actual="soon"),
        header(5, "D", estimated="2091-03-01"),
        header(6, None),
    ],
    "ship_hazmat": [
        cargo_line(1, "A", hazmat_class="3"),
        cargo_line(2, "A", hazmat_class=None),
        cargo_line(3, "C", hazmat_class="3"),
        cargo_line(4, "B", container=None, hazmat_class="8"),
    ],
    "ship_cargo": [
        cargo_line(1, "A", description_text="tea"),
        cargo_line(2, "A", description_text="Rum"),
        cargo_line(3, "A", description_text="tea"),
        cargo_line(4, "E", container="NC"),
    ],
}

_BOB = {"login": "bob", "display_login": "Bob"}
_EVENTS = [
    event("1", payload=push_payload("a", "b"), org={"id": 5, "login": "old"}),
    event(
        "1",
        payload=push_payload("a", "b"),
        org={"id": 5, "login": "old"},
        file_hour="2020-01-01 12:00",
    ),
    event(
        "2",
        "2020-01-01T12:10:00Z",
        "2020-01-01 12:00",
        payload=push_payload("c"),
        org={"id": 5},
    ),
    event(
        "3", payload=push_payload("d"), actor=_BOB, repo={"id": 2, "name": "bob/site"}
    ),
    event(
        None,
        "yesterday",
        type="WatchEvent",
        actor=_BOB,
        repo={"id": 1, "name": "ada/motor"},
    ),
]

_AIR = [
    air_reading(pm25_ppm=10.0),
    air_reading(pm25_ppm=10.0, arrived="2022-09-01 12:00"),
    air_reading(hour=(2022, 8, 1, 1), pm25_ppm=-4.0),
    air_reading(hour=(2022, 9, 1, 0), pm25_ppm=30.0),
    air_reading("Mill", city="Ashford", latitude=None, pm25_ppm=12.0),
    air_reading(None, hour=(2021, 8, 1, 0), city=None),
]
_WEATHER = [
    weather_observation("2022-08-01 00:10", temp=20.0),
    weather_observation("2022-08-01 00:10", "2022-09-01 12:00", temp=20.0),
    weather_observation("2022-08-01 00:59:59", temp=23.0, wind_gust=9.0),
    weather_observation("2022-08-01 23:59:59", temp=11.0, humidity=80.0),
    weather_observation(lat=None),
]

# The malformed payloads are synthetic.
_FEED = {
    "feed_objects": [
        feed_object(
            "a/x", measurement(), '{"value"', measurement("high"), measurement(unit="g")
        ),
        feed_object("b/x", measurement(utc="noon"), measurement(parameter="nox"), "[]"),
        feed_object("c/y z"),
    ],
    "notifications": [
        notification(
            "m1",
            "feed",
            topic_envelope(object_created_envelope("b/x")),
            "2022-10-06 08:00",
        ),
        *[
            notification(
                "m2",
                "feed",
                topic_envelope(object_created_envelope("a/x")),
                "2022-10-06 09:00",
            )
        ]
        * 2,
        notification("m3", "feed", topic_envelope(object_created_envelope("gone"))),
        *[notification("m4", "store", object_created_envelope("c%2Fy+z"))] * 2,
        notification("m5", "store", object_created_envelope("100%")),
        notification("m6", "store", '{"Records": ['),
    ],
}
_POLLS = {
    "poll_sites": [
        {"site_id": site_id, "list_index": 2 + site_id // 4} for site_id in (1, 2, 3, 4)
    ],
    "weather_responses": [
        response(1, None),
        response(1, response_body(cod=200.0)),
        response(2, response_body(cod="429")),
        response(99, response_body(), "2022-09-03 07:05"),
    ],
}

_MARCH = date(2019, 3, 1)
_DAY = date(2020, 1, 1)
_AUGUST = date(2022, 8, 1)
_EARLY = utc_datetime("2020-01-01 10:30")
_LATER = utc_datetime("2020-01-01 12:10")
_HERE = "41.5000, -81.0000"
_BUCKET = "feed.example"

EXPECTED = {
    "hazmat_delay_summary": [
        (_MARCH, True, 2, 2, 0, 3.5, 3.5),
        (_MARCH, False, 1, 0, 1, -1.0, -1.0),
    ],
    "hazmat_class_delay": [
        (2019, "3", 2, 2, 3.5, 4.7, 5.0),
        (2019, "Empty", 1, 1, 2.0, 2.0, 2.0),
    ],
    "ship_join_coverage": [
        (2019, True, True, True, 1, 3, 2, 3),
        (2019, True, False, False, 2, 3, 0, 0),
        (2019, True, True, False, 1, 1, 1, 0),
        (2019, False, False, True, 1, 0, 0, 1),
    ],
    "ship_dedupe_losses": [
        ("ship_headers", "A", 2019, 1, 1, 1),
        ("ship_headers", "D", 2019, 4, 0, 1),
        ("ship_hazmat", "A", 2019, 1, 0, 1),
        ("ship_cargo", "A", 2019, 1, 1, 1),
    ],
    "ship_container_gold": [
        ("A", 2019, "C1", 3, 2, ["Rum", "tea"], ["3"], 2.0),
        ("C", 2019, "C1", 0, 1, [], ["3"], 5.0),
        ("E", 2019, "NC", 1, 0, [], [], None),
    ],
    "ship_date_audit": [
        (2019, "estimated_arrival_date", 7, 1, 0, 1),
        (2019, "actual_arrival_date", 7, 0, 1, 0),
    ],
    "user_activity_totals": [
        ("ada", 3, 2, 3, 5, 0, 1, 2, _EARLY, _LATER),
        ("bob", 2, 1, 1, 1, 0, 2, 1, _EARLY, _EARLY),
    ],
    "push_size_breakdown": [(_DAY, 1, 2, 2 / 3, 2 / 3), (_DAY, 2, 1, 1 / 3, 1.0)],
    "top_repos_daily": [
        (_DAY, "PushEvent", 1, 1, "ada/engine", 2, 1),
        (_DAY, "PushEvent", 2, 2, "bob/site", 1, 1),
    ],
    "archive_file_audit": [
        (utc_datetime("2020-01-01 10:00"), 3, 1, 1, 0, None, 2, 0),
        (utc_datetime("2020-01-01 12:00"), 2, 0, 0, 1, 5400, 1, 1),
    ],
    "star_org_daily_report": [(5, _DAY, ["None", "old"], 3, 1, 1, 5)],
    "star_key_conflicts": [
        ("org", "5", 2, "None", "old", 3),
        ("repo", "1", 2, "ada/engine", "ada/motor", 4),
    ],
    "air_load_audit": [
        (date(2022, 8, 31), "loaded", 3, 1),
        (date(2022, 8, 31), "no_position", 1, 0),
        (date(2022, 8, 31), "out_of_period", 1, 0),
        (date(2022, 9, 1), "repeat", 1, 0),
    ],
    "air_period_means": [
        ("Harbour", "pm25", "day", 2022, 8, 1, 2, 3.0, -4.0, 10.0),
        ("Harbour", "pm25", "day", 2022, 9, 1, 1, 30.0, 30.0, 30.0),
        ("Harbour", "pm25", "month", 2022, 8, None, 2, 3.0, -4.0, 10.0),
        ("Harbour", "pm25", "month", 2022, 9, None, 1, 30.0, 30.0, 30.0),
        ("Harbour", "pm25", "year", 2022, None, None, 3, 12.0, -4.0, 30.0),
        ("Mill", "pm25", "day", 2022, 8, 1, 1, 12.0, 12.0, 12.0),
        ("Mill", "pm25", "month", 2022, 8, None, 1, 12.0, 12.0, 12.0),
        ("Mill", "pm25", "year", 2022, None, None, 1, 12.0, 12.0, 12.0),
    ],
    "air_city_daily_ranking": [
        (_AUGUST, "pm25", 1, "US", "Ashford", 1, 12.0, 12.0),
        (_AUGUST, "pm25", 2, "US", "Porthaven", 1, 10.0, 10.0),
        (date(2022, 9, 1), "pm25", 1, "US", "Porthaven", 1, 30.0, 30.0),
    ],
    "air_weather_hourly": [
        (_HERE, "2022-8-1-0", 1, 2, *[None] * 5, 10.0, None, 21.5, 50.0, 3.0),
        (_HERE, "2022-8-1-1", 1, 0, *[None] * 5, -4.0, *[None] * 4),
        (_HERE, "2022-9-1-0", 1, 0, *[None] * 5, 30.0, *[None] * 4),
    ],
    "air_feed_rejections": [
        (_BUCKET, "not_an_object", 2, 2),
        (_BUCKET, "unreadable_time", 1, 1),
        (_BUCKET, "no_number", 1, 1),
        (_BUCKET, "other_unit", 1, 1),
        (_BUCKET, "other_parameter", 1, 1),
    ],
    "feed_reconciliation": [
        (_BUCKET, "a/x", "landed", 1),
        (_BUCKET, "b/x", "overwritten", 1),
        (_BUCKET, "c/y z", "unannounced", 0),
        (_BUCKET, "gone", "missing", 1),
    ],
    "object_event_lookup": [
        ("m4", _BUCKET, "c/y z", "found", "application/x-ndjson"),
        ("m5", _BUCKET, "100%", "missing", None),
        ("m6", None, None, "unreadable", None),
    ],
    "weather_poll_coverage": [
        (utc_datetime("2022-09-03 06:00"), 2, 3, 1, 1, 1),
        (utc_datetime("2022-09-03 06:00"), 3, 1, 0, 0, 1),
        (utc_datetime("2022-09-03 07:00"), 2, 3, 0, 0, 3),
        (utc_datetime("2022-09-03 07:00"), 3, 1, 0, 0, 1),
    ],
    "weather_daily_summary": [(_HERE, _AUGUST, 3, 2, 11.0, 18.0, 23.0, 60.0, 3.0, 9.0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    other_tables = {
        "archive_events": _EVENTS,
        "air_readings": _AIR,
        "weather_readings": _WEATHER,
    }
    input_dir = tmp_path_factory.mktemp("by-hand")
    return write_inputs(input_dir, **_MANIFESTS, **_FEED, **_POLLS, **other_tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_rows_equal(discover_jobs()[name](spark, data_dir), EXPECTED[name])
