"""Edge-case rows for every input table.

All data is synthetic, including the deliberately malformed strings.
"""

from __future__ import annotations

import json

from tests.builders import (
    utc_datetime,
    cargo_line,
    object_created_envelope,
    raw_event,
    event,
    feed_object,
    header,
    lines,
    measurement,
    notification,
    weather_observation,
    push_payload,
    air_reading,
    topic_envelope,
    response_body,
    response,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " outer blanks ",
    "007",
    "a,b",
    '"',
    '""',
    '"quoted" start',
    'ends with a quote"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "\n",
    "#no comment",
    "\ttab",
    "null",
    "crème brûlée 東京 🚢",
    "long " * 8_000,
]

_HEADERS = [
    header(1, "all", actual="2019-03-03 12:00:00", weight=1.5, manifest_quantity=2),
    header(
        2,
        "all",
        actual="2019-04-01",
        record_status_indicator="Amended",
        weight=float("nan"),
    ),
    header(3, "all", 2020, "2020-02-29", "2020-02-27", weight=1e15),
    header(4, "only header", estimated=None, weight=0.0),
    header(5, None, weight=7.0),
    header(6, "", estimated="2019-02-29", actual="2019-3-1"),
    header(7, " all", estimated="2019-03-01T00:00:00", actual="2019-03-01 24:00:00"),
    header(8, "typo", estimated="0219-03-01", actual="9999-12-31 23:59:59"),
    header(
        9, "summer time", estimated="2019-03-10 02:30:00", actual="2019-11-03 01:30:00"
    ),
    header(10, "deleted", 2018, record_status_indicator="New"),
    header(11, "deleted", 2019, record_status_indicator="Deleted"),
    header(13, "revived", 2018, record_status_indicator="Deleted"),
    header(12, "revived", 2020, estimated="soon", actual="2020-01-01\n"),
    header(-14, "twice", 2021),
    header(15, "twice", 2021, record_status_indicator="deleted"),
]
_HAZMAT = [
    cargo_line(1, "all", container=None, hazmat_class="9"),
    cargo_line(2, "all", hazmat_code="0331", hazmat_class="3", hazmat_contact="Zoë"),
    cargo_line(3, "all", hazmat_class="03", hazmat_contact="zed"),
    cargo_line(4, "all", container="C2", hazmat_class="3 ", hazmat_description=""),
    cargo_line(5, "only hazmat", 2018),
    cargo_line(6, "only hazmat", 2018),
    cargo_line(7, "only hazmat", 2018, hazmat_code="Empty"),
    cargo_line(8, "typo", container=""),
    cargo_line(9, None, 2017),
]
_CARGO = [
    cargo_line(2, "all", description_text="second line"),
    cargo_line(1, "all"),
    cargo_line(3, "only cargo", 2018, "NC", description_sequence_number=1),
    cargo_line(
        4, "only cargo", 2020, "NC", description_sequence_number=2, piece_count=2**62
    ),
    cargo_line(5, "no container", container=None),
    cargo_line(6, None),
    *(
        cargo_line(
            100 + index, f"text {index}", 2019 + index % 2, description_text=text
        )
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ),
]

_LATE_ARRIVAL_TIME = "2020-01-02 00:00"
_ORG = {"id": 5, "login": "Guild"}
_EVENTS = [
    event(
        "1", payload=push_payload("fix the cache", "Corrige el formulario"), org=_ORG
    ),
    event(
        "1", payload=push_payload("fix the cache", "Corrige el formulario"), org=_ORG
    ),
    event(
        "1",
        file_hour=_LATE_ARRIVAL_TIME,
        payload=push_payload("fix the cache"),
        org={"id": 5, "login": "guild"},
    ),
    event("2", "2020-01-01T10:59:59Z", "2020-01-01 12:00", payload=push_payload()),
    event(
        "2",
        "2020-01-01T11:00:00Z",
        "2020-01-01 12:00",
        type="WatchEvent",
        org={"id": 5},
    ),
    event(
        "3",
        "2019-12-31T23:59:59Z",
        "2020-01-01 02:00",
        type=None,
        actor=None,
        repo=None,
    ),
    event(
        "4",
        "2020-01-02T00:00:00Z",
        _LATE_ARRIVAL_TIME,
        type="None",
        repo={"id": 1, "name": "ada/renamed"},
    ),
    event(
        "5",
        "2020-01-02T00:00:00Z",
        _LATE_ARRIVAL_TIME,
        repo={"id": 1, "name": "ada/Other"},
    ),
    event(
        "6",
        "2020-01-02T01:00:00Z",
        _LATE_ARRIVAL_TIME,
        payload={"commits": [None, {}], "size": 40},
    ),
    event(
        "7",
        type="pushevent",
        payload={"ref": "0.10", "ref_type": "2", "pull_request": {}},
    ),
    event(
        "8",
        payload={"ref": "3.1.4", "ref_type": "1e3", "comment": {}, "member": {"id": 1}},
    ),
    event(
        "9", payload={"ref": "٣", "pull_request": {"id": 4, "title": ""}}, org={"id": 0}
    ),
    event("10", "2020-02-30T10:00:00Z", payload=push_payload(None, "123 ...")),
    event("11", "2020-01-01T10:30:00+01:00", _LATE_ARRIVAL_TIME),
    event("12", "2020-01-01 10:30:00", actor={"login": "Ada"}),
    event("13", None, payload={}),
    event(None, payload=push_payload("更新用户列表")),
    event(None, payload=push_payload("更新用户列表")),
    event("", file_hour="2020-01-01 09:00", actor={"login": ""}),
    {"file_hour": utc_datetime("2020-01-01 10:00")},
]

_VALID_LINE = json.dumps(
    raw_event("1", payload=push_payload("déjà vu", None), org=_ORG)
)
_LINES = lines(
    _VALID_LINE,
    f"  {_VALID_LINE}\r",
    raw_event("1", "2020-01-02T00:00:00Z", type="WatchEvent"),
    raw_event(2, payload={"size": "3", "push_id": 1.5, "commits": []}),
    raw_event(
        "3",
        payload={"commits": "none", "size": 2},
        org=[],
        extra={"Deep": [[1, None], {}]},
    ),
    raw_event("4", "yesterday", repo={"id": 2**63, "name": 12}, payload=None),
    raw_event(
        "5", actor="ada", payload={"commits": [{"distinct": "yes", "message": "kept"}]}
    ),
    raw_event(None),
    "{}",
    _VALID_LINE[:-1],
    _VALID_LINE[:40],
    _VALID_LINE + _VALID_LINE,
    f"{_VALID_LINE},{_VALID_LINE}",
    f"{_VALID_LINE} trailing",
    f"[{_VALID_LINE}]",
    "{'id': '6'}",
    "",
    "null",
    "42",
    '"text"',
    "<html>",
)

_SAMPLES = [
    (1, "Fix the cache, fix THE cache", "en"),
    (2, "l'été du cache2x", "fr"),
    (3, "cacheを更新", "ja"),
    (4, "更新", "zh"),
    (5, "ОБНОВИЛ кэш", "ru"),
    (-6, "123", "en"),
    (7, None, "en"),
    (8, "unlabelled", None),
]

_SECOND_RUN = "2022-09-01 00:00:01"
_AIR = [
    air_reading(o3_ppm=1.0),
    air_reading(o3_ppm=1.0),
    air_reading(o3_ppm=1.0, arrived=_SECOND_RUN),
    air_reading(pm25_ppm=12.0, arrived=_SECOND_RUN, latitude=41.50004),
    air_reading(hour=(2022, 8, 1, 1), pm25_ppm=14.0, so2_ppm=2.0),
    air_reading(hour=(2022, 8, 1, 1), pm25_ppm=15.0, arrived="2022-09-20 23:59:59"),
    air_reading(hour=(2022, 8, 1, 5), pm25_ppm=31.0, city="PORTHAVEN"),
    air_reading(hour=(2022, 9, 1, 0), pm25_ppm=-999.0, arrived="2022-09-01 00:00"),
    air_reading(hour=(2022, 9, 31, 0), arrived=_SECOND_RUN),
    air_reading(hour=(2022, 8, 1, 24)),
    air_reading(hour=(2022, 8, None, 3), arrived=_SECOND_RUN),
    air_reading(hour=(2022, 8, 2, None)),
    air_reading(hour=(2022, 7, 31, 23)),
    air_reading(hour=(2021, 8, 1, 0)),
    air_reading(hour=(22, 8, 1, 0)),
    air_reading(hour=(None, 8, 1, 0)),
    air_reading("Quay", pm25_ppm=None, arrived="2001-01-01 00:00"),
    air_reading("Quay", latitude=2.67545, longitude=-0.00005),
    air_reading("Equator", latitude=-0.00004, longitude=-0.0, pm25_ppm=0.0),
    air_reading("Date line", latitude=-16.5, longitude=179.99995, country="FJ"),
    air_reading("Off the globe", latitude=91.0, longitude=400.0),
    air_reading("Nowhere", latitude=None),
    air_reading("Nowhere", longitude=float("nan")),
    air_reading(None, city=None, country=None),
    air_reading(None, city=None, country=None, arrived=_SECOND_RUN),
    {
        "source_file": "air/blank.parquet",
        "file_modified_at": utc_datetime("2022-10-01 00:00"),
    },
]
_WEATHER = [
    weather_observation(),
    weather_observation(arrived=_SECOND_RUN),
    weather_observation(grnd_level=990.0),
    weather_observation("2022-08-01 00:59:59", temp=None, lat=41.49996),
    weather_observation("2022-08-01 00:05", arrived="2022-09-09 00:00", temp=5.0),
    weather_observation("2022-08-01 01:00", temp=22.0, wind_gust=9.0),
    weather_observation("2022-08-01 01:00", temp=22.0),
    weather_observation("2022-08-01 05:30", temp=29.0, wind_speed=1.0),
    weather_observation("2022-08-01 23:59:59", arrived="2012-08-30 00:00"),
    weather_observation("1969-12-31 23:59:59", lat=2.67545, lon=-0.00005),
    weather_observation(datetime=None),
    weather_observation(datetime=None, arrived=_SECOND_RUN),
    weather_observation(lat=None),
    weather_observation(lon=float("inf")),
    {
        "source_file": "weather/blank.parquet",
        "file_modified_at": utc_datetime("2022-10-02 00:00"),
    },
]

_OHIO_CANDIDATE = {"state": "Ohio", "country": "US", "lat": 41.5, "lon": -81.7}
_FOREIGN_CANDIDATE = {"state": "ohio", "country": "CA", "lat": 45.0, "lon": -63.0}
_SITES = [
    (
        1,
        "Porthaven",
        41.51,
        -81.0,
        2,
        "Ohio",
        "US",
        [_FOREIGN_CANDIDATE, None, {}, _OHIO_CANDIDATE],
    ),
    (
        2,
        "Porthaven",
        41.51,
        -81.0,
        2,
        "Ohio",
        None,
        [_FOREIGN_CANDIDATE] * 5 + [_OHIO_CANDIDATE],
    ),
    (
        3,
        None,
        -16.5,
        -179.99,
        3,
        "Ohio",
        "CA",
        [_OHIO_CANDIDATE, _FOREIGN_CANDIDATE, _FOREIGN_CANDIDATE],
    ),
    (4, "Stateless", None, 0.0, 3, None, "US", [{"country": "US"}]),
    (5, "Unknown", 95.0, 0.0, 4, None, "FJ", []),
    (6, "Unasked", 0.3, 0.0, 4, None, None, None),
]
_RESPONSES = [
    response(1, response_body()),
    response(1, response_body()),
    response(1, {"cod": 429, "message": "too many requests"}),
    response(2, response_body(), "2022-09-03 05:59:59"),
    response(
        2,
        response_body(
            cod="200", name="", rain={"1h": 0.3}, snow={}, base=None, weather=[]
        ),
    ),
    response(
        3,
        response_body(
            name='Port "A",\nB ', visibility="far", dt=1.5, main={"temp": "20"}
        ),
    ),
    response(
        3,
        response_body(
            weather="fine", wind=7, sys={"Extra": {"deep": [1]}, "id": 2**40}
        ),
    ),
    response(4, {"cod": "404"}),
    response(4, "{}"),
    response(4, None),
    response(4, json.dumps(response_body())[:-1]),
    response(4, "<html>Bad gateway</html>"),
    response(4, "[]"),
    response(99, response_body(dt=0), "2022-09-04 00:00"),
]

_OBJECTS = [
    feed_object(
        "live/a.ndjson",
        measurement(),
        measurement(),
        measurement(20, "2022-10-06T07:59:59Z"),
        measurement(3.0, parameter="o3"),
        "",
        measurement("4"),
        measurement(None),
        measurement(unit="µg/m³"),
        measurement(parameter="PM25"),
        measurement(utc="2022-10-06T07:00:00.000Z"),
        json.dumps(measurement())[:-5],
    ),
    feed_object(
        "late/a.ndjson",
        measurement(),
        measurement(-999, coordinates=None, location=None),
    ),
    feed_object("live/a.ndjson", bucket="mirror.example"),
    feed_object("live/a b+c é.ndjson", measurement(1.0, "2022-10-06T08:00:00Z")),
    feed_object("100%.ndjson"),
    feed_object("folder/"),
]
_NOTIFICATIONS = [
    notification("s1", "store", object_created_envelope("live/a.ndjson")),
    notification("s1", "store", object_created_envelope("live/a.ndjson")),
    notification("s2", "store", object_created_envelope("live/a+b%2Bc+%C3%A9.ndjson")),
    notification("s3", "store", object_created_envelope("100%.ndjson")),
    notification("s4", "store", object_created_envelope("100%2525.ndjson")),
    notification("s5", "store", object_created_envelope(17)),
    notification("s6", "store", {"Event": "test"}),
    notification(
        "s7", "store", json.dumps(object_created_envelope("live/a.ndjson"))[:-1]
    ),
    notification(
        "f1",
        "feed",
        topic_envelope(object_created_envelope("late/a.ndjson")),
        "2022-10-07 00:00",
    ),
    notification(
        "f2", "feed", topic_envelope(object_created_envelope("live/a b+c é.ndjson"))
    ),
    notification(
        "f3",
        "feed",
        topic_envelope(object_created_envelope("live/a+b%2Bc+%C3%A9.ndjson")),
    ),
    notification("f4", "feed", topic_envelope(object_created_envelope("100%.ndjson"))),
    notification("f5", "feed", topic_envelope(object_created_envelope("folder/"))),
    notification(
        "f6",
        "feed",
        topic_envelope(object_created_envelope("gone/a.ndjson")),
        "2022-10-08 00:00",
    ),
    notification("f7", "feed", topic_envelope("not JSON")),
    notification("f8", "feed", object_created_envelope("live/a.ndjson")),
    notification(
        "a1", "alert", topic_envelope({"detail-type": "Job failed"}, "Subject")
    ),
    notification(
        "f9", "feed", topic_envelope(object_created_envelope("live/a.ndjson"))
    ),
    notification(
        "f1",
        "feed",
        topic_envelope(object_created_envelope("late/a.ndjson")),
        "2022-10-07 00:00",
    ),
]

TABLES = {
    "ship_headers": _HEADERS,
    "ship_hazmat": _HAZMAT,
    "ship_cargo": _CARGO,
    "archive_events": _EVENTS,
    "archive_lines": _LINES,
    "message_samples": _SAMPLES,
    "air_readings": _AIR,
    "weather_readings": _WEATHER,
    "poll_sites": _SITES,
    "weather_responses": _RESPONSES,
    "feed_objects": _OBJECTS,
    "notifications": _NOTIFICATIONS,
}
