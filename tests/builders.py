"""Builders for synthetic input rows, with defaults so that tests specify only relevant fields."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from typing import Any

Row = dict[str, Any]


def utc_datetime(text: str) -> datetime:
    """Parse an ISO 8601 timestamp that is assumed to be in UTC."""
    return datetime.fromisoformat(text)


def epoch(text: str) -> int:
    """Convert a UTC timestamp string to epoch seconds."""
    return int(utc_datetime(text).replace(tzinfo=timezone.utc).timestamp())


def header(
    line_id: int,
    identifier: str | None,
    year: int = 2019,
    estimated: str | None = "2019-03-01",
    actual: str | None = "2019-03-03",
    **fields: Any,
) -> Row:
    return {
        "line_id": line_id,
        "identifier": identifier,
        "identifier_year": year,
        "estimated_arrival_date": estimated,
        "actual_arrival_date": actual,
        **fields,
    }


def cargo_line(
    line_id: int,
    identifier: str | None,
    year: int = 2019,
    container: str | None = "C1",
    **fields: Any,
) -> Row:
    """Build a cargo or hazardous material line item."""
    keys = {"line_id": line_id, "identifier": identifier, "identifier_year": year}
    return {**keys, "container_number": container, **fields}


def raw_event(
    event_id: str | None, created_at: str | None = "2020-01-01T10:30:00Z", **fields: Any
) -> Row:
    """Build an event as it appears in the source file."""
    return {
        "id": event_id,
        "type": "PushEvent",
        "created_at": created_at,
        "actor": {"login": "ada", "display_login": "Ada"},
        "repo": {"id": 1, "name": "ada/engine"},
        **fields,
    }


def event(
    event_id: str | None,
    created_at: str | None = "2020-01-01T10:30:00Z",
    file_hour: str = "2020-01-01 10:00",
    **fields: Any,
) -> Row:
    return {
        **raw_event(event_id, created_at, **fields),
        "file_hour": utc_datetime(file_hour),
    }


def push_payload(*messages: str | None, push_id: int = 7) -> Row:
    """Build a push event payload with one commit per message."""
    author = {"name": "Ada", "email": "ada@example.org"}
    commits = [
        {"author": author, "distinct": True, "message": message, "sha": f"sha{index}"}
        for index, message in enumerate(messages)
    ]
    return {"push_id": push_id, "size": len(commits), "commits": commits}


def lines(*records: str | Row) -> list[Row]:
    """Build raw lines numbered from 1, serializing non-string records as JSON."""
    return [
        {
            "line_id": line_id,
            "file_hour": utc_datetime("2020-01-03 00:00"),
            "raw_line": _to_text(record),
        }
        for line_id, record in enumerate(records, start=1)
    ]


def air_reading(
    location: str | None = "Harbour",
    hour: tuple[int | None, ...] = (2022, 8, 1, 0),
    arrived: str = "2022-08-31 12:00",
    **fields: Any,
) -> Row:
    return {
        "location": location,
        "city": "Porthaven",
        "country": "US",
        "latitude": 41.5,
        "longitude": -81.0,
        **dict(zip(("utc_year", "utc_month", "utc_day", "utc_hour"), hour)),
        "pm25_ppm": 10.0,
        "source_file": f"air/{arrived}.parquet",
        "file_modified_at": utc_datetime(arrived),
        **fields,
    }


def weather_observation(
    observed_at: str = "2022-08-01 00:10",
    arrived: str = "2022-08-31 12:00",
    **fields: Any,
) -> Row:
    return {
        "lat": 41.5,
        "lon": -81.0,
        "temp": 20.0,
        "humidity": 50.0,
        "wind_speed": 3.0,
        "datetime": epoch(observed_at),
        "source_file": f"weather/{arrived}.parquet",
        "file_modified_at": utc_datetime(arrived),
        **fields,
    }


def response_body(**fields: Any) -> Row:
    """Build the body of a successful weather API response."""
    return {
        "coord": {"lon": -81.0, "lat": 41.5},
        "weather": [{"id": 800, "main": "Clear", "description": "clear sky"}],
        "main": {"temp": 20.5, "humidity": 50},
        "dt": epoch("2022-09-03 06:00"),
        "name": "Porthaven",
        "cod": 200,
        **fields,
    }


def response(
    site_id: int, body: str | Row | None, run_at: str = "2022-09-03 06:05"
) -> Row:
    return {
        "site_id": site_id,
        "run_at": utc_datetime(run_at),
        "body": None if body is None else _to_text(body),
    }


def measurement(
    value: Any = 10.0, utc: str = "2022-10-06T07:00:00Z", **fields: Any
) -> Row:
    """Build one record of the air-quality feed."""
    return {
        "location": "Harbour",
        "coordinates": {"latitude": 41.5, "longitude": -81.0},
        "date": {"utc": utc},
        "parameter": "pm25",
        "value": value,
        "unit": "ppm",
        **fields,
    }


def feed_object(key: str, *records: str | Row, bucket: str = "feed.example") -> Row:
    return {
        "object_key": key,
        "bucket_name": bucket,
        "modified_at": utc_datetime("2022-10-06 08:00"),
        "content_type": "application/x-ndjson",
        "body": "".join(f"{_to_text(record)}\n" for record in records),
    }


def notification(
    message_id: str,
    channel: str,
    envelope: str | Row,
    published_at: str = "2022-10-06 08:00",
) -> Row:
    return {
        "message_id": message_id,
        "channel": channel,
        "published_at": utc_datetime(published_at),
        "envelope": _to_text(envelope),
    }


def object_created_envelope(key: Any, bucket: str = "feed.example") -> Row:
    """Build an S3 object-created event envelope."""
    return {"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}]}


def topic_envelope(message: str | Row, subject: str | None = None) -> Row:
    """Wrap a message in an SNS envelope."""
    return {"Records": [{"Sns": {"Subject": subject, "Message": _to_text(message)}}]}


def _to_text(value: Any) -> str:
    return value if isinstance(value, str) else json.dumps(value)
