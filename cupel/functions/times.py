"""Strict timestamp parsing and UTC calendar arithmetic.

Spark's built-in ``year``, ``hour`` and ``date_trunc`` use the session time zone. These expressions
operate on epoch seconds, so they use UTC regardless of the session. Invalid input returns null
instead of raising an error.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAY_PARTS = ("year", "month", "day")
HOUR_PARTS = (*DAY_PARTS, "hour")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_CALENDAR_RANGE = (-62_135_596_800, 253_402_300_799)
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_instant(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd'T'HH:mm:ss'Z'`` string as a timestamp."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text.try_cast("timestamp")
    )


def parse_date_or_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    timestamp_str = F.concat(F.rpad(text, 19, " 00:00:00"), F.lit("Z"))
    is_well_formed = text.rlike(rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z")
    return F.when(is_well_formed, timestamp_str.try_cast("timestamp"))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or return null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*_CALENDAR_RANGE), seconds))


def calendar_hour(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of the given UTC hour, or null if the parts are invalid."""
    zero = F.lit(0)
    valid_year = F.when(year.between(1, 9999), year)
    return F.try_make_timestamp(valid_year, month, day, hour, zero, zero, F.lit("Z"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to UTC midnight."""
    return F.timestamp_seconds(_epoch_day(timestamp) * SECONDS_PER_DAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(_epoch_day(timestamp).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def day_parts(timestamp: Column) -> dict[str, Column]:
    """Return UTC ``year``, ``month`` and ``day`` expressions for ``withColumns``."""
    date = utc_date(timestamp)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def hour_parts(timestamp: Column) -> dict[str, Column]:
    """Return UTC ``year``, ``month``, ``day`` and ``hour`` expressions for ``withColumns``."""
    return {**day_parts(timestamp), "hour": utc_hour(timestamp)}


def days_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional days."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / SECONDS_PER_DAY


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Timezone-aware values are returned unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    micros = None if dt is None else (as_utc(dt) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def _epoch_day(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
