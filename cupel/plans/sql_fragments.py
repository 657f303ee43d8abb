"""DuckDB SQL fragments shared by the ``sql`` modules.

Those modules define each job's expected output in plain SQL for an independent engine and are not
designed to scale. The tests compare the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from cupel.sources.schemas import POLLUTANTS


def format_each(
    template: str, names: Iterable[str] = POLLUTANTS, separator: str = ", "
) -> str:
    """Format ``template`` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def parse_timestamp_strict(text: str, pattern: str = "%Y-%m-%dT%H:%M:%SZ") -> str:
    """Parse ``text`` as a timestamp, yielding null unless it round-trips through ``pattern``."""
    parsed = f"try_strptime({text}, '{pattern}')"
    round_trips = f"strftime({parsed}, '{pattern}') = {text}"
    return f"CASE WHEN year({parsed}) > 0 AND {round_trips} THEN {parsed} END"


def round_coordinate(degrees: str) -> str:
    """Round a coordinate to four places using its decimal string representation."""
    as_decimal = f"TRY_CAST(CAST({degrees} AS VARCHAR) AS DECIMAL(38, 24))"
    return f"CAST(round({as_decimal}, 4) AS DECIMAL(18, 4))"


def has_position(latitude: str, longitude: str) -> str:
    """Check that both coordinates are non-null and finite."""
    return f"coalesce(isfinite({latitude}) AND isfinite({longitude}), false)"


def location_id(latitude: str, longitude: str) -> str:
    """Build the location key from rounded coordinates."""
    return f"({round_coordinate(latitude)} || ', ' || {round_coordinate(longitude)})"


def time_id_at(timestamp: str) -> str:
    """Build the hourly time key for a timestamp."""
    return f"strftime({timestamp}, '%Y-%-m-%-d-%-H')"


def hour_parts(timestamp: str) -> str:
    """Extract year, month, day and hour columns from a timestamp."""
    return format_each(
        f'CAST({{0}}({timestamp}) AS INT) AS "{{0}}"', ("year", "month", "day", "hour")
    )


def json_object(text: str) -> str:
    """Parse ``text`` as JSON, yielding null unless it is a single complete object."""
    document = f"TRY_CAST({text} AS JSON)"
    return f"CASE WHEN json_type({document}) = 'OBJECT' THEN {document} END"


def json_text(document: str, path: str) -> str:
    """Extract the value at ``path`` as a string if it is a JSON string or number."""
    return _json_value_of_type(
        document, path, "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'", "VARCHAR"
    )


def json_string(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON string."""
    return _json_value_of_type(document, path, "'VARCHAR'", "VARCHAR")


def json_integer(document: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON integer."""
    return _json_value_of_type(document, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_number(document: str, path: str) -> str:
    """Extract the value at ``path`` as a double if it is any JSON number."""
    return _json_value_of_type(
        document, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"
    )


def _json_value_of_type(
    document: str, path: str, json_types: str, sql_type: str
) -> str:
    value = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ({json_types}) THEN {value} END"
