"""Tests for column expressions, using the Python standard library as a reference."""

from __future__ import annotations

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from cupel.functions import geo, json_walk, keys, text, times
from tests.builders import utc_datetime
from tests.support import collect_rows, create_df


@pytest.fixture
def evaluate(spark):
    """Evaluate a column function on each input, given as a scalar or a tuple of values."""

    def apply(function, schema, inputs):
        df = create_df(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
        )
        return [
            value
            for (value,) in collect_rows(df.select(function(*map(F.col, df.columns))))
        ]

    return apply


def test_parse_instant_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid_inputs = [
        "2019-02-29T00:00:00Z",
        "2020-01-01T24:00:00Z",
        "2020-01-01T00:00:60Z",
        "2020-01-01T00:00:00",
        "2020-01-01T00:00:00.5Z",
        "2020-1-01T00:00:00Z",
        " 2020-01-01T00:00:00Z",
        "2020-01-01T00:00:00Z\n",
        "",
        None,
    ]
    parsed = evaluate(
        times.parse_instant, "t string", ["2020-02-29T23:59:59Z", *invalid_inputs]
    )
    assert parsed == [
        utc_datetime("2020-02-29 23:59:59"),
        *[None] * len(invalid_inputs),
    ]


def test_date_without_time_parses_as_utc_midnight(evaluate):
    inputs = [
        "2019-03-10",
        "2019-03-10 02:30:00",
        "2019-03-10 02:30",
        "2019-13-01",
        "20190310",
    ]
    parsed = evaluate(times.parse_date_or_time, "t string", inputs)
    assert parsed == [
        utc_datetime("2019-03-10"),
        utc_datetime("2019-03-10 02:30"),
        None,
        None,
        None,
    ]


def test_date_parts_use_utc_regardless_of_session_timezone(evaluate):
    def extract_date_parts(ts):
        truncated = (
            times.utc_date(ts),
            times.hour_start(ts),
            times.truncate_to_day(ts),
        )
        return F.struct(*times.hour_parts(ts).values(), *truncated)

    assert evaluate(
        extract_date_parts,
        "t timestamp",
        [utc_datetime("2020-01-01 00:15"), utc_datetime("1969-12-31 23:59:59")],
    ) == [
        (
            2020,
            1,
            1,
            0,
            date(2020, 1, 1),
            utc_datetime("2020-01-01"),
            utc_datetime("2020-01-01"),
        ),
        (
            1969,
            12,
            31,
            23,
            date(1969, 12, 31),
            utc_datetime("1969-12-31 23:00"),
            utc_datetime("1969-12-31"),
        ),
    ]


def test_invalid_calendar_hours_and_epochs_return_null(evaluate):
    hours = [
        (2022, 8, 31, 23),
        (2022, 9, 31, 0),
        (2022, 8, 1, 24),
        (2**31 - 1, 1, 1, 0),
    ]
    actual = evaluate(times.calendar_hour, "y int, m int, d int, h int", hours)
    assert actual == [utc_datetime("2022-08-31 23:00"), None, None, None]
    assert evaluate(times.from_epoch, "s long", [0, 2**62]) == [
        utc_datetime("1970-01-01"),
        None,
    ]


def test_location_id_uses_decimal_half_up_rounding(evaluate):
    def format_coordinate(degrees: float) -> str:
        return str(
            Decimal(repr(degrees)).quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
        )

    rng = random.Random(1)
    halfway_values = [float(f"{rng.uniform(-180, 180):.4f}5") for _ in range(5_000)]
    random_values = [round(rng.uniform(-180, 180), 6) for _ in halfway_values]
    positions = [
        *zip(halfway_values, random_values),
        (-0.0, -0.00004),
        (0.00005, -0.00005),
        (179.99995, 1e-300),
    ]
    expected = [
        f"{format_coordinate(lat)}, {format_coordinate(lon)}" for lat, lon in positions
    ]
    assert evaluate(keys.location_id, "a double, b double", positions) == expected


def test_keys_with_a_missing_part_are_null(evaluate):
    positions = [(1.0, None), (float("nan"), 1.0), (1.0, float("inf"))]
    assert evaluate(keys.location_id, "a double, b double", positions) == [None] * 3
    hours = [(2022, 8, 1, 0), (2022, None, 1, 0)]
    assert evaluate(keys.time_id, "y int, m int, d int, h int", hours) == [
        "2022-8-1-0",
        None,
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(evaluate):
    point_pairs = [(0.0, 179.5, 0.0, -179.5), (30.0, 10.0, -30.0, -170.0)]
    metres = evaluate(
        geo.great_circle_m, "a double, b double, c double, d double", point_pairs
    )
    assert metres == pytest.approx([111_194.93, 20_015_086.8])


def test_tokenizer_splits_words_and_individual_cjk_characters(evaluate):
    actual = evaluate(
        text.tokens, "t string", ["L'Été v2x", "READMEを更新", "12 …", None]
    )
    assert actual == [["l", "été", "v", "x"], ["readme", "を", "更", "新"], [], []]


def test_decode_key_matches_unquote_plus(evaluate):
    encoded = [
        "a+b%20c",
        "%2B",
        "%2525",
        "100%",
        "%zz%4",
        "%C3%A9%c3%a9",
        "%FF",
        "%E2%82x",
        "é+",
    ]
    assert evaluate(text.decode_key, "k string", encoded) == list(
        map(unquote_plus, encoded)
    )


def test_base_name_returns_last_path_segment(evaluate):
    assert evaluate(text.base_name, "k string", ["a/b/c.gz", "c", "a/"]) == [
        "c.gz",
        "c",
        "",
    ]


def test_indent_json_formats_valid_json_and_returns_null_otherwise(evaluate):
    inputs = ['{"b":[1,{}],"a":null}', "null", "7", "NaN", '{"a":1} x', "", None]
    indented = '{\n    "b": [\n        1,\n        {}\n    ],\n    "a": null\n}'
    actual = evaluate(json_walk.indent_json, "t string", inputs)
    assert actual == [indented, "null", "7", *[None] * 4]


def test_leaf_paths_skip_nulls_and_do_not_traverse_arrays(evaluate):
    body = json.dumps({"a": {"B": 1, "c": None, "d": {}}, "e": [{"f": 1}]})
    assert evaluate(json_walk.json_leaf_paths, "t string", [body, "[]"]) == [
        '["a.B", "e"]',
        None,
    ]
