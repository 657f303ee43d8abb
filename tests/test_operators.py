"""Tests for the cleaning, reshaping, join and ranking operators."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators import joins, ranking, sequences, shaping
from cupel.operators.cleaning import CleaningRules, CleaningRuleSet, fill_placeholders
from cupel.operators.json_documents import parse_objects
from tests.builders import utc_datetime
from tests.support import assert_rows_equal, collect_rows, create_df

_RULES = CleaningRules(
    keep=("year", "id", "n"),
    required=("id",),
    parse={"n": lambda col: col.try_cast("int")},
)
_RULE_BOOK = CleaningRuleSet(
    "year", _RULES, {2: replace(_RULES, keep=(*_RULES.keep, "note"), fill={"n": -1})}
)


@pytest.fixture
def raw(spark):
    rows = [
        (1, "a", "7", "x"),
        (1, "", "seven", "x"),
        (1, None, "7", "x"),
        (2, "b", None, "y"),
    ]
    return create_df(spark, "year int, id string, n string, note string", rows)


def test_clean_applies_year_specific_rules(raw):
    assert_rows_equal(
        _RULE_BOOK.clean(raw),
        [(1, "a", 7, None), (1, "", None, None), (2, "b", -1, "y")],
    )


def test_validation_keeps_rejected_rows_and_counts_parse_failures(raw):
    results = collect_rows(_RULE_BOOK.judge(raw).select("accepted", "n_unreadable"))
    assert results == [(True, 0), (True, 1), (False, 0), (True, 0)]


def test_clean_raises_on_missing_column(raw):
    with pytest.raises(ValueError, match="note"):
        _RULE_BOOK.clean(raw.drop("note"))


def test_placeholders_fill_only_string_and_numeric_columns(spark):
    schema = "id string, name string, n long, t timestamp, s struct<a:string>, l array<string>"
    filled_df = fill_placeholders(
        create_df(spark, schema, [{"s": {}, "l": [None]}]), leave=["id"]
    )
    assert collect_rows(filled_df) == [(None, "None", 0, None, (None,), [None])]


def test_flatten_struct_is_recursive_and_preserves_arrays(spark):
    schema = "id int, s struct<a:struct<`b.c`:int>, l:array<struct<d:int>>>"
    flat_df = shaping.flatten_struct(
        create_df(spark, schema, [(1, {"a": {"b.c": 2}, "l": [{}]})]), "s"
    )
    assert flat_df.columns == ["id", "a_b.c", "l"]
    assert collect_rows(flat_df) == [(1, 2, [(None,)])]


def test_union_adds_missing_columns_and_conform_enforces_schema(spark):
    df = create_df(spark, "a string, b int", [("1", 2)])
    union_df = shaping.union_widening(
        [df, create_df(spark, "c int, a string", [(3, "x")])]
    )
    assert_rows_equal(union_df, [("1", 2, None), ("x", None, 3)])
    conformed_df = shaping.conform_to_schema(
        union_df, StructType.fromDDL("d double, a int")
    )
    assert_rows_equal(conformed_df, [(None, 1), (None, None)])


def test_converts_column_name_case(spark):
    snake_case_df = shaping.convert_column_case(
        create_df(spark, "`PM25 ppm` int, `coord.lon` int", []), shaping.snake_case
    )
    assert snake_case_df.columns == ["pm25_ppm", "coord_lon"]
    assert shaping.convert_column_case(snake_case_df, str.title).columns == [
        "Pm25_Ppm",
        "Coord_Lon",
    ]


def test_type_mismatch_nulls_field_and_malformed_json_nulls_object(spark):
    # The malformed JSON strings are synthetic.
    expected = {
        '{"a": {"n": 1}, "t": "\\u00e9"}': ((1,), "é"),
        '{"a": {"n": "1"}, "t": 2}': ((None,), "2"),
        '{"a": {"n": {"deep": [1]}}, "t": "kept"}': ((None,), "kept"),
        '{"a": [{"n": 1}], "t": "kept"}': (None, "kept"),
        '{"a": {"n": "1"}, "t": "cut': None,
        '{"t": "x"}}': None,
        '{"t": "x"},': None,
        '{"t": "x"}],"closed":true}': None,
        '[{"t": "x"}]': None,
        None: None,
    }
    json_df = create_df(spark, "text string", [(text,) for text in expected])
    schema = StructType.fromDDL("a struct<n:long>, t string")
    assert (
        dict(collect_rows(parse_objects(json_df, "text", schema, "parsed"))) == expected
    )


def test_lookup_join_is_null_safe(spark):
    df = create_df(spark, "k string, v int", [(None, 1), ("a", 2), ("b", 3)])
    lookup_df = create_df(spark, "k string, w int", [(None, 10), ("a", 20)])
    expected = [(None, 1, 10), ("a", 2, 20), ("b", 3, None)]
    assert_rows_equal(joins.lookup_join(df, lookup_df, ["k"]), expected)


def test_salted_join_spreads_hot_key_and_matches_left_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_rows = [("hot", 0)] * 60 + [(None, 1)] * 9
    left_df = create_df(spark, "k string, v int", [*skewed_rows, ("a", 2), ("b", 3)])
    right_df = create_df(
        spark, "k string, w int", [("hot", 4), ("hot", 5), (None, 6), ("a", 7)]
    )
    joined_df = joins.salted_join(left_df, right_df, ["k"], rows_per_salt=4)
    assert_rows_equal(joined_df, left_df.join(right_df, "k", "left"))
    key_partitions = collect_rows(joined_df.select("k", F.spark_partition_id()))
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == "hot"
            ).values()
        )
        < 100
    )


def test_full_outer_join_keeps_entire_first_row_per_key_from_each_table(spark):
    tables = {
        "x": create_df(
            spark, "k int, line int, v string", [(1, 2, "a"), (1, 1, None), (2, 3, "b")]
        ),
        "y": create_df(spark, "k int, line int, v string", [(2, 1, "c"), (3, 2, "d")]),
    }
    expected = [(1, (1, None), None), (2, (3, "b"), (1, "c")), (3, None, (2, "d"))]
    assert_rows_equal(joins.full_outer_first(tables, ["k"], "line"), expected)


def test_first_and_last_per_key_are_independent_of_partitioning(spark):
    df = create_df(
        spark, "k int, t int, v string", [(1, 2, "b"), (1, 2, "c"), (1, None, "z")]
    )
    for partitioned_df in (df.coalesce(1), df.repartition(3)):
        assert collect_rows(ranking.first_per_key(partitioned_df, ["k"], ["t"])) == [
            (1, None, "z")
        ]
        assert collect_rows(ranking.last_per_key(partitioned_df, ["k"], ["t"])) == [
            (1, 2, "c")
        ]
    assert collect_rows(ranking.last_per_key(df, ["k"], ["t"], least=["v"])) == [
        (1, 2, "b")
    ]


def test_top_n_raises_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        ranking.top_n_per_group(spark.range(1), [], ["id"], 10**6, "rank")


def test_scd2_history_spans_days_and_adds_version_when_value_reverts(spark):
    states = [
        ("2020-01-01 10:00", "a"),
        ("2020-01-02 10:00", "a"),
        ("2020-01-02 11:00", "a"),
        ("2020-01-02 11:00", "b"),
        ("2020-01-03 00:00", "b"),
        ("2020-01-04 00:00", "a"),
    ]
    df = create_df(
        spark,
        "k int, t timestamp, v string",
        [(1, utc_datetime(t), v) for t, v in states],
    )
    expected = [
        (
            1,
            1,
            "a",
            utc_datetime("2020-01-01 10:00"),
            utc_datetime("2020-01-02 11:00"),
            False,
        ),
        (
            1,
            2,
            "b",
            utc_datetime("2020-01-02 11:00"),
            utc_datetime("2020-01-04 00:00"),
            False,
        ),
        (1, 3, "a", utc_datetime("2020-01-04 00:00"), None, True),
    ]
    assert_rows_equal(sequences.build_scd2_history(df, "k", "t", "v"), expected)


def test_finds_hourly_gaps_per_key(spark):
    observations = [
        (1, "01 22:10"),
        (1, "01 22:50"),
        (1, "01 23:00"),
        (1, "02 03:30"),
        (2, "02 01:00"),
    ]
    df = create_df(
        spark,
        "k int, t timestamp",
        [(key, utc_datetime(f"2020-01-{t}")) for key, t in observations],
    )
    expected = [
        (1, utc_datetime("2020-01-02 00:00"), utc_datetime("2020-01-02 03:00"), 3)
    ]
    assert_rows_equal(sequences.find_hourly_gaps(df, "k", "t"), expected)
