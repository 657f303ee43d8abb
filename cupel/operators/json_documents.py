"""Parse JSON into typed fields, distinguishing malformed JSON from type mismatches.

On its own, ``from_json`` ignores anything after the first value and reports truncated input the
same way as a type mismatch. The input is therefore wrapped in an array followed by a sentinel
flag, which the parser only reaches if the input is complete.

``from_json`` also nulls an entire array if one element has the wrong type, and coerces any value in
a string field to a string, so ``"[1]"`` and ``[1]`` are indistinguishable. Type-checked parsing
therefore prefixes every string with a marker first, and parses arrays element by element.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cupel.sources.schemas import BOOLEAN, TEXT, struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}
# Randomized so that input cannot spoof the flag and appear complete.
_END_FLAG = f"end_{secrets.token_hex(8)}"
_STRING_MARKER = "~"
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'


def parse_objects(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add the struct column ``output_col``, null unless ``json_col`` is one complete JSON object.

    A value or array element that does not match its declared type becomes null without affecting
    the others; string fields also accept numbers. Duplicate keys take their last value. Arrays must
    be declared as arrays of structs. Most rows are parsed once; only ambiguous ones are reparsed
    with type checks.
    """
    fast_result = F.get("_parsed.values", 0)
    needs_reparse = F.col("_parsed.suspect").isNotNull() | _may_have_type_mismatch(
        fast_result, schema
    )
    checked_result = _parse_with_type_checks(
        F.col(json_col), schema, numbers_as_text=True
    )
    document = F.when(
        _is_complete(F.col("_parsed")),
        F.when(needs_reparse, checked_result).otherwise(fast_result),
    )
    parsed = df.withColumn(
        "_parsed", _optimizer_barrier(_parse_wrapped(F.col(json_col), schema))
    )
    return parsed.withColumn(output_col, _optimizer_barrier(document)).drop("_parsed")


def parse_strings(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse like ``parse_objects``, for a schema of string fields that only accept JSON strings."""
    return df.withColumn(
        output_col,
        _optimizer_barrier(
            _parse_with_type_checks(F.col(json_col), schema, numbers_as_text=False)
        ),
    )


def get_top_level_members(document: Column) -> Column:
    """Return a JSON object's members as (``path``, ``value``) structs for ``flatten_one_level``."""
    return _members(_mark_strings(document), F.lit(""))


def flatten_one_level(members: Column) -> Column:
    """Replace each member whose value is an object with that object's direct members.

    Paths are dot-separated keys; dots and backslashes within a key are escaped with a backslash.
    """

    def expand_member(member: Column) -> Column:
        children = _members(member["value"], F.concat(member["path"], F.lit(".")))
        return F.when(is_object(member["value"]), children).otherwise(F.array(member))

    return F.flatten(F.transform(members, expand_member))


def is_object(value: Column) -> Column:
    """Return whether a member's value is a JSON object."""
    return value.startswith("{")


def as_text(value: Column) -> Column:
    """Return a member's value as JSON text; strings are unquoted unless they look numeric."""
    content = F.substr(value, F.lit(2))
    quoted = F.concat(F.lit('"'), content, F.lit('"'))
    string = F.when(content.try_cast("double").isNull(), content).otherwise(quoted)
    unmarked = F.regexp_replace(
        value, f'"{_STRING_MARKER}{_STRING_CONTENT_PATTERN}"', '"$1"'
    )
    return F.when(value.startswith(_STRING_MARKER), string).otherwise(unmarked)


def _members(marked_json: Column, prefix: Column) -> Column:
    def build_member(entry: Column) -> Column:
        key = F.regexp_replace(F.substr(entry["key"], F.lit(2)), r"[.\\]", r"\\$0")
        return F.struct(
            F.concat(prefix, key).alias("path"), entry["value"].alias("value")
        )

    return F.transform(
        F.map_entries(F.from_json(marked_json, "map<string,string>")), build_member
    )


def _optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer cannot inline it into later filters."""
    return F.explode(F.array(value))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_wrapped(text: Column, data_type: DataType) -> Column:
    wrapper_schema = struct_type(
        values=ArrayType(data_type), suspect=TEXT, **{_END_FLAG: BOOLEAN}
    )
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(f'],"{_END_FLAG}":true}}'))
    return F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def _is_complete(wrapper: Column) -> Column:
    return wrapper[_END_FLAG] & (F.size(wrapper["values"]) == 1)


def _may_have_type_mismatch(value: Column, data_type: DataType) -> Column:
    """Return whether any parsed string may have been coerced from an object, array or boolean."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _may_have_type_mismatch(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda element: _may_have_type_mismatch(element, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        return value.like("{%}") | value.like("[%]") | value.isin("true", "false")
    return F.lit(False)


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(
        text, f'"{_STRING_CONTENT_PATTERN}("?)', f'"{_STRING_MARKER}$1$2'
    )


def _parse_with_type_checks(
    text: Column, schema: StructType, numbers_as_text: bool
) -> Column:
    def conform_to_type(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            fields = (
                conform_to_type(
                    value[_STRING_MARKER + field.name], field.dataType
                ).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: parse_element(element, data_type.elementType)
            )
        if isinstance(data_type, StringType):
            string = F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
            return (
                string.when(value.rlike(r"\A-?\d"), value)
                if numbers_as_text
                else string
            )
        return value

    def parse_element(element: Column, data_type: StructType) -> Column:
        parsed = F.when(
            is_object(element),
            F.from_json(element, _get_marked_type(data_type), _STRICT_JSON_OPTIONS),
        )
        return _bind_once(parsed, lambda value: conform_to_type(value, data_type))

    def extract_document(wrapper: Column) -> Column:
        # Parsing as one opaque string rules out type mismatches, so only malformed JSON is flagged.
        is_well_formed = (
            wrapper["suspect"].isNull() | _parse_wrapped(text, TEXT)["suspect"].isNull()
        )
        return F.when(
            _is_complete(wrapper) & is_well_formed,
            conform_to_type(F.get(wrapper["values"], 0), schema),
        )

    return _bind_once(
        _parse_wrapped(_mark_strings(text), _get_marked_type(schema)), extract_document
    )


def _get_marked_type(data_type: DataType) -> DataType:
    """Return the type used to parse marked JSON; array elements stay strings until parsed later."""
    if isinstance(data_type, StructType):
        return struct_type(
            **{
                _STRING_MARKER + field.name: _get_marked_type(field.dataType)
                for field in data_type
            }
        )
    return ArrayType(TEXT) if isinstance(data_type, ArrayType) else data_type
