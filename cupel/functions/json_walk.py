"""Functions for traversing arbitrarily nested JSON documents.

Column expressions cannot recurse, so these run as Python Arrow UDFs. Each processes one document
at a time; grouping and counting are left to Spark.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RawNumber(str):
    """A JSON number kept as its original text, since a float could lose precision or overflow."""


_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def extract_json_path_types(text: Column) -> Column:
    """Return the distinct (path, type) pairs of a JSON object as a JSON array.

    Paths join keys with ``.`` and append ``[]`` for array elements. The result is a string so that
    documents with the same schema can be grouped cheaply. Non-object input returns null.
    """
    return _map_json_object(text, _collect_path_types)


def json_leaf_paths(text: Column) -> Column:
    """Return the dotted leaf paths of a flattened JSON object as a JSON array.

    Arrays are treated as leaves; JSON nulls and empty objects are omitted.
    """
    return _map_json_object(text, lambda document: list(_collect_leaves(document)))


def indent_json(text: Column, blanks: int = 4) -> Column:
    """Pretty-print a JSON value with one member or element per line, or return null if invalid.

    Key order and number formatting are preserved.
    """
    return _map_json_value(
        text, lambda value: _format_indented(value, " " * blanks, "\n")
    )


def _map_json_object(text: Column, transform: Callable[[dict], Any]) -> Column:
    def serialize(value: Any) -> str | None:
        return json.dumps(transform(value)) if type(value) is dict else None

    return _map_json_value(text, serialize)


def _map_json_value(text: Column, serialize: Callable[[Any], str | None]) -> Column:
    @F.arrow_udf("string")
    def transform_batch(batch: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_constant,
        )

        def transform_document(document: str | None) -> str | None:
            try:
                return None if document is None else serialize(decoder.decode(document))
            except (ValueError, RecursionError):
                return None

        return pa.array(map(transform_document, batch.to_pylist()), pa.string())

    # A file truncated mid-character contains invalid UTF-8, which Python would fail to decode.
    return transform_batch(F.make_valid_utf8(text))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _format_indented(value: Any, indent: str, newline: str) -> str:
    nested_newline = newline + indent
    if type(value) is dict and value:
        lines = (
            f"{json.dumps(key)}: {_format_indented(member, indent, nested_newline)}"
            for key, member in value.items()
        )
        return "{" + nested_newline + f",{nested_newline}".join(lines) + newline + "}"
    if type(value) is list and value:
        lines = (_format_indented(element, indent, nested_newline) for element in value)
        return "[" + nested_newline + f",{nested_newline}".join(lines) + newline + "]"
    return str(value) if type(value) is _RawNumber else json.dumps(value)


def _collect_path_types(document: dict) -> list[tuple[str, str]]:
    path_types = {}
    queue = list(document.items())
    for path, value in queue:
        value_type = type(value)
        path_types[path, _JSON_TYPE_NAMES[value_type]] = None
        if value_type is dict:
            queue += [(f"{path}.{key}", member) for key, member in value.items()]
        elif value_type is list:
            queue += [(f"{path}[]", element) for element in value]
    return list(path_types)


def _collect_leaves(document: dict, prefix: str = "") -> dict[str, Any]:
    leaves = {}
    for key, value in document.items():
        if type(value) is dict:
            leaves.update(_collect_leaves(value, f"{prefix}{key}."))
        elif value is not None:
            leaves[prefix + key] = value
    return leaves
