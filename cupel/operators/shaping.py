"""Helpers to rename columns, enforce schemas, flatten structs and union differing schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each expression or field path with its key in the mapping."""
    return [
        (F.col(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in expressions.items()
    ]


def snake_case(name: str) -> str:
    """Trim and lowercase ``name``, replacing each run of whitespace or dots with an underscore."""
    return re.sub(r"[\s.]+", "_", name.strip()).lower()


def convert_column_case(df: DataFrame, case_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``case_fn``, such as ``str.title`` or ``snake_case``."""
    return df.toDF(*map(case_fn, df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing columns and failed casts become null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (column(field.name) if field.name in existing_cols else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return conform_to_schema(spark.range(0).select(), schema.toNullable()).limit(0)


def leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path of every non-struct field. Arrays are treated as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in leaf_paths(field.dataType))
        else:
            yield (field.name,)


def flatten_struct(df: DataFrame, name: str, separator: str = "_") -> DataFrame:
    """Flatten the struct column ``name`` into one column per leaf, named by its relative path."""
    leaf_cols = [
        reduce(lambda parent, key: parent[key], path, column(name)).alias(
            separator.join(path)
        )
        for path in leaf_paths(df.schema[name].dataType)
    ]
    return df.select(
        *(column(col_name) for col_name in df.columns if col_name != name), *leaf_cols
    )


def union_widening(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like ``union_widening``, with each DataFrame's key in a leading ``label_col``."""
    return union_widening(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator expression that unpivots a wide row into one row per record.

    All records must have the same fields.
    """
    return F.inline(F.array(*(F.struct(*alias_columns(fields)) for fields in records)))
