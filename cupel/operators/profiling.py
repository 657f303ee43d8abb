"""Data profiling for any table: column types, completeness, cardinality and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cupel.execution import limit_aggregation_partitions
from cupel.operators.joins import lookup_join
from cupel.operators.quantiles import exact_quantiles, value_counts
from cupel.operators.ranking import top_n_per_group
from cupel.operators.shaping import unpivot_records, column
from cupel.operators.sketches import distinct_sketch

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_INTEGER_PART_PATTERN = r"-?(0|[1-9]\d{0,17})"
_INTEGER_PATTERN = rf"\A{_INTEGER_PART_PATTERN}\z"
_NUMBER_PATTERN = rf"\A{_INTEGER_PART_PATTERN}(\.\d+([eE][-+]?\d+)?)?\z"


def infer_numeric_types(rows: DataFrame) -> DataFrame:
    """Cast string columns that contain only numbers to bigint or double.

    All rows are scanned in a single pass. Codes with leading zeros remain strings, as do integers
    too long for a bigint.
    """
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]

    def infer_narrowest_type(text: Column) -> Column:
        all_integers, all_numbers = (
            F.bool_and(text.rlike(pattern))
            for pattern in (_INTEGER_PATTERN, _NUMBER_PATTERN)
        )
        return (
            F.when(all_integers, "bigint")
            .when(all_numbers, "double")
            .otherwise("string")
        )

    if not string_columns:
        return rows
    types = dict(
        zip(
            string_columns,
            rows.agg(
                *(infer_narrowest_type(column(name)) for name in string_columns)
            ).first(),
        )
    )
    return rows.withColumns(
        {name: column(name).cast(dtype) for name, dtype in types.items()}
    )


def column_fill(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the 1-based position, type, row count and non-null count per group and column."""
    names, types = zip(*rows.dtypes)
    totals = rows.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.count(column(name)) for name in names)).alias("filled"),
    )
    index = F.col("index")
    return totals.select(
        *by, "n_rows", F.posexplode("filled").alias("index", "n_filled")
    ).select(
        *by,
        F.lit(list(names))[index].alias("column_name"),
        (index + 1).alias("column_position"),
        F.lit(list(types))[index].alias("column_type"),
        "n_rows",
        "n_filled",
    )


def estimate_column_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count in one scan."""
    summaries = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(column(name)).alias("n_filled"),
                distinct_sketch(column(name)).alias("sketch"),
            )
            for name in rows.columns
        )
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "n_filled")
    per_column = (
        limit_aggregation_partitions(rows)
        .agg(summaries.alias("columns"))
        .select(F.inline("columns"))
    )
    return per_column.select("column_name", "n_filled", estimate.alias("n_distinct"))


def describe(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per group and numeric column.

    Nulls and NaN are ignored; a column with no values still gets a row.
    """
    measures = [
        {"column_name": F.lit(field.name), "value": column(field.name).cast("double")}
        for field in rows.schema
        if isinstance(field.dataType, NumericType) and field.name not in by
    ]
    if not measures:
        raise ValueError("The table has no numeric column to describe")
    keys = [*by, "column_name"]
    values = rows.select(*by, unpivot_records(measures)).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value"))
    )
    moments = values.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    quartiles = exact_quantiles(value_counts(values, keys, "value"), keys, QUARTILES)
    return lookup_join(moments, quartiles, keys).select(
        *keys, "n_values", "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def build_sorted_preview(
    rows: DataFrame, by: Sequence[str], line_order: str, sort_by: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked by ``sort_by`` in ``preview_rank``.

    This is not a top-N by ``sort_by``: rows after the first ``count`` never affect the result.
    """
    head = top_n_per_group(rows, by, [line_order], count, "preview_rank")
    window = Window.partitionBy(*by).orderBy(
        column(sort_by).asc_nulls_last(), line_order
    )
    return head.withColumn("preview_rank", F.row_number().over(window))
