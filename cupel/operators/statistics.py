"""Per-group correlation and least squares, computed from moments using partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.shaping import alias_columns

# Means of equal values can differ by rounding error; treat a relative range this small as constant.
_RELATIVE_TOLERANCE = 1e-13
# A predictor is collinear if the preceding ones explain all but this fraction of its variance.
_MIN_UNEXPLAINED_VARIANCE = 1e-11


def has_variance(value: Column) -> Column:
    """Return an aggregate that checks whether values differ by more than floating-point noise."""
    min_value, max_value = F.min(value), F.max(value)
    return (
        max_value - min_value
        > F.greatest(F.abs(min_value), F.abs(max_value)) * _RELATIVE_TOLERANCE
    )


def pearson_corr(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variance(x) & has_variance(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on ``predictors`` per group, using a single aggregation for all groups.

    Returns the keys, ``n_cases``, ``intercept``, ``b_<predictor>`` and ``r_squared``. The fit is
    null if there is no unique solution; ``r_squared`` is also null if the target is constant.
    Input values must be non-null. Each group's covariance matrix is stored in one row and solved
    by Gauss-Jordan elimination.
    """
    variables = [*predictors, target]
    target_index = len(predictors)
    indexes = range(len(variables))

    def get_entry(row: int, col: int) -> Column:
        return F.col(f"m_{row}_{col}")

    moments = {"n_cases": F.count("*")}
    for index, name in enumerate(variables):
        moments |= {
            f"mean_{index}": F.avg(name),
            f"varies_{index}": has_variance(F.col(name)),
        }
    for row, col in combinations_with_replacement(indexes, 2):
        moments[f"m_{row}_{col}"] = moments[f"m_{col}_{row}"] = F.covar_pop(
            variables[row], variables[col]
        )
    matrix_df = df.groupBy(*keys).agg(*alias_columns(moments))
    matrix_df = matrix_df.withColumns(
        {
            "unique": F.lit(True),
            **{f"variance_{index}": get_entry(index, index) for index in indexes},
        }
    )

    for step in range(target_index):
        pivot = get_entry(step, step)
        is_independent = pivot > F.col(f"variance_{step}") * _MIN_UNEXPLAINED_VARIANCE
        updates = {"unique": F.col("unique") & F.col(f"varies_{step}") & is_independent}
        for col in indexes[step + 1 :]:
            scaled = F.try_divide(get_entry(step, col), pivot)
            for row in indexes:
                reduced = (
                    scaled
                    if row == step
                    else get_entry(row, col) - get_entry(row, step) * scaled
                )
                updates[f"m_{row}_{col}"] = reduced
        matrix_df = matrix_df.withColumns(updates)

    slopes = [get_entry(row, target_index) for row in range(target_index)]
    mean_contribution = sum(
        slope * F.col(f"mean_{row}") for row, slope in enumerate(slopes)
    )
    unexplained_ratio = F.try_divide(
        get_entry(target_index, target_index), F.col(f"variance_{target_index}")
    )
    fit_exprs = {
        "intercept": F.col(f"mean_{target_index}") - mean_contribution,
        **{f"b_{name}": slope for name, slope in zip(predictors, slopes)},
        "r_squared": F.when(F.col(f"varies_{target_index}"), 1 - unexplained_ratio),
    }
    unique_fit_exprs = {
        name: F.when(F.col("unique"), expr) for name, expr in fit_exprs.items()
    }
    return matrix_df.select(*keys, "n_cases", *alias_columns(unique_fit_exprs))
