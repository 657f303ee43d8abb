"""Declarative cleaning rules, and placeholders for missing values."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TEXT = "None"
MISSING_NUMBER = 0


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering, parsing and filling raw rows.

    Attributes:
        keep: the columns to include in the output.
        required: a row is dropped if any of these columns is null.
        parse: an expression per column that parses its string into a typed value.
        fill: a value per column that replaces null.
    """

    keep: tuple[str, ...]
    required: tuple[str, ...] = ()
    parse: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    fill: Mapping[str, str | int | float] = field(default_factory=dict)

    def accepts(self) -> Column:
        """Return whether all required columns of a raw row are non-null."""
        return all_not_null(*self.required)

    def value(self, name: str) -> Column:
        """Return the cleaned value of a column, or null if it is not in ``keep``."""
        if name not in self.keep:
            return F.lit(None)
        value = self.parse[name](F.col(name)) if name in self.parse else F.col(name)
        return F.coalesce(value, F.lit(self.fill[name])) if name in self.fill else value

    def n_unreadable(self) -> Column:
        """Count the non-null values in a raw row that fail to parse."""
        parse_failures = (
            (F.col(name).isNotNull() & parser(F.col(name)).isNull()).cast("int")
            for name, parser in self.parse.items()
        )
        return sum(parse_failures, F.lit(0))


@dataclass(frozen=True)
class CleaningRuleSet:
    """Cleaning rules with overrides for specific values of the ``selector`` column, such as a year.

    All rules are combined into one filter and one projection, so the input is read once. The result
    has every column that any rule keeps, in input order.
    """

    selector: str
    default: CleaningRules
    exceptions: Mapping[int | str, CleaningRules] = field(default_factory=dict)

    def accepts(self) -> Column:
        """Return whether a raw row passes the rules that apply to it."""
        return self._choose(CleaningRules.accepts)

    def value(self, name: str) -> Column:
        """Return the cleaned value of a column under the rules that apply to the row."""
        return self._choose(lambda rules: rules.value(name))

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Drop rejected rows and return the cleaned columns."""
        return raw_df.where(self.accepts()).select(*self._values(raw_df))

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Return cleaned values for all rows, including rejected ones, for data quality reporting.

        Adds an ``accepted`` flag and ``n_unreadable``, the row's number of parse failures.
        """
        return raw_df.select(
            *self._values(raw_df),
            self.accepts().alias("accepted"),
            self._choose(CleaningRules.n_unreadable).alias("n_unreadable"),
        )

    def _values(self, raw_df: DataFrame) -> list[Column]:
        output_columns = {
            name
            for rules in (self.default, *self.exceptions.values())
            for name in rules.keep
        }
        if missing := output_columns.difference(raw_df.columns):
            raise ValueError(
                f"The rules keep columns that the table lacks: {sorted(missing)}"
            )
        return [
            self.value(name).alias(name)
            for name in raw_df.columns
            if name in output_columns
        ]

    def _choose(self, build_expr: Callable[[CleaningRules], Column]) -> Column:
        expr = build_expr(self.default)
        for value, rules in self.exceptions.items():
            expr = F.when(F.col(self.selector) == value, build_expr(rules)).otherwise(
                expr
            )
        return expr


def all_not_null(*names: str) -> Column:
    """Return whether all given columns are non-null. Unlike ``dropna``, this is pushed down."""
    return reduce(and_, (F.col(name).isNotNull() for name in names), F.lit(True))


def fill_placeholders(df: DataFrame, leave: Collection[str] = ()) -> DataFrame:
    """Fill null strings with ``'None'`` and null numbers with 0, except in the ``leave`` columns.

    Dates, timestamps, structs, arrays and nested values are never filled.
    """
    names = [name for name in df.columns if name not in leave]
    return df.fillna(MISSING_TEXT, names).fillna(MISSING_NUMBER, names)
