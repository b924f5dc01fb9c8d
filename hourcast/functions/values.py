"""Helpers for null handling, literals and expression evaluation."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, get, lit, nanvl, transform


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, the library's only representation of a missing number."""
    return nanvl(column, lit(None))


def count_nulls(column_names: Iterable[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in column_names))


def all_null(column_names: Iterable[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NULL" for name in column_names))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all given columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def double_sql(value: float) -> str:
    """Return SQL for this exact double. Long expressions are much faster to build as SQL than from Columns."""
    return f"double('{float(value)!r}')"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if it is reused, e.g. for each array element."""
    return get(transform(array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Catalyst won't inline it into downstream filters.

    The result must be selected as a top-level column.
    """
    return explode(array(value))
