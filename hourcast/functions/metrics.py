"""Regression metrics as aggregate expressions. Rows with a null predicted or actual value are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    isnotnull,
    regr_count,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def error(predicted: str, actual: str) -> Column:
    """Return the per-row error: predicted minus actual."""
    return expr(f"`{predicted}` - `{actual}`")


def pair_count(predicted: str, actual: str) -> Column:
    return regr_count(predicted, actual)


def squared_error_sum(predicted: str, actual: str) -> Column:
    """Return the sum of squared errors, which is additive across groups; `rmse_from_sums` converts it to RMSE."""
    row_error = error(predicted, actual)
    return F.sum(row_error * row_error)


def rmse_from_sums(sse: Column | str, n_pairs: Column | str) -> Column:
    return sqrt(try_divide(sse, n_pairs))


def rmse(predicted: str, actual: str) -> Column:
    """Return the root mean squared error, or null if there are no non-null pairs."""
    return rmse_from_sums(
        squared_error_sum(predicted, actual), pair_count(predicted, actual)
    )


def bias(predicted: str, actual: str) -> Column:
    return avg(error(predicted, actual))


def mae(predicted: str, actual: str) -> Column:
    return avg(F.abs(error(predicted, actual)))


def r2(predicted: str, actual: str) -> Column:
    """Return R-squared (1 - SSE/SST), which may be negative, or null if there are fewer than two pairs.

    SST is taken about the mean of the actuals. For constant actuals, the score is 1 for a perfect prediction and 0
    otherwise. This case is detected by comparing min and max, because a floating-point SST may not be exactly 0.
    """
    paired_actual = when(isnotnull(predicted), col(actual))
    sse = squared_error_sum(predicted, actual)
    return (
        when(pair_count(predicted, actual) < 2, None)
        .when(F.min(paired_actual) == F.max(paired_actual), (sse == 0).cast("double"))
        .otherwise(1 - try_divide(sse, regr_syy(actual, predicted)))
    )
