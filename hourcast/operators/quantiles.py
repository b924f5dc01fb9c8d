"""Exact and approximate quantiles in bounded memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    when,
)

from hourcast.operators.grouping import get_max_group_size
from hourcast.operators.ordering import add_group_row_number
from hourcast.scratch import materialize

# Maximum number of distinct values per group in a single aggregation buffer.
HISTOGRAM_VALUES = 200_000

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and the named, linearly interpolated quantiles for each group with non-null values.

    Sensor readings are rounded and have low cardinality, so rows are pre-aggregated into a small histogram
    of value counts for Spark's `percentile`. If any group has more than `HISTOGRAM_VALUES` distinct values,
    fall back to ranking with a distributed sort.
    """
    non_null_values = rows.select(*by, column).filter(isnotnull(column))
    histogram = materialize(
        non_null_values.groupBy(*by, column).agg(count("*").alias("_times"))
    )
    if get_max_group_size(histogram, by) > HISTOGRAM_VALUES:
        return _quantiles_by_rank(non_null_values, by, column, probabilities)
    percentiles = percentile(column, list(probabilities.values()), col("_times"))
    quantiles = [
        percentiles[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return (
        histogram.groupBy(*by)
        .agg(F.sum("_times").alias("n_values"), *quantiles)
        .filter("n_values > 0")
    )


def _quantiles_by_rank(
    values: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    group_keys = [*by, "_all"]
    ranked = add_group_row_number(
        values.withColumn("_all", lit(True)), group_keys, [column], "_rank"
    )

    def interpolate_quantile(probability: float) -> Column:
        rank_distance = F.abs(col("_rank") - 1 - probability * (col("group_size") - 1))
        return F.sum(when(rank_distance < 1, col(column) * (1 - rank_distance)))

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        ranked.groupBy(*group_keys)
        .agg(count("*").alias("n_values"), *quantiles)
        .drop("_all")
    )


def approx_quantile_aggregates(
    value: Column | str, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Build aggregate expressions that estimate the named quantiles from one shared, mergeable sketch."""
    percentiles = percentile_approx(
        value, list(probabilities.values()), SKETCH_ACCURACY
    )
    return {name: percentiles[index] for index, name in enumerate(probabilities)}


def approximate_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles in a single pass, returning the same columns as `exact_quantiles`."""
    quantiles = [
        expr.alias(name)
        for name, expr in approx_quantile_aggregates(column, probabilities).items()
    ]
    return (
        rows.groupBy(*by)
        .agg(count(column).alias("n_values"), *quantiles)
        .filter("n_values > 0")
    )
