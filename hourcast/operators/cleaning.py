"""Cleaning of hourly history.

The steps run in a fixed order, and each statistic is computed from the previous step's output: drop sparse
columns, fill missing gusts with zero, impute other nulls with medians, deduplicate, and remove temperature
outliers. Duplicate rows therefore affect the medians but not the IQR fences.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from hourcast.functions.values import double, nan_to_null, all_not_null
from hourcast.operators.grouping import aggregate_and_stack, stack_by_name
from hourcast.operators.joins import LookupTable
from hourcast.operators.quantiles import exact_quantiles, approx_quantile_aggregates
from hourcast.schemas import FEATURES, MEASURES, SPARSE_MEASURES
from hourcast.scratch import materialize

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
FENCE_WIDTH = 1.5

# Floating-point tolerance: a reading this close to a fence is treated as equal to it.
FENCE_TOLERANCE = 1e-9

# A null gust means no gust occurred, so it is excluded. For the other measures, null means "not measured".
MEDIAN_IMPUTED_COLUMNS = tuple(name for name in MEASURES if name != "wpgt")

_QUARTILES = {"q1": 0.25, "q3": 0.75}

QuantileFunction = Callable[
    [DataFrame, Sequence[str], str, Mapping[str, float]], DataFrame
]


def drop_sparse_columns(history: DataFrame) -> DataFrame:
    return history.drop(*SPARSE_MEASURES)


def zero_missing_gusts(history: DataFrame) -> DataFrame:
    return history.fillna({"wpgt": 0.0})


def prepare(history: DataFrame) -> DataFrame:
    """Apply the cleaning steps that need no statistics. Missing values in the result are null, never NaN."""
    normalized = history.withColumns(
        {name: nan_to_null(name) for name in MEDIAN_IMPUTED_COLUMNS}
    )
    return zero_missing_gusts(drop_sparse_columns(normalized))


def _medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    quantiles: QuantileFunction,
) -> DataFrame:
    unpivoted = df.unpivot(list(by), list(columns), "column_name", "value")
    return quantiles(unpivoted, [*by, "column_name"], "value", {"median": 0.5})


def column_medians(history: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Return each column's imputation median and non-null count."""
    column_names = history.sparkSession.range(1).select(
        stack_by_name("column_name", columns, lambda _: {})
    )
    medians = _medians(prepare(history), columns, [], exact_quantiles)
    return column_names.join(medians, "column_name", "left").fillna({"n_values": 0})


def impute_medians(
    df: DataFrame, by: Sequence[str] = (), quantiles: QuantileFunction = exact_quantiles
) -> DataFrame:
    """Fill null measures with the median of their `by` group, falling back to the global median."""
    global_medians = {
        row.column_name: row.median
        for row in _medians(df, MEDIAN_IMPUTED_COLUMNS, [], quantiles).collect()
    }
    if by:
        median_columns = {name: f"_median_{name}" for name in MEDIAN_IMPUTED_COLUMNS}
        group_medians = _medians(df, MEDIAN_IMPUTED_COLUMNS, by, quantiles).groupBy(*by)
        pivoted = (
            group_medians.pivot("column_name", list(median_columns))
            .max("median")
            .withColumnsRenamed(median_columns)
        )
        df = LookupTable(pivoted, by).attach(df)
        df = df.withColumns(
            {name: coalesce(name, median_columns[name]) for name in median_columns}
        ).drop(*median_columns.values())
    return df.fillna(global_medians) if global_medians else df


def iqr_fences(q1: Column, q3: Column) -> dict[str, Column]:
    margin = FENCE_WIDTH * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def with_fences(
    df: DataFrame, by: Sequence[str] = (), quantiles: QuantileFunction = exact_quantiles
) -> DataFrame:
    """Add per-group temperature quartiles and IQR fences, plus the `too_cold` and `too_hot` outlier flags."""
    quartiles = quantiles(df, by, "temp", _QUARTILES).drop("n_values")
    if by:
        df = LookupTable(quartiles, by).attach(df)
    else:
        global_quartiles = quartiles.first() or dict.fromkeys(_QUARTILES)
        df = df.withColumns(
            {name: double(global_quartiles[name]) for name in _QUARTILES}
        )
    return df.withColumns(iqr_fences(col("q1"), col("q3"))).withColumns(
        {
            "too_cold": col("temp") < col("lower_fence") - FENCE_TOLERANCE,
            "too_hot": col("temp") > col("upper_fence") + FENCE_TOLERANCE,
        }
    )


def remove_outliers(
    df: DataFrame, by: Sequence[str] = (), quantiles: QuantileFunction = exact_quantiles
) -> DataFrame:
    """Keep the rows whose temperature is within the IQR fences, inclusive."""
    return (
        with_fences(df, by, quantiles)
        .filter("NOT too_cold AND NOT too_hot")
        .select(*df.columns)
    )


def _impute_and_deduplicate(
    history: DataFrame,
    by: Sequence[str] = (),
    quantiles: QuantileFunction = exact_quantiles,
) -> DataFrame:
    # The only full shuffle in cleaning. Materialize it because the fences and the outlier filter both read it.
    return materialize(impute_medians(prepare(history), by, quantiles).distinct())


def clean(
    history: DataFrame,
    by: Sequence[str] = (),
    quantiles: QuantileFunction = exact_quantiles,
) -> DataFrame:
    """Run all cleaning steps.

    With `by=["city"]`, medians and fences are computed per city, so readings that are normal for the local
    climate are not dropped as outliers. Pass `approximate_quantiles` to estimate the statistics instead.
    """
    return remove_outliers(
        _impute_and_deduplicate(history, by, quantiles), by, quantiles
    )


def fence_report(history: DataFrame) -> DataFrame:
    """Return one row with the quartiles and fences used by `clean` and the outlier count beyond each fence."""
    return with_fences(_impute_and_deduplicate(history)).agg(
        count("*").alias("n_rows"),
        *(
            F.max(name).alias(name)
            for name in ("q1", "q3", "lower_fence", "upper_fence")
        ),
        count_if("too_cold").alias("n_below"),
        count_if("too_hot").alias("n_above"),
    )


def funnel(history: DataFrame) -> DataFrame:
    """Return per-city counts of the rows imputed or removed by each cleaning step, and of the rows remaining."""
    raw_counts = (
        prepare(history)
        .groupBy("city")
        .agg(
            count("*").alias("n_raw"),
            count_if(~all_not_null(MEDIAN_IMPUTED_COLUMNS)).alias("n_incomplete"),
        )
    )
    deduplicated_counts = (
        with_fences(_impute_and_deduplicate(history))
        .groupBy("city")
        .agg(
            count("*").alias("n_distinct"),
            count_if("too_cold").alias("n_too_cold"),
            count_if("too_hot").alias("n_too_hot"),
            count_if(~col("too_cold") & ~col("too_hot")).alias("n_clean"),
        )
    )
    duplicate_count = (col("n_raw") - col("n_distinct")).alias("n_repeats")
    return raw_counts.join(deduplicated_counts, "city").select(
        "city",
        "n_raw",
        "n_incomplete",
        duplicate_count,
        "n_too_cold",
        "n_too_hot",
        "n_clean",
    )


def approximate_statistics(history: DataFrame) -> DataFrame:
    """Estimate the quartiles, median and IQR fences of every measure in a single pass over the history."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n_values": count(name),
            **approx_quantile_aggregates(name, {"q1": 0.25, "median": 0.5, "q3": 0.75}),
        }

    estimates = aggregate_and_stack(
        prepare(history).groupBy(), "column_name", MEASURES, build_aggregates
    )
    return estimates.withColumns(iqr_fences(col("q1"), col("q3")))
