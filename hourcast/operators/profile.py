"""Profiling of raw, uncleaned hourly history. Duplicates and outliers are included, and NaN counts as missing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    isnull,
    lag,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from hourcast import schemas
from hourcast.functions.times import ntz_to_epoch_seconds
from hourcast.functions.values import nan_to_null
from hourcast.functions.weather import condition_label
from hourcast.operators.grouping import aggregate_and_stack
from hourcast.operators.ordering import ascending, add_group_row_number
from hourcast.operators.quantiles import exact_quantiles, approx_quantile_aggregates
from hourcast.operators.skew import repartition_if_scattered

NUMERIC_COLUMNS = schemas.RAW_MEASURES + schemas.CALENDAR

_TEMPERATURE_QUARTILES = {"temp_q1": 0.25, "temp_median": 0.5, "temp_q3": 0.75}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {f.name: nan_to_null(f.name) for f in df.schema if f.dataType == schemas.DOUBLE}
    )


def missing_counts(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows`, `n_missing` and `missing_share` for each group and column."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return {"n_rows": count("*"), "n_missing": count_if(isnull(name))}

    return _with_missing_share(
        aggregate_and_stack(
            replace_nan_with_null(history).groupBy(*by),
            "column_name",
            history.columns,
            build_aggregates,
        )
    )


def sum_missing_counts(counts: DataFrame) -> DataFrame:
    """Sum `missing_counts` across all groups without rescanning the history."""
    return _with_missing_share(
        counts.groupBy("column_name").agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_missing"))
        )
    )


def _with_missing_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("missing_share", try_divide("n_missing", "n_rows"))


def temperature_summary(history: DataFrame) -> DataFrame:
    """Return each city's row count, time range, and temperature count, mean, stddev, min, max and exact quartiles."""
    history = replace_nan_with_null(history)
    city_stats = history.groupBy("city").agg(
        count("*").alias("n_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count("temp").alias("n_temp"),
        avg("temp").alias("temp_mean"),
        stddev_samp("temp").alias("temp_std"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
    )
    quartiles = exact_quantiles(history, ["city"], "temp", _TEMPERATURE_QUARTILES)
    return city_stats.join(quartiles, "city", "left").select(
        *city_stats.drop("temp_max").columns, *_TEMPERATURE_QUARTILES, "temp_max"
    )


def approximate_temperature_summary(history: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles in one pass, for each city with temperature data."""
    quartiles = [
        expr.alias(name)
        for name, expr in approx_quantile_aggregates(
            "temp", _TEMPERATURE_QUARTILES
        ).items()
    ]
    return (
        history.dropna(subset=["temp"])
        .groupBy("city")
        .agg(
            count("*").alias("n_temp"),
            F.min("temp").alias("temp_min"),
            *quartiles,
            F.max("temp").alias("temp_max"),
        )
    )


def hourly_profile(history: DataFrame) -> DataFrame:
    """Return the mean temperature by city and hour of day."""
    return (
        history.dropna(subset=["temp"])
        .groupBy("city", "hour")
        .agg(count("*").alias("n_temp"), avg("temp").alias("mean_temp"))
    )


def correlations(
    history: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return each city's Pearson correlation matrix as (city, x, y, n_pairs, r), using pairwise-complete rows.

    `r` is null if either column is constant on those rows. If `columns` includes `time`, it is converted to
    epoch seconds. The matrix is symmetric, so only the upper triangle is aggregated and then mirrored.
    """
    n_columns = len(columns)
    numeric_exprs = [
        ntz_to_epoch_seconds(name) if name == "time" else name for name in columns
    ]
    cell_indices = [
        row * n_columns + column
        for row, column in combinations_with_replacement(range(n_columns), 2)
    ]
    row_index = F.expr(f"int(cell DIV {n_columns})")
    column_index = F.expr(f"cell % {n_columns}")

    pairs = (
        replace_nan_with_null(
            repartition_if_scattered(history, ["city"], len(cell_indices))
        )
        .select("city", array(*numeric_exprs).cast("array<double>").alias("numbers"))
        .select(
            "*", F.expr(f"explode(array({', '.join(map(str, cell_indices))})) AS cell")
        )
        .select(
            "city",
            "cell",
            get("numbers", row_index).alias("a"),
            get("numbers", column_index).alias("b"),
        )
        .selectExpr("city", "cell", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b")
    )
    both_non_constant = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    upper_triangle = pairs.groupBy("city", "cell").agg(
        count("a").alias("n_pairs"),
        when(
            both_non_constant,
            try_divide(covar_pop("a", "b"), sqrt(var_pop("a") * var_pop("b"))),
        ).alias("r"),
    )

    column_names = lit(list(columns))
    x = get(column_names, row_index)
    y = get(column_names, column_index)
    symmetric_pairs = array(
        struct(x.alias("x"), y.alias("y")), struct(y.alias("x"), x.alias("y"))
    )
    return upper_triangle.select(
        "city",
        inline(array_distinct(symmetric_pairs)),
        "n_pairs",
        nan_to_null("r").alias("r"),
    )


def temperature_trend(history: DataFrame, city: str | None = None) -> DataFrame:
    """Return the temperature time series for one city or all cities, with points numbered chronologically."""
    points = history.select("city", "time", nan_to_null("temp").alias("temp"))
    if city is not None:
        points = points.filter(col("city") == city)
    numbered = add_group_row_number(
        points, ["city"], ascending(["time", "temp"]), "point_no"
    )
    return numbered.select("city", "point_no", "time", "temp")


def find_gaps(history: DataFrame) -> DataFrame:
    """Find intervals of missing hours within each city's history.

    The window runs over distinct hours, so its size is bounded by the time range, not the city's row count.
    """
    previous_time = lag("first_after").over(
        Window.partitionBy("city").orderBy("first_after")
    )
    hours_apart = (
        ntz_to_epoch_seconds("first_after") - ntz_to_epoch_seconds("last_before")
    ) / 3600
    return (
        history.select("city", col("time").alias("first_after"))
        .distinct()
        .select("city", previous_time.alias("last_before"), "first_after")
        .withColumn("missing_hours", ceil(hours_apart) - 1)
        .filter("missing_hours > 0")
    )


def condition_counts(history: DataFrame) -> DataFrame:
    """Count rows by city and weather condition label."""
    return history.groupBy("city", condition_label("coco").alias("condition")).agg(
        count("*").alias("n_rows")
    )
