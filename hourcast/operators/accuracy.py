"""Accuracy metrics for logged predictions, and input drift relative to the training data.

A pair is a ledger row that has both the predicted and the actual value of a metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    grouping,
    lit,
    max_by,
    row_number,
    stddev_samp,
    substring,
    trunc,
    try_divide,
    unix_date,
    when,
)

from hourcast.functions import metrics
from hourcast.functions.times import issue_date, month_name
from hourcast.functions.values import double, all_not_null
from hourcast.operators.dashboard import ALL, explode_metric_pairs
from hourcast.operators.grouping import aggregate_and_stack
from hourcast.operators.quantiles import approx_quantile_aggregates
from hourcast.schemas import LEDGER_NAMES, MEASURES, METRICS


def _pair_column_names(metric: str) -> tuple[str, str]:
    return f"pred_{metric}", f"actual_{metric}"


def _error_sums(metric: str) -> dict[str, Column]:
    return {
        "n_predictions": count("*"),
        "n_pairs": metrics.pair_count(*_pair_column_names(metric)),
        "squared_errors": metrics.squared_error_sum(*_pair_column_names(metric)),
    }


def accuracy_by_city(ledger_df: DataFrame) -> DataFrame:
    """Compute RMSE and R-squared per city and metric."""

    def build_aggregates(metric: str) -> dict[str, Column]:
        return {
            "n_predictions": count("*"),
            "n_pairs": metrics.pair_count(*_pair_column_names(metric)),
            "rmse": metrics.rmse(*_pair_column_names(metric)),
            "r2": metrics.r2(*_pair_column_names(metric)),
        }

    return aggregate_and_stack(
        ledger_df.groupBy("city"), "metric", METRICS, build_aggregates
    )


def build_accuracy_cube(ledger_df: DataFrame) -> DataFrame:
    """Compute counts and RMSE for every combination of the city, year and month filters.

    The ledger is pre-aggregated by city and month, so only those sums are expanded into the eight grouping sets.
    `all_cities` distinguishes the total from a city that happens to be named "All".
    """
    by_city_month = ledger_df.groupBy(
        "city", trunc(issue_date(), "month").alias("month")
    )
    monthly_df = aggregate_and_stack(
        by_city_month, "metric", METRICS, _error_sums
    ).withColumns(
        {"year": date_format("month", "yyyy"), "month_name": month_name("month")}
    )
    dimensions = ["city", "year", "month_name"]

    def build_aggregates(metric: str) -> dict[str, Column]:
        def sum_for_metric(name: str) -> Column:
            return F.sum(when(col("metric") == metric, col(name)))

        return {
            "all_cities": grouping("city") == 1,
            "n_predictions": sum_for_metric("n_predictions"),
            "n_pairs": sum_for_metric("n_pairs"),
            "rmse": metrics.rmse_from_sums(
                sum_for_metric("squared_errors"), sum_for_metric("n_pairs")
            ),
        }

    cube_df = aggregate_and_stack(
        monthly_df.cube(*dimensions), "metric", METRICS, build_aggregates
    ).fillna(ALL, dimensions)
    return cube_df.select(
        "all_cities", *dimensions, "metric", "n_predictions", "n_pairs", "rmse"
    )


def skill_against_persistence(ledger_df: DataFrame) -> DataFrame:
    """Compute skill per city and metric: the relative RMSE reduction over a persistence (no-change) baseline."""

    def build_aggregates(metric: str) -> dict[str, Column]:
        return {
            "n_pairs": count(f"actual_{metric}"),
            "model_rmse": metrics.rmse(*_pair_column_names(metric)),
            "persistence_rmse": metrics.rmse(f"current_{metric}", f"actual_{metric}"),
        }

    # The model and baseline RMSE must be computed over the same rows.
    comparable_df = ledger_df.withColumns(
        {
            f"actual_{m}": when(
                all_not_null([f"current_{m}", f"pred_{m}"]), col(f"actual_{m}")
            )
            for m in METRICS
        }
    )
    return (
        aggregate_and_stack(
            comparable_df.groupBy("city"), "metric", METRICS, build_aggregates
        )
        .filter("n_pairs > 0")
        .withColumn("skill", 1 - try_divide("model_rmse", "persistence_rmse"))
    )


def rolling_errors(ledger_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily and rolling RMSE per city and metric, using a trailing calendar-day window over daily sums."""
    daily_df = aggregate_and_stack(
        ledger_df.groupBy("city", issue_date().alias("issue_date")),
        "metric",
        METRICS,
        _error_sums,
    )
    trailing_window = (
        Window.partitionBy("city", "metric")
        .orderBy(unix_date("issue_date"))
        .rangeBetween(1 - window_days, 0)
    )
    n_week = F.sum("n_pairs").over(trailing_window)
    return daily_df.filter("n_pairs > 0").select(
        "city",
        "metric",
        "issue_date",
        col("n_pairs").alias("n_day"),
        metrics.rmse_from_sums("squared_errors", "n_pairs").alias("rmse_day"),
        n_week.alias("n_week"),
        metrics.rmse_from_sums(
            F.sum("squared_errors").over(trailing_window), n_week
        ).alias("rmse_week"),
    )


def worst_misses(ledger_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` predictions with the largest absolute error per city and metric.

    Spark pushes the `row_number` limit below the shuffle, so each task emits at most `top_n` rows per group.
    """
    rank_window = Window.partitionBy("city", "metric").orderBy(
        F.abs("error").desc(), "id"
    )
    return (
        ledger_df.select("id", "city", "timestamp", explode_metric_pairs())
        .withColumn("error", metrics.error("predicted", "actual"))
        .filter("error IS NOT NULL")
        .withColumn("miss_rank", row_number().over(rank_window))
        .filter(col("miss_rank") <= top_n)
        .select(
            "city",
            "metric",
            "miss_rank",
            "id",
            "timestamp",
            "predicted",
            "actual",
            "error",
        )
    )


def build_scorecard(
    accuracy_df: DataFrame,
    skill_df: DataFrame,
    rolling_df: DataFrame,
    top_errors_df: DataFrame,
) -> DataFrame:
    """Build a scorecard with one row per city and metric.

    Joins the outputs of `accuracy_by_city`, `skill_against_persistence`, `rolling_errors` and `worst_misses`.
    """
    join_keys = ["city", "metric"]
    latest_df = rolling_df.groupBy(*join_keys).agg(
        F.max("issue_date").alias("last_date"),
        max_by("rmse_week", "issue_date").alias("rmse_week"),
    )
    max_error_df = top_errors_df.filter("miss_rank = 1").select(
        *join_keys, F.abs("error").alias("worst_error")
    )
    return (
        accuracy_df.join(skill_df.select(*join_keys, "skill"), join_keys, "left")
        .join(latest_df, join_keys, "left")
        .join(max_error_df, join_keys, "left")
    )


def error_quantiles(ledger_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute error per issue month and metric."""

    def build_aggregates(metric: str) -> dict[str, Column]:
        abs_error = F.abs(metrics.error(*_pair_column_names(metric)))
        return {
            "n_pairs": count(abs_error),
            **approx_quantile_aggregates(
                abs_error, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
            ),
        }

    by_month = ledger_df.groupBy(substring("timestamp", 1, 7).alias("issue_month"))
    return aggregate_and_stack(by_month, "metric", METRICS, build_aggregates).filter(
        "n_pairs > 0"
    )


def _sample_stddev(col_name: str) -> Column:
    """Return the sample standard deviation, forced to exactly 0 for a constant column."""
    return stddev_samp(col_name) * (F.min(col_name) < F.max(col_name)).cast("int")


def input_drift(training_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compare the serving and training distributions of each measure. This also reveals unit mismatches."""

    def build_training_aggregates(name: str) -> dict[str, Column]:
        return {
            "n": count(name),
            "mean": avg(name),
            "std": _sample_stddev(name),
            "low": F.min(name),
            "high": F.max(name),
        }

    train_stats_df = aggregate_and_stack(
        training_df.groupBy(), "feature", MEASURES, build_training_aggregates
    )
    stats_by_feature = {row.feature: row for row in train_stats_df.collect()}

    def build_drift_aggregates(name: str) -> dict[str, Column]:
        train_stats = stats_by_feature[name]
        serving_col = f"current_{LEDGER_NAMES[name]}"
        return {
            "n_train": lit(train_stats.n).cast("long"),
            "train_mean": double(train_stats.mean),
            "train_std": double(train_stats.std),
            "n_serving": count(serving_col),
            "serving_mean": avg(serving_col),
            "serving_std": _sample_stddev(serving_col),
            "mean_shift": try_divide(
                avg(serving_col) - double(train_stats.mean), double(train_stats.std)
            ),
            "n_out_of_range": count_if(
                ~col(serving_col).between(
                    double(train_stats.low), double(train_stats.high)
                )
            ),
        }

    return aggregate_and_stack(
        ledger_df.groupBy(), "feature", MEASURES, build_drift_aggregates
    )
