"""Linear models, fitted for all targets from a single aggregation and scored with column expressions.

City cardinality is unbounded, so per-city offsets and models are stored in DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    avg,
    bool_and,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from hourcast import schemas
from hourcast.functions.values import double_sql
from hourcast.models import least_squares
from hourcast.models.least_squares import Moments
from hourcast.operators.grouping import aggregate_and_stack, stack_by_name
from hourcast.operators.joins import LookupTable
from hourcast.schemas import CORE_FEATURES, FEATURES, TARGETS
from hourcast.scratch import materialize
from hourcast.session import run_concurrently
from hourcast.sources.formats import create_small_dataframe

INTERCEPT = "intercept"
CITY = "city"

_TERMS = schemas.WEIGHTS[1:]

# Pickle the solver by value so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(least_squares)


class ModelError(LookupError):
    """Raised when a requested model is missing or incomplete."""


def _weighted_sum(features: Sequence[str], weights: Iterable[str]) -> str:
    intercept, *slopes = weights
    return " + ".join(
        [intercept, *(f"`{name}` * {slope}" for name, slope in zip(features, slopes))]
    )


@dataclass(frozen=True)
class LinearModels:
    """One linear model per target. `weights` maps each target to its intercept followed by one weight per feature.

    The optional `offsets` table has one row per known city and an `_offset_<target>` column per target.
    Unknown cities get no offset.
    """

    features: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    offsets: LookupTable | None = None

    def predict(self, df: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Add an unclamped prediction column per target. Predictions are null if any feature is null."""
        predictions = {
            f"{prefix}{target}": self.prediction(target) for target in self.weights
        }
        return (
            self.with_offsets(df)
            .withColumns(predictions)
            .drop(*(f"_offset_{t}" for t in self.weights))
        )

    def with_offsets(self, df: DataFrame) -> DataFrame:
        return self.offsets.attach(df) if self.offsets else df

    def offset(self, target: str) -> Column:
        """Return the city offset expression for a target. Apply `with_offsets` to the DataFrame first."""
        return zeroifnull(f"_offset_{target}") if self.offsets else lit(0.0)

    def prediction(self, target: str) -> Column:
        """Return the prediction expression for a target. Apply `with_offsets` to the DataFrame first."""
        return expr(
            _weighted_sum(self.features, map(double_sql, self.weights[target]))
        ) + self.offset(target)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with columns (target, term, city, weight)."""
        shared_weights = [
            (target, term, None, weight)
            for target, weights in self.weights.items()
            for term, weight in zip([INTERCEPT, *self.features], weights)
        ]
        weights_df = create_small_dataframe(spark, shared_weights, _TERMS)
        if self.offsets:
            terms = stack_by_name(
                "target", self.weights, lambda t: {"weight": col(f"_offset_{t}")}
            )
            offsets_df = self.offsets.table.select(CITY, lit(CITY).alias("term"), terms)
            weights_df = weights_df.unionByName(offsets_df.where("weight IS NOT NULL"))
        return weights_df

    @classmethod
    def from_table(
        cls,
        weights_df: DataFrame,
        features: Sequence[str] = FEATURES,
        targets: Sequence[str] = TARGETS,
    ) -> LinearModels:
        """Load models from `to_table` output. Raises `ModelError` if an intercept or feature weight is missing."""
        terms = [INTERCEPT, *features]
        required_df = weights_df.where(
            col("target").isin(*targets) & col("term").isin(terms)
        )
        weights = {
            (row[0], row[1]): row[2]
            for row in required_df.groupBy("target", "term").max("weight").collect()
        }
        missing = {
            t: [term for term in terms if weights.get((t, term)) is None]
            for t in targets
        }
        if any(missing.values()):
            raise ModelError(
                "; ".join(
                    f"{t} lacks {', '.join(names)}"
                    for t, names in missing.items()
                    if names
                )
            )
        offsets_df = (
            weights_df.where(col("term") == CITY)
            .groupBy(CITY)
            .pivot("target", list(targets))
            .max("weight")
        )
        offsets = LookupTable(
            offsets_df.toDF(CITY, *(f"_offset_{target}" for target in targets)),
            [CITY],
            expect_few=True,
        )
        return cls(
            features,
            {t: [weights[t, term] for term in terms] for t in targets},
            offsets,
        )


def check_weights(
    weights_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Report the missing terms per version and target of a weight table, and whether each version can be loaded."""
    terms = [INTERCEPT, *features]

    def build_aggregates(target: str) -> dict[str, Column]:
        term = when(col("target") == target, col("term"))
        present_terms = collect_set(when(term.isin(terms), term))
        return {
            "missing_terms": array_join(array_except(lit(terms), present_terms), ","),
            "n_cities": count(when(term == CITY, col(CITY))),
        }

    by_version = (
        weights_df.select("version", "target", "term", CITY)
        .distinct()
        .groupBy("version")
    )
    return (
        aggregate_and_stack(by_version, "target", TARGETS, build_aggregates)
        .withColumn("model_complete", col("missing_terms") == "")
        .withColumn(
            "version_loadable",
            bool_and("model_complete").over(Window.partitionBy("version")),
        )
    )


def moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute a `moments` column of least-squares sufficient statistics per group. `columns` must be non-null.

    Each column is aggregated as a separate group, which keeps the aggregate narrow enough for codegen. The
    covariance matrix is symmetric, so each column is paired only with the next half of the columns, wrapping around.
    """
    value_array = array(*(col(name).cast("double") for name in columns))
    n_cols = len(columns)
    covariances = ", ".join(
        f"covar_pop(_value, _row[(_index + {step}) % {n_cols}])"
        for step in range(n_cols // 2 + 1)
    )
    stats_sql = (
        "struct(_index, count(*) AS n, avg(_value) AS mean, min(_value) AS low, max(_value) AS high, "
        f"array({covariances}) AS covariances)"
    )
    return (
        df.select(*group_cols, value_array.alias("_row"))
        .selectExpr("*", "posexplode_outer(_row) AS (_index, _value)")
        .groupBy(*group_cols, "_index")
        .agg(expr(stats_sql).alias("_column"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("_column")).alias("moments"))
    )


def model_columns(features: Sequence[str], targets: Sequence[str]) -> list[str]:
    return [*features, *(f"target_{target}" for target in targets)]


def _overall_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    column_stats = moments(df, columns).first().moments
    if not column_stats:
        raise ValueError("There are no rows to train on.")
    return Moments.from_columns(column_stats)


def fit(
    df: DataFrame,
    features: Sequence[str] = CORE_FEATURES,
    targets: Sequence[str] = TARGETS,
) -> LinearModels:
    """Fit a least-squares model with an intercept for each `target_<target>` column in a single pass."""
    weights = least_squares.solve(
        _overall_moments(df, model_columns(features, targets)), len(features)
    )
    return LinearModels(features, dict(zip(targets, weights.tolist())))


def fit_with_city_offsets(
    df: DataFrame, features: Sequence[str] = FEATURES, targets: Sequence[str] = TARGETS
) -> LinearModels:
    """Fit least-squares models with shared slopes and per-city offsets (fixed effects) that sum to zero.

    This is equivalent to one-hot encoding the city, but needs only the per-city means.
    """
    spark = df.sparkSession
    columns = model_columns(features, targets)
    has_variance = expr(
        f"array({', '.join(f'min(`{name}`) < max(`{name}`)' for name in columns)})"
    ).alias("_varies")
    city_means_df = df.groupBy(CITY).agg(
        count("*").alias("_n"), has_variance, *(avg(c).alias(c) for c in columns)
    )
    total_moments, cities_df = run_concurrently(
        spark,
        [lambda: _overall_moments(df, columns), lambda: materialize(city_means_df)],
    )

    grand_means = map(double_sql, total_moments.mean)
    deviations_df = cities_df.selectExpr(
        *(
            f"sqrt(_n) * (`{c}` - {mean}) AS `{c}`"
            for c, mean in zip(columns, grand_means)
        )
    )
    variance_flags_df = cities_df.selectExpr(
        *(f"bool_or(_varies[{index}])" for index in range(len(columns)))
    )
    weighted_moments, unweighted_moments, varies_within = run_concurrently(
        spark,
        [
            lambda: _overall_moments(deviations_df, columns),
            lambda: _overall_moments(cities_df, columns),
            variance_flags_df.first,
        ],
    )
    # Zero out columns that are constant within every city, where the subtraction leaves only rounding error.
    within_scatter = (total_moments.scatter - weighted_moments.about_zero()) * np.outer(
        list(varies_within), list(varies_within)
    )
    weights = least_squares.solve_with_offsets(
        total_moments, within_scatter, unweighted_moments, len(features)
    )

    base_models = LinearModels(features, dict(zip(targets, weights.tolist())))
    residuals = [
        (col(f"target_{t}") - base_models.prediction(t)).alias(f"_offset_{t}")
        for t in targets
    ]
    return LinearModels(
        features,
        base_models.weights,
        LookupTable(cities_df.select(CITY, *residuals), [CITY], expect_few=True),
    )


@dataclass(frozen=True)
class GroupModels:
    """Per-group linear models, stored as a table of the group key followed by `weight_columns`."""

    features: Sequence[str]
    targets: Sequence[str]
    weights: LookupTable

    def predict(self, df: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Add a prediction column per target, dropping rows whose group has no model."""
        predictions = [
            f"{_weighted_sum(self.features, weight_columns(self.features, [target]))} AS {prefix}{target}"
            for target in self.targets
        ]
        scored_df = self.weights.attach(df, how="inner").selectExpr("*", *predictions)
        return scored_df.drop(*weight_columns(self.features, self.targets))


def weight_columns(features: Sequence[str], targets: Sequence[str]) -> list[str]:
    return [
        f"_{target}_{term}" for target in targets for term in [INTERCEPT, *features]
    ]


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str] = CORE_FEATURES,
    targets: Sequence[str] = TARGETS,
) -> GroupModels:
    """Fit separate models for each group. Python workers receive one row of moments per group, not the raw rows."""
    weight_cols = weight_columns(features, targets)
    n_features = len(features)

    def solve_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [
                least_squares.solve(Moments.from_columns(stats), n_features).ravel()
                for stats in batch["moments"]
            ]
            yield pd.DataFrame(weights, columns=weight_cols).assign(
                **{group_col: batch[group_col].to_numpy()}
            )

    schema = schemas.struct(
        **schemas.columns_of_type(weight_cols),
        **{group_col: df.schema[group_col].dataType},
    )
    weights_df = moments(df, model_columns(features, targets), [group_col]).mapInPandas(
        solve_groups, schema
    )
    return GroupModels(features, targets, LookupTable(weights_df, [group_col]))
