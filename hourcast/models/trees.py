"""Random forests and gradient-boosted trees, trained on the full dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from hourcast.functions.values import all_not_null
from hourcast.models.ensembles import (
    ROW_KEY,
    Ensemble,
    TrainingSet,
    fit_random_forests,
    boost,
)
from hourcast.models.histograms import MAX_BINS
from hourcast.operators.labels import SEED
from hourcast.schemas import CORE_FEATURES, TARGETS
from hourcast.scratch import checkpoint
from hourcast.session import run_concurrently

TreeModel = Ensemble | RandomForestRegressionModel | GBTRegressionModel

# Each tree level is a Spark job, and scheduling overhead dominates for tasks below the minimum size. Once the
# number of small tasks reaches its cap, the task size grows instead.
_FEWEST_ROWS_PER_TASK = 100_000
_MOST_SMALL_TASKS = 256
_MOST_ROWS_PER_TASK = 2_000_000

# Limit concurrency because each running fit caches its own binned copy of the training data.
FITS_AT_ONCE = 6

_VECTOR = "_features"
_PREDICTION = "_prediction"


class _ForestEstimator(RandomForestRegressor):
    """Fits one model per target on a `TrainingSet`, using MLlib's tree count, depth, leaf size and seed params."""

    def _fit(self, training_set: TrainingSet) -> list[Ensemble]:
        return fit_random_forests(
            training_set,
            self.getNumTrees(),
            self.getMaxDepth(),
            self.getMinInstancesPerNode(),
            self.getSeed(),
        )


class _BoostingEstimator(GBTRegressor):
    """Fits one model per target on a `TrainingSet`, using MLlib's iteration, step size, depth and leaf size params."""

    def _fit(self, training_set: TrainingSet) -> list[Ensemble]:
        n_rounds = self.getMaxIter()
        learning_rate = self.getStepSize()
        return boost(
            training_set,
            n_rounds,
            learning_rate,
            self.getMaxDepth(),
            self.getMinInstancesPerNode(),
            self.getSeed(),
        )


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest that considers all features at every split."""

    trees: int = 100
    depth: int = 12
    seed: int = SEED

    def estimator(self) -> RandomForestRegressor:
        return _ForestEstimator(
            numTrees=self.trees,
            maxDepth=self.depth,
            seed=self.seed,
            featureSubsetStrategy="all",
            minInstancesPerNode=5,
            maxBins=MAX_BINS,
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared loss.

    Labels that span a gap in the data can be outliers. Without a minimum leaf size, boosting overfits those rows.
    """

    rounds: int = 200
    rate: float = 0.05
    depth: int = 6
    min_leaf_rows: int = 20
    seed: int = SEED

    def estimator(self) -> GBTRegressor:
        return _BoostingEstimator(
            maxIter=self.rounds,
            stepSize=self.rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            maxBins=MAX_BINS,
        )


FOREST = Forest()
BOOSTED = Boosting()
BOOSTED_DEEP = Boosting(depth=10)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(features), outputCol=_VECTOR, handleInvalid="keep"
    ).transform(df)


@dataclass(frozen=True)
class TreeModels:
    """One fitted ensemble per target."""

    features: Sequence[str]
    models: Mapping[str, TreeModel]

    def predict(self, df: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Add a prediction column per target. Predictions are null if any feature is null."""
        scored_df = _assemble_features(df, self.features)
        for target, model in self.models.items():
            if isinstance(model, Ensemble):
                scored_df = model.with_prediction(scored_df, _VECTOR, _PREDICTION)
            else:
                scored_df = model.transform(scored_df)
            prediction = when(all_not_null(self.features), col(_PREDICTION))
            scored_df = scored_df.withColumn(f"{prefix}{target}", prediction).drop(
                _PREDICTION
            )
        return scored_df.drop(_VECTOR)


def fit(
    df: DataFrame,
    config: Forest | Boosting,
    features: Sequence[str] = CORE_FEATURES,
    targets: Sequence[str] = TARGETS,
) -> TreeModels:
    """Fit one ensemble for each `target_<target>` column."""
    return fit_each(df, [config], features, targets)[0]


def fit_each(
    df: DataFrame,
    configs: Sequence[Forest | Boosting],
    features: Sequence[str] = CORE_FEATURES,
    targets: Sequence[str] = TARGETS,
) -> list[TreeModels]:
    """Fit models for each config. The training set is built once, and at most `FITS_AT_ONCE` fits run concurrently."""
    if not targets:
        return [TreeModels(features, {}) for _ in configs]
    training_set = _build_training_set(df, features, targets)
    fit_fns = [partial(config.estimator().fit, training_set) for config in configs]
    models_by_config = run_concurrently(df.sparkSession, fit_fns, FITS_AT_ONCE)
    return [
        TreeModels(features, dict(zip(targets, models))) for models in models_by_config
    ]


def _build_training_set(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> TrainingSet:
    """Build a training set of features and labels with deterministic row keys.

    Keys derive from row position, and the partitioning and sort order depend on the data, not the cluster.
    Sampling uses these keys, so the same seed reproduces the same model. Checkpointing lets a replacement executor
    draw the same samples. Each pass runs one task per core, or several if the tasks would be too large.
    """
    if not (n_rows := df.count()):
        raise ValueError("There are no rows to train on.")
    n_partitions = max(
        min(ceil(n_rows / _FEWEST_ROWS_PER_TASK), _MOST_SMALL_TASKS),
        ceil(n_rows / _MOST_ROWS_PER_TASK),
    )
    labels = [f"target_{target}" for target in targets]
    required_cols = [*features, *labels]
    numeric_df = df.select(*(col(name).cast("double") for name in required_cols))
    sorted_df = numeric_df.repartition(
        n_partitions, *required_cols
    ).sortWithinPartitions(*required_cols)
    keyed_df = checkpoint(
        sorted_df.withColumn(ROW_KEY, F.hash(monotonically_increasing_id()))
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return TrainingSet(
        keyed_df,
        n_rows,
        features,
        labels,
        min(n_partitions, n_cores * ceil(n_rows / n_cores / _MOST_ROWS_PER_TASK)),
    )
