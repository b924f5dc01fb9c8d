"""Versioned model store: a directory with one model set per version.

A model set contains the linear models' weight table, one directory per tree model, and `schema.json`, which
defines the features, their order and the targets. Sets are published atomically, so an interrupted run never
exposes a partial set.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourcast.models.ensembles import Ensemble
from hourcast.models.linear import CITY, LinearModels, ModelError
from hourcast.models.trees import TreeModels
from hourcast.schemas import FEATURES, TARGETS, WEIGHTS
from hourcast.session import run_concurrently
from hourcast.sources import formats
from hourcast.sources.files import Location
from hourcast.sources.published import get_current_release, new_release

# Default model version that jobs save and serve.
LATEST = "latest"

_LINEAR = "linear"
# Versions saved as MLlib models remain loadable for backward compatibility.
_TREE_CLASSES = {
    "trees": Ensemble,
    "forest": RandomForestRegressionModel,
    "boosted": GBTRegressionModel,
}
_TREE_KINDS = {
    model_class: model_type for model_type, model_class in _TREE_CLASSES.items()
}
_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class ModelSet:
    """Linear and tree models served together. Both use the same features, and each target belongs to only one."""

    linear: LinearModels | None = None
    trees: TreeModels | None = None

    @property
    def features(self) -> Sequence[str]:
        return (self.linear or self.trees).features

    def predict(self, df: DataFrame, prefix: str = "pred_") -> DataFrame:
        """Add a prediction column per target. Predictions are null if any feature is null."""
        for models in filter(None, (self.linear, self.trees)):
            df = models.predict(df, prefix)
        return df


def _version_path(model_dir: str, version: str) -> str:
    return f"{model_dir}/{_VERSION_PREFIX}{quote(version, safe='')}"


def next_version(spark: SparkSession, model_dir: str, prefix: str) -> str:
    """Return `<prefix><n>`, where n is one more than the highest stored version number with that prefix."""
    names = Location(spark, model_dir).children(_VERSION_PREFIX + prefix)
    numbers = [
        int(suffix)
        for name in names
        if (suffix := name.removeprefix(_VERSION_PREFIX + prefix)).isdecimal()
    ]
    return f"{prefix}{max(numbers, default=0) + 1}"


def metrics_path(model_dir: str, version: str) -> str:
    """Return the path where a version's holdout metrics are published."""
    return f"{_version_path(model_dir, version)}/holdout"


def _write_schema(
    spark: SparkSession,
    release_dir: str,
    features: Sequence[str],
    has_city_offsets: bool,
    model_types: Mapping[str, str],
) -> None:
    schema = {
        "features": list(features),
        "categories": [CITY] if has_city_offsets else [],
        "targets": {
            target: {"label": f"target_{target}", "model": model_type}
            for target, model_type in model_types.items()
        },
    }
    Location(spark, f"{release_dir}/schema.json").write_text(
        json.dumps(schema, indent=2)
    )


def save(spark: SparkSession, models: ModelSet, model_dir: str, version: str) -> None:
    """Save a model set, replacing any existing set with the same version."""
    linear = models.linear
    trees = models.trees.models if models.trees else {}
    model_types = {target: _TREE_KINDS[type(model)] for target, model in trees.items()}
    with new_release(spark, _version_path(model_dir, version)) as release_dir:
        if linear:
            model_types |= dict.fromkeys(linear.weights, _LINEAR)
            weights_df = linear.to_table(spark).select(
                lit(version).alias("version"), "*"
            )
            formats.write(weights_df.hint("rebalance"), f"{release_dir}/weights")
        run_concurrently(
            spark,
            [
                partial(model.save, f"{release_dir}/trees/{target}")
                for target, model in trees.items()
            ],
        )
        _write_schema(
            spark,
            release_dir,
            models.features,
            bool(linear and linear.offsets),
            model_types,
        )


def import_weights(weights_df: DataFrame, model_dir: str) -> None:
    """Copy every version of a weight table into a store without validation. Incomplete versions will fail to load."""
    spark = weights_df.sparkSession
    for (version,) in weights_df.select("version").distinct().collect():
        with new_release(spark, _version_path(model_dir, version)) as release_dir:
            formats.write(
                weights_df.filter(col("version") == version), f"{release_dir}/weights"
            )
            _write_schema(
                spark, release_dir, FEATURES, True, dict.fromkeys(TARGETS, _LINEAR)
            )


def stored_weights(spark: SparkSession, source: str) -> DataFrame:
    """Read the linear weights of all versions. `source` is a model store or a `*.parquet` weight table."""
    if not Location(spark, source).exists():
        raise ModelError(f"There are no models at {source}.")
    if formats.is_parquet(source):
        return formats.read(spark, source, WEIGHTS)
    releases = [
        get_current_release(spark, f"{source}/{v}")
        for v in Location(spark, source).children(_VERSION_PREFIX)
    ]
    weight_paths = [f"{release_dir}/weights" for release_dir in releases if release_dir]
    return spark.read.schema(WEIGHTS).parquet(
        *(path for path in weight_paths if Location(spark, path).exists())
    )


def load(spark: SparkSession, source: str, version: str) -> ModelSet:
    """Load a version from a model store or weight table. Raises `ModelError` if it is missing or incomplete."""
    try:
        if formats.is_parquet(source):
            weights_df = stored_weights(spark, source).filter(col("version") == version)
            return ModelSet(LinearModels.from_table(weights_df))
        return _load_version(
            spark, get_current_release(spark, _version_path(source, version))
        )
    except ModelError as error:
        raise ModelError(
            f"Cannot load model version {version!r} from {source}: {error}"
        ) from None


def _load_version(spark: SparkSession, release_dir: str | None) -> ModelSet:
    if release_dir is None:
        raise ModelError("no such version has been stored")
    schema = json.loads(Location(spark, f"{release_dir}/schema.json").read_text())
    features = schema["features"]
    model_types = {
        target: entry["model"] for target, entry in schema["targets"].items()
    }
    paths = {
        t: (
            f"{release_dir}/weights"
            if model_type == _LINEAR
            else f"{release_dir}/trees/{t}"
        )
        for t, model_type in model_types.items()
    }
    if missing_targets := [
        target for target, path in paths.items() if not Location(spark, path).exists()
    ]:
        raise ModelError(f"the model of {', '.join(missing_targets)} is missing")

    linear = trees = None
    if targets := [
        target for target, model_type in model_types.items() if model_type == _LINEAR
    ]:
        linear = LinearModels.from_table(
            formats.read(spark, f"{release_dir}/weights", WEIGHTS), features, targets
        )
    if targets := [
        target for target, model_type in model_types.items() if model_type != _LINEAR
    ]:
        loaded_models = run_concurrently(
            spark,
            [partial(_TREE_CLASSES[model_types[t]].load, paths[t]) for t in targets],
        )
        trees = TreeModels(features, dict(zip(targets, loaded_models)))
    return ModelSet(linear, trees)
