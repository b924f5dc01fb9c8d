"""Test tree ensembles by held-out accuracy. Most tests use small ensembles because the defaults take minutes to fit."""

from __future__ import annotations

import threading
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from hourcast.models import store, trees
from hourcast.models.store import ModelSet
from hourcast.models.trees import BOOSTED, BOOSTED_DEEP, FOREST, Boosting, Forest
from hourcast.operators.labels import filter_labelled
from hourcast.plans import serving
from hourcast.plans.serving_sql import LEDGER_FEATURES
from hourcast.schemas import CORE_FEATURES, LABELS, TARGETS
from hourcast.sources.formats import load
from tests.brute_force import LeastSquaresModel, cut, read_labelled_rows, rmse
from tests.support import assert_tables_equal, run_sql, write_table

SMALL_FOREST = Forest(trees=5, depth=5)
SMALL_BOOSTING = Boosting(rounds=3, depth=4)
PREDICTION_COLUMNS = [f"pred_{target}" for target in TARGETS]


def _mean_baseline_rmse(train, test) -> np.ndarray:
    return rmse((test[list(LABELS)] - train[list(LABELS)].mean()).to_numpy())


@pytest.mark.usefixtures("spark")
def test_default_settings_are_passed_to_estimators():
    forest = FOREST.estimator()
    boosted = BOOSTED.estimator()
    deep = BOOSTED_DEEP.estimator()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        100,
        12,
        42,
    )
    for estimator in (boosted, deep):
        assert (
            estimator.getMaxIter(),
            estimator.getStepSize(),
            estimator.getSeed(),
        ) == (200, 0.05, 42)
        assert estimator.getLossType() == "squared"
    assert (boosted.getMaxDepth(), deep.getMaxDepth()) == (6, 10)


def test_more_boosting_rounds_reduce_held_out_error(spark):
    def make_dataset(start: int):
        df = spark.range(start, 6000, 2).selectExpr(
            "id % 61 / 10D AS temp", "id % 97 / 10D AS rhum"
        )
        return df.selectExpr("*", "sin(temp) + cos(rhum) AS target_temp")

    def evaluate_rmse(rounds: int) -> float:
        models = trees.fit(
            make_dataset(0),
            replace(BOOSTED, rounds=rounds, depth=3),
            ["temp", "rhum"],
            ["temp"],
        )
        return (
            models.predict(make_dataset(1))
            .selectExpr("sqrt(avg(pow(pred_temp - target_temp, 2)))")
            .first()[0]
        )

    rmse_1, rmse_8, rmse_24 = map(evaluate_rmse, (1, 8, 24))
    assert rmse_8 < 0.8 * rmse_1 and rmse_24 < 0.8 * rmse_8


def test_only_deep_booster_exceeds_depth_six(spark, data_dir):
    train_df = filter_labelled(load(spark, data_dir, "training_rows"))
    fitted = trees.fit_each(
        train_df,
        [replace(BOOSTED, rounds=2), replace(BOOSTED_DEEP, rounds=2)],
        targets=["temp"],
    )
    assert [
        max(tree.depth for tree in tree_models.models["temp"].trees)
        for tree_models in fitted
    ] == [6, 10]


def test_seeded_forest_is_deterministic_across_core_counts(spark, data_dir):
    train_df = filter_labelled(load(spark, data_dir, "training_rows"))

    def fit_and_predict(cores: int):
        with (
            mock.patch.object(SparkContext, "defaultParallelism", cores),
            mock.patch.object(trees, "_FEWEST_ROWS_PER_TASK", 1000),
        ):
            return trees.fit(
                train_df.repartition(cores), SMALL_FOREST, targets=["temp"]
            ).predict(train_df)

    assert_tables_equal(fit_and_predict(2), fit_and_predict(4))


def test_ensembles_share_training_checkpoint_and_limit_concurrent_fits(spark, tiny_dir):
    semaphore = threading.Semaphore(2)
    original_fit = GBTRegressor.fit

    def fit_with_concurrency_check(estimator, train_df):
        assert semaphore.acquire(blocking=False)
        model = original_fit(estimator, train_df)
        semaphore.release()
        return model

    with (
        mock.patch.object(trees, "FITS_AT_ONCE", 2),
        mock.patch.object(GBTRegressor, "fit", fit_with_concurrency_check),
        mock.patch.object(
            trees, "checkpoint", wraps=trees.checkpoint
        ) as checkpoint_spy,
    ):
        fitted = trees.fit_each(
            filter_labelled(load(spark, tiny_dir, "training_rows")),
            [Boosting(rounds=1, depth=1)] * 2,
        )
    assert (
        checkpoint_spy.call_count == 1
        and [list(tree_models.models) for tree_models in fitted] == [list(TARGETS)] * 2
    )


@pytest.mark.parametrize(
    "settings", [SMALL_FOREST, SMALL_BOOSTING], ids=["forest", "boosted"]
)
def test_reloaded_trees_match_refit_on_repartitioned_data(
    spark, awkward_dir, tmp_path, settings
):
    train_df = filter_labelled(load(spark, awkward_dir, "training_rows"))
    store.save(
        spark,
        ModelSet(trees=trees.fit(train_df, settings, targets=["temp"])),
        str(tmp_path),
        "v1",
    )
    refitted = trees.fit(train_df.repartition(5), settings, targets=["temp"])
    assert_tables_equal(
        store.load(spark, str(tmp_path), "v1").predict(train_df),
        refitted.predict(train_df),
    )


def test_mixed_model_set_uses_trees_for_humidity_and_linear_for_other_targets(
    spark, data_dir
):
    scored_pdf = (
        serving.score_with_mixed_models(spark, data_dir, SMALL_BOOSTING)
        .toArrow()
        .to_pandas()
    )
    joined_pdf = (
        run_sql(LEDGER_FEATURES, data_dir).to_pandas().merge(scored_pdf, on="id")
    )
    train_pdf = read_labelled_rows(data_dir)

    linear_predictions = LeastSquaresModel(
        train_pdf, labels=["target_temp", "target_pres", "target_wspd"]
    ).predict(joined_pdf)
    np.testing.assert_allclose(
        joined_pdf[["temperature", "pressure", "wind_speed"]],
        linear_predictions,
        atol=1e-7,
    )
    has_missing_features = joined_pdf[list(CORE_FEATURES)].isna().any(axis=1)
    assert has_missing_features.any() and joined_pdf.humidity.isna().equals(
        has_missing_features
    )
    eval_pdf = joined_pdf.dropna(subset=["humidity", "actual_hum"])
    assert rmse(eval_pdf.humidity - eval_pdf.actual_hum) < rmse(
        train_pdf.target_rhum.mean() - eval_pdf.actual_hum
    )
