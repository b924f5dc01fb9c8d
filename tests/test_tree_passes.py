"""Check that sharing passes over the training data produces the same trees with fewer Spark jobs."""

from __future__ import annotations

import gc
import uuid
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from hourcast.models import ensembles, store, trees
from hourcast.models.histograms import MAX_BINS, TreeGrower, Tree, update_histograms
from tests.support import assert_rows_equal, assert_tables_equal, to_sorted_tuples

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def hills(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "id", "id % 211 / 30D + 1 AS x", "id % 97 / 10D + 1 AS y"
    )
    return df.selectExpr(
        "*",
        "sin(x) + cos(y) + hash(id) / 1e10 AS target_a",
        "x * y + hash(id) / 1e9 AS target_b",
    )


def _count_spark_jobs(df, settings, targets) -> int:
    sc = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        trees.fit_each(df, settings, FEATURES, targets)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _fit_with_mllib(df, settings: trees.Boosting) -> trees.TreeModels:
    estimator = GBTRegressor(
        maxIter=settings.rounds,
        stepSize=settings.rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=128,
        featuresCol="_features",
        labelCol="target_a",
        predictionCol="_prediction",
    )
    train_df = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(df)
    return trees.TreeModels(FEATURES, {"a": estimator.fit(train_df)})


def test_boosting_predictions_match_stored_mllib_model(spark, hills, tmp_path):
    settings = trees.Boosting(rounds=12, depth=2)
    store.save(
        spark,
        store.ModelSet(trees=_fit_with_mllib(hills, settings)),
        str(tmp_path),
        "v1",
    )
    expected = to_sorted_tuples(store.load(spark, str(tmp_path), "v1").predict(hills))
    assert_rows_equal(
        trees.fit(hills, settings, FEATURES, ["a"]).predict(hills),
        expected,
        tolerance=1e-6,
    )


def test_task_count_is_capped_at_core_count_and_does_not_affect_predictions(
    spark, hills
):
    settings = trees.Boosting(rounds=1, depth=2)
    expected_df = trees.fit(hills, settings, FEATURES, ["a"]).predict(hills)
    with (
        mock.patch.object(trees, "_FEWEST_ROWS_PER_TASK", 200),
        mock.patch.object(ensembles, "_MOST_RESULTS_PER_PASS", 2),
    ):
        assert trees._build_training_set(hills, FEATURES, ["a"]).tasks == min(
            20, spark.sparkContext.defaultParallelism
        )
        assert_tables_equal(
            trees.fit(hills, settings, FEATURES, ["a"]).predict(hills), expected_df
        )


def test_boosting_shares_passes_across_targets(hills):
    settings = [trees.Boosting(rounds=2, depth=3)]
    assert (
        6
        <= _count_spark_jobs(hills, settings, ["a", "b"])
        == _count_spark_jobs(hills, settings, ["a"])
    )


def test_deep_boosting_predictions_match_mllib(hills):
    settings = trees.Boosting(rounds=2, depth=10)
    fitted = trees.fit(hills, settings, FEATURES, ["a"])
    assert max(tree.depth for tree in fitted.models["a"].trees) > 6
    assert_rows_equal(
        fitted.predict(hills),
        to_sorted_tuples(_fit_with_mllib(hills, settings).predict(hills)),
        tolerance=1e-6,
    )


def test_multiple_ensembles_share_passes_across_targets(hills):
    settings = [
        trees.Boosting(rounds=1, depth=2),
        trees.Boosting(rounds=1, depth=4),
        trees.Forest(trees=3, depth=1),
    ]
    assert (
        7
        <= _count_spark_jobs(hills, settings, ["a", "b"])
        == _count_spark_jobs(hills, settings, ["a"])
    )


def test_task_local_subtree_training_matches_distributed_training(hills):
    def fit_and_count_passes():
        with mock.patch.object(
            ensembles, "_histograms", wraps=ensembles._histograms
        ) as histograms_spy:
            fitted = trees.fit(hills, trees.Forest(trees=3), FEATURES, ["a", "b"])
        return fitted, histograms_spy.call_count

    with mock.patch.object(ensembles, "_TREES_PER_TASK", 2):
        local_models, local_passes = fit_and_count_passes()
    with mock.patch.object(ensembles, "_BRANCH_ROWS", 0):
        distributed_models, distributed_passes = fit_and_count_passes()
    assert local_passes <= 6 and distributed_passes == 12
    assert_tables_equal(local_models.predict(hills), distributed_models.predict(hills))
    assert (
        len(np.unique([tree.value[0] for tree in local_models.models["a"].trees])) == 3
    )


def test_histogram_pass_uses_deserialized_cache_and_freezes_gc(hills):
    original_histograms = ensembles._histograms
    compute_histograms = ensembles._compute_histograms
    storage_levels = []

    def record_storage_level(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_histograms(blocks, *args)

    def get_freeze_count_after_pass(_):
        list(compute_histograms((2, 0, 1, MAX_BINS), [], []))
        return gc.get_freeze_count()

    with mock.patch.object(ensembles, "_histograms", record_storage_level):
        trees.fit(hills, trees.Boosting(rounds=2, depth=1), FEATURES, ["a"])
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2
    assert (
        hills.sparkSession.sparkContext.parallelize([0], 1)
        .map(get_freeze_count_after_pass)
        .sum()
        > 10_000
    )


def test_root_histograms_share_row_counts_across_targets():
    rng = np.random.default_rng(1)
    block = ensembles.Block(
        rng.integers(0, MAX_BINS, (2, 500), np.uint8),
        np.float32(rng.integers(-9, 9, (3, 500))),
    )
    root = np.zeros(1, np.intp)
    expected = np.zeros((2, 3, 2, MAX_BINS))
    for target, labels in enumerate(block.labels):
        update_histograms(
            expected[:, target, None],
            root,
            np.zeros(500, np.intp),
            block.bins,
            labels,
            None,
        )
    requests = [
        (ensembles._TreeSample(target), Tree.leaf(), root) for target in range(3)
    ]
    with mock.patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        actual = ensembles._sum_histograms(
            expected.shape,
            ensembles._compute_histograms(expected.shape, requests, [block]),
        )
    assert np.array_equal(actual, expected) and bincount_spy.call_count == 2 * (1 + 3)


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 7, 11])
def test_leaf_assignment_matches_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, MAX_BINS, (3, 5000), np.uint8)
    labels = rng.integers(0, 99, 5000)
    grower = TreeGrower(depth, 15)

    def find_leaf(row: np.ndarray) -> int:
        tree, node = grower.tree, 0
        while tree.left[node] != node:
            node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
        return node

    while len(grower.wanted):
        histograms = np.zeros((2, len(grower.wanted), len(bins), MAX_BINS))
        update_histograms(
            histograms,
            grower.wanted,
            np.array(list(map(find_leaf, bins.T))),
            bins,
            labels + bins[0],
            None,
        )
        grower.extend(histograms)
    assert grower.tree.depth == depth
    assert grower.tree.leaves(bins).tolist() == list(map(find_leaf, bins.T))
