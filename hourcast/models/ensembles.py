"""Train tree ensembles on the full dataset, kept in its partitions as blocks with one byte per feature value.

Each pass aggregates the histograms for one level of many trees across all blocks. Only the histograms are collected to
the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from math import ceil, exp, factorial, frexp, isfinite, isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pandas_udf, xxhash64

from hourcast.models.histograms import (
    MAX_BINS,
    TreeGrower,
    Tree,
    update_histograms,
    update_root_histograms,
    compute_bin_thresholds,
    to_bins,
)
from hourcast.sources.files import Location
from hourcast.workers import freeze_loaded_objects, ship_library

# A per-row hash that differs even between duplicate rows. Random sampling is derived from it.
ROW_KEY = "_row_key"

# Approximate sample size for computing bin thresholds. Splits and leaf values use all rows.
_THRESHOLD_ROWS = 100_000

_BLOCK_ROWS = 60_000
_NODES_PER_PASS = 1024
_MOST_RESULTS_PER_PASS = 32
_ROUNDS_PER_CHECKPOINT = 10

# A forest subtree with up to this many rows is grown in one task, along with other trees' subtrees at that position.
_BRANCH_ROWS = 1_000_000
_FEWEST_BRANCHES = 4
_TREES_PER_TASK = 25

# Lookup table of Poisson(1) quantiles: the number of times a row appears in a bootstrap sample.
_DRAWS = (
    np.cumsum([exp(-1) / factorial(k) for k in range(12)])
    .searchsorted(np.arange(0.5, 2**16) / 2**16)
    .astype("u1")
)


class Block(NamedTuple):
    """A columnar batch of rows: `bins` (feature, row), `labels` (target, row) and, if needed for sampling, `keys`."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray | None = None


class LabelScale(NamedTuple):
    """Quantization of a target's labels, which range from `low` to `high`, to integer steps of `unit` from `center`.

    The unit is roughly the smallest at which float64 sums are exact, so splits don't depend on summation order.
    """

    center: float
    unit: float
    low: float
    high: float

    @classmethod
    def of(cls, count: int, center: float, low: float, high: float) -> LabelScale:
        return cls(center, 2.0 ** (frexp(count * (high - low))[1] - 51), low, high)


@dataclass(frozen=True)
class TrainingSet:
    """Training data with `count` rows and a `ROW_KEY` column, plus the number of tasks to use for each pass."""

    rows: DataFrame
    count: int
    features: Sequence[str]
    labels: Sequence[str]
    tasks: int

    def binned(
        self, seed: int
    ) -> tuple[RDD[Block], list[np.ndarray], list[LabelScale]]:
        """Return all rows as binned blocks, along with each feature's bin thresholds and each target's scale."""
        ship_library()
        columns = {
            name: coalesce(name, lit(float("nan")))
            for name in [*self.features, *self.labels]
        }
        ranges = dict(
            zip(
                columns,
                self.rows.agg(
                    *(array(F.min(c), F.max(c)) for c in columns.values())
                ).first(),
            )
        )
        if invalid_cols := [
            name for name, bounds in ranges.items() if not all(map(isfinite, bounds))
        ]:
            raise ValueError(
                f"Trees cannot be trained on missing or infinite values of {', '.join(invalid_cols)}."
            )
        sample = self.rows.where(
            xxhash64(lit(seed), ROW_KEY) % ceil(self.count / _THRESHOLD_ROWS) == 0
        ).toArrow()
        thresholds = {
            name: compute_bin_thresholds(sample[name].to_numpy())
            for name in self.features
        }
        scales = {
            name: LabelScale.of(
                self.count, float(np.median(sample[name])), *ranges[name]
            )
            for name in self.labels
        }
        partitioned = self.rows.repartition(self.tasks, ROW_KEY)
        packed = partitioned.mapInArrow(
            partial(_pack_blocks, thresholds, scales),
            "bins binary, labels binary, keys binary",
        )
        return (
            packed.rdd.map(_unpack_block),
            list(thresholds.values()),
            list(scales.values()),
        )


def _pack_blocks(
    thresholds: dict[str, np.ndarray],
    scales: dict[str, LabelScale],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_batches in _batch_by_size(
        ((batch, batch.num_rows) for batch in batches), _BLOCK_ROWS
    ):
        table = pa.Table.from_batches(block_batches)
        bins = to_bins(
            [table[name].to_numpy() for name in thresholds], list(thresholds.values())
        )
        labels = np.rint(
            [
                (table[name].to_numpy() - scale.center) / scale.unit
                for name, scale in scales.items()
            ]
        )
        block = Block(bins, labels.astype(np.float32), table[ROW_KEY].to_numpy())
        yield pa.record_batch([[field.tobytes()] for field in block], Block._fields)


def _unpack_block(row: Row) -> Block:
    bins, labels, keys = map(np.frombuffer, row, (np.uint8, np.float32, np.uint32))
    return Block(bins.reshape(-1, len(keys)), labels.reshape(-1, len(keys)), keys)


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], max_size: int
) -> Iterator[list]:
    """Group non-empty items into batches with a total size of at most `max_size`. A larger item gets its own batch."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        if size:
            batch = [*batch, item]
            batch_size = batch_size + size
    if batch:
        yield batch


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A fitted tree ensemble. Predicts `base` plus the sum of the tree outputs, clipped to `bounds` if set."""

    thresholds: Sequence[np.ndarray]
    trees: Sequence[Tree]
    base: float
    bounds: Sequence[float] | None = None

    @classmethod
    def of(
        cls,
        thresholds: list[np.ndarray],
        scale: LabelScale,
        trees: Sequence[Tree],
        averaged: bool = False,
    ) -> Ensemble:
        factor, bounds = (
            (scale.unit / len(trees), (scale.low, scale.high))
            if averaged
            else (scale.unit, None)
        )
        trees = [tree._replace(value=tree.value * factor) for tree in trees]
        return cls(thresholds, trees, scale.center, bounds)

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match MLlib's models."""
        return len(self.trees)

    def with_prediction(self, df: DataFrame, features_col: str, name: str) -> DataFrame:
        """Add the prediction column `name`, computed from the feature vectors in `features_col`."""
        ship_library()
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        @pandas_udf("double")
        def predict(vectors: pd.Series) -> pd.Series:
            model = broadcast_model.value
            bins = to_bins(
                np.concatenate(vectors.to_numpy()).reshape(len(vectors), -1).T,
                model.thresholds,
            )
            predictions = sum(
                (tree.predict(bins) for tree in model.trees),
                np.full(len(vectors), model.base),
            )
            return pd.Series(
                predictions.clip(*model.bounds) if model.bounds else predictions
            )

        return df.withColumn(name, predict(vector_to_array(col(features_col))))

    def save(self, path: str) -> None:
        """Save the trees as Parquet, one row per tree, and the model metadata as JSON."""
        spark = SparkSession.active()
        signed_trees = [
            tree._replace(cut=tree.cut.astype(np.int16)) for tree in self.trees
        ]
        table = pa.table([list(field) for field in zip(*signed_trees)], Tree._fields)
        spark.createDataFrame(
            table.append_column("number", [range(len(signed_trees))])
        ).write.parquet(f"{path}/nodes")
        metadata = {
            "thresholds": [edges.tolist() for edges in self.thresholds],
            "base": self.base,
            "bounds": self.bounds,
        }
        Location(spark, f"{path}/model.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, path: str) -> Ensemble:
        spark = SparkSession.active()
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        table = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("number")
        trees = list(map(Tree.of, *(table[name].to_numpy() for name in Tree._fields)))
        return cls(
            list(map(np.array, metadata["thresholds"])),
            trees,
            metadata["base"],
            metadata["bounds"],
        )


class _TreeSample(NamedTuple):
    """A tree's training data: one target, over all rows or over the bootstrap sample seeded by `salt`."""

    target: int
    salt: int | None = None

    def weights(self, block: Block) -> np.ndarray | None:
        if self.salt is None:
            return None
        hashes = (block.keys ^ np.uint32(self.salt)) * np.uint32(0x9E3779B1)
        hashes = (hashes ^ (hashes >> 16)) * np.uint32(0x85EBCA6B)
        return _DRAWS.take((hashes ^ (hashes >> 13)) * np.uint32(0xC2B2AE35) >> 16)


_HistogramRequest = tuple[_TreeSample, Tree, np.ndarray]

# Flat indices of the non-empty histogram cells, with their row counts and label sums.
_SparseHistograms = tuple[np.ndarray, np.ndarray]


def _to_sparse(histograms: np.ndarray) -> _SparseHistograms:
    flat = histograms.reshape(2, -1)
    indices = np.flatnonzero(flat[0] > 0)
    return indices.astype(np.uint32), flat.take(indices, axis=1)


def _sum_histograms(
    shape: tuple[int, ...], parts: Iterable[_SparseHistograms]
) -> np.ndarray:
    histograms = np.zeros(shape)
    for indices, stats in parts:
        for totals, values in zip(histograms.reshape(2, -1), stats):
            np.add.at(totals, indices.astype(np.intp), values.view(np.float64))
    return histograms


def _split_by_request(
    histograms: np.ndarray, requests: Sequence[_HistogramRequest]
) -> list[np.ndarray]:
    return np.split(
        histograms,
        np.cumsum([len(requested_nodes) for *_, requested_nodes in requests])[:-1],
        axis=1,
    )


def _compute_histograms(
    shape: tuple[int, ...],
    requests: Sequence[_HistogramRequest],
    blocks: Iterable[Block],
) -> Iterator[_SparseHistograms]:
    freeze_loaded_objects()
    histograms = np.zeros(shape)
    root_targets = [
        sample.target
        for sample, _, requested_nodes in requests
        if sample.salt is None and requested_nodes[0] == 0
    ]
    for block in blocks:
        if len(root_targets) == len(requests):
            update_root_histograms(histograms, block.bins, block.labels[root_targets])
            continue
        for tree_histograms, (sample, tree, requested_nodes) in zip(
            _split_by_request(histograms, requests), requests
        ):
            row_nodes = tree.leaves(block.bins)
            update_histograms(
                tree_histograms,
                requested_nodes,
                row_nodes,
                block.bins,
                block.labels[sample.target],
                sample.weights(block),
            )
    yield _to_sparse(histograms)


def _histograms(
    blocks: RDD[Block], features: int, requests: Sequence[_HistogramRequest]
) -> list[np.ndarray]:
    """Compute the requested histograms in one pass. With many partitions, tree-aggregate them before collecting."""
    shape = (
        2,
        sum(len(requested_nodes) for *_, requested_nodes in requests),
        features,
        MAX_BINS,
    )
    partials = blocks.mapPartitions(partial(_compute_histograms, shape, requests))
    num_partitions = blocks.getNumPartitions()
    while num_partitions > _MOST_RESULTS_PER_PASS:
        num_partitions = isqrt(num_partitions)
        keyed = partials.mapPartitionsWithIndex(
            lambda index, partition: ((index, cells) for cells in partition)
        )
        partials = (
            keyed.partitionBy(num_partitions, int)
            .values()
            .mapPartitions(
                lambda partition: [_to_sparse(_sum_histograms(shape, partition))]
            )
        )
    return _split_by_request(_sum_histograms(shape, partials.collect()), requests)


def _grow_trees(
    blocks: RDD[Block], features: int, growers: Sequence[tuple[_TreeSample, TreeGrower]]
) -> None:
    """Grow several trees together so that they share each pass over the data."""
    while batches := list(
        _batch_by_size(
            ((pair, len(pair[1].wanted)) for pair in growers), _NODES_PER_PASS
        )
    ):
        for batch in batches:
            requests = [
                (sample, grower.tree, grower.wanted) for sample, grower in batch
            ]
            for (_, grower), histograms in zip(
                batch, _histograms(blocks, features, requests)
            ):
                grower.extend(histograms)


def _cache_deserialized(blocks: RDD[Block]) -> RDD[Block]:
    """Cache blocks deserialized. A serialized storage level would compress them, forcing every pass to decompress."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _compute_residuals(trees: Sequence[Tree], block: Block) -> Block:
    residuals = [
        np.rint(labels - tree.predict(block.bins))
        for labels, tree in zip(block.labels, trees)
    ]
    return Block(block.bins, np.array(residuals, np.float32))


def boost(
    training_set: TrainingSet,
    rounds: int,
    learning_rate: float,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> list[Ensemble]:
    """Fit gradient-boosted trees with squared loss for each target.

    As in MLlib, the first tree has weight 1 and each later tree follows the gradient, which is twice the residual.
    """
    spark = training_set.rows.sparkSession
    trees_by_round = []
    checkpoints = []
    blocks, thresholds, scales = training_set.binned(seed)
    previous_blocks = blocks = _cache_deserialized(blocks)
    try:
        for round_index in range(rounds):
            if trees_by_round:
                previous_blocks, blocks = blocks, _cache_deserialized(
                    blocks.map(partial(_compute_residuals, trees_by_round[-1]))
                )
            if should_checkpoint := round_index % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            growers = [
                (_TreeSample(target), TreeGrower(depth, min_leaf_rows))
                for target in range(len(scales))
            ]
            _grow_trees(blocks, len(thresholds), growers)
            if trees_by_round:
                previous_blocks.unpersist()
            if should_checkpoint:
                checkpoints.append(Location(spark, blocks.getCheckpointFile()))
            if len(checkpoints) > 1:
                checkpoints.pop(0).remove()
            step_size = 2 * learning_rate if trees_by_round else 1
            trees_by_round.append(
                [
                    grower.tree._replace(value=step_size * grower.tree.value)
                    for _, grower in growers
                ]
            )
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
        for checkpoint in checkpoints:
            checkpoint.remove()
    return [
        Ensemble.of(thresholds, scale, trees)
        for scale, *trees in zip(scales, *trees_by_round)
    ]


def fit_random_forests(
    training_set: TrainingSet, trees: int, depth: int, min_leaf_rows: int, seed: int
) -> list[Ensemble]:
    """Fit a random forest for each target, training each tree on its own bootstrap sample of the full dataset.

    Histograms for deep levels would be far larger than the data, so only large nodes are split in distributed passes.
    The rows are then shuffled by the node they have reached, and the remaining subtrees are grown locally in tasks.
    """
    blocks, thresholds, scales = training_set.binned(seed)
    salts = (
        np.random.default_rng(seed % 2**64).choice(2**32, trees, replace=False).tolist()
    )
    max_subtree_rows = min(_BRANCH_ROWS, training_set.count / _FEWEST_BRANCHES)
    forests = [
        [_TreeSample(target, salt) for salt in salts] for target in range(len(scales))
    ]
    growers = {
        sample: TreeGrower(depth, min_leaf_rows, max_subtree_rows)
        for forest in forests
        for sample in forest
    }
    blocks = _cache_deserialized(blocks)
    try:
        _grow_trees(blocks, len(thresholds), list(growers.items()))
        tree_groups = [
            [
                _PartialTree(sample, growers[sample].tree, growers[sample].branches)
                for sample in batch
            ]
            for forest in forests
            for batch in batched(forest, _TREES_PER_TASK)
        ]
        subtrees = {sample: [] for sample in growers}
        for sample, subtree in _grow_subtrees(
            blocks, tree_groups, depth, min_leaf_rows
        ):
            subtrees[sample].append(subtree)
    finally:
        blocks.unpersist()
    fitted_trees = {
        sample: reduce(Tree.grafted, subtrees[sample], grower.tree)
        for sample, grower in growers.items()
    }
    return [
        Ensemble.of(
            thresholds,
            scale,
            [fitted_trees[sample] for sample in forest],
            averaged=True,
        )
        for scale, forest in zip(scales, forests)
    ]


class _PartialTree(NamedTuple):
    """The top levels of a tree and the positions of the subtrees that remain to be grown."""

    sample: _TreeSample
    tree: Tree
    branches: Sequence[int]


def _grow_subtrees(
    blocks: RDD[Block],
    tree_groups: Sequence[Sequence[_PartialTree]],
    depth: int,
    min_leaf_rows: int,
) -> list[tuple[_TreeSample, Tree]]:
    """Grow the remaining subtrees, using one task per tree group and node position.

    Trees in a group share a target and have similar top levels. A row is shuffled to a task only once, no matter how
    many of the group's trees route it to that position.
    """
    positions_by_group = [
        sorted(
            {position for partial_tree in group for position in partial_tree.branches}
        )
        for group in tree_groups
    ]
    tasks = [
        (group, position)
        for group, positions in zip(tree_groups, positions_by_group)
        for position in positions
    ]

    def route_rows(block: Block) -> Iterator[tuple[int, Block]]:
        task_offset = 0
        all_rows = np.arange(len(block.keys))
        for group, positions in zip(tree_groups, positions_by_group):
            # The extra slot absorbs rows that end up in a final leaf.
            row_masks = np.zeros((len(positions) + 1, len(all_rows)), bool)
            for _, tree, subtree_positions in group:
                node_slots = np.where(
                    np.isin(tree.place, subtree_positions),
                    np.searchsorted(positions, tree.place),
                    len(positions),
                )
                row_masks[node_slots.take(tree.leaves(block.bins)), all_rows] = True
            labels = block.labels[group[0].sample.target]
            for task_id, rows in enumerate(
                map(np.flatnonzero, row_masks[:-1]), task_offset
            ):
                yield task_id, Block(
                    block.bins.take(rows, axis=1),
                    labels.take(rows),
                    block.keys.take(rows),
                )
            task_offset += len(positions)

    def grow_local_subtrees(
        task_id: int, task_blocks: Iterable[Block]
    ) -> Iterator[tuple[_TreeSample, Tree]]:
        block, (group, position) = (
            Block(*map(np.hstack, zip(*task_blocks))),
            tasks[task_id],
        )
        for sample, tree, _ in (
            partial_tree for partial_tree in group if position in partial_tree.branches
        ):
            weights = sample.weights(block)
            rows = np.flatnonzero(
                (tree.place == position).take(tree.leaves(block.bins)) & (weights > 0)
            )
            bins = block.bins.take(rows, axis=1)
            labels = block.labels.take(rows)
            weights = weights.take(rows)
            grower = TreeGrower(depth, min_leaf_rows, place=position)
            row_nodes = np.zeros(len(rows), np.intp)
            while len(grower.wanted):
                row_nodes = grower.tree.descend(bins, row_nodes, 1)
                histograms = np.zeros((2, len(grower.wanted), len(bins), MAX_BINS))
                update_histograms(
                    histograms, grower.wanted, row_nodes, bins, labels, weights
                )
                grower.extend(histograms)
            yield sample, grower.tree

    if not tasks:
        return []
    # Shuffle with Spark SQL, because a Python RDD shuffle buffers many blocks in worker memory at once.
    packed = blocks.flatMap(route_rows).map(
        lambda pair: (pair[0], *(field.tobytes() for field in pair[1]))
    )
    routed = packed.toDF("task int, bins binary, labels binary, keys binary").where(
        "length(keys) > 0"
    )
    shuffled = (
        routed.repartitionById(len(tasks), "task").drop("task").rdd.map(_unpack_block)
    )
    return shuffled.mapPartitionsWithIndex(grow_local_subtrees).collect()
