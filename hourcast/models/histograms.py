"""Regression trees over binned features, with histogram-based split finding.

`bins` holds the bin indices for a block of rows, with axes (feature, row). A histogram stores a node's row count and
label sum for each feature and bin. Histograms are additive across blocks, so each task needs only its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Next-hour values are close to current values, so accuracy depends on how finely the current values are binned.
MAX_BINS = 128

# The top levels have few nodes, so evaluating each split on all rows is faster than looking up each row's node.
_TOP_LEVELS = 6


def compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values that form at most `MAX_BINS` bins of roughly equal frequency."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    selected = []
    cumulative_counts = np.cumsum(counts).tolist()
    for index in range(len(midpoints)):
        target_count = (len(selected) + 1) * len(values) / MAX_BINS
        if abs(cumulative_counts[index] - target_count) < abs(
            cumulative_counts[index + 1] - target_count
        ):
            selected.append(index)
    return midpoints[selected]


def to_bins(
    columns: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, columns)],
        np.uint8,
    )


class Tree(NamedTuple):
    """A regression tree stored as parallel arrays with one entry per node, parents before children.

    A row goes to node `left`, or to `left + 1` if its bin for `feature` is greater than `cut`. A leaf points to
    itself. `place` is the node's position in heap order: 1 for the root, and 2p and 2p + 1 for the children of p.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    place: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, *fields: Sequence) -> Tree:
        return cls(
            *map(np.array, fields, (np.int16, np.uint8, np.int32, np.int32, np.float64))
        )

    @classmethod
    def leaf(cls, place: int = 1) -> Tree:
        return cls.of([0], [MAX_BINS], [0], [place], [0])

    @property
    def depth(self) -> int:
        return int(self.place.max()).bit_length() - 1

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        top_nodes = np.flatnonzero(self.place < 2 ** (_TOP_LEVELS + 1))
        splits = top_nodes[
            (self.cut[top_nodes] < MAX_BINS) & (self.place[top_nodes] < 2**_TOP_LEVELS)
        ][::-1]
        if not len(splits):
            return np.zeros(bins.shape[1], np.intp)
        # Working bottom-up, find the index in `top_nodes` that each row would reach from each node. It fits in a byte.
        destinations = {}
        fields = (
            top_nodes.searchsorted(splits),
            top_nodes.searchsorted(self.left[splits]),
            self.feature[splits],
            self.cut[splits],
        )
        for node, left, feature, cut in zip(*(field.tolist() for field in fields)):
            destinations[node] = node_destinations = (bins[feature] > cut).view(
                np.uint8
            )
            if left in destinations or left + 1 in destinations:
                node_destinations *= destinations.pop(
                    left + 1, left + 1
                ) - destinations.get(left, left)
            node_destinations += destinations.pop(left, left)
        if len(top_nodes) == len(self.place):
            return destinations[0].astype(np.intp)
        return self.descend(
            bins, top_nodes.take(destinations[0]), self.depth - _TOP_LEVELS
        )

    def descend(self, bins: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
        """Return the node that each row reaches after descending `levels` levels from its current node."""
        if levels > 0:
            rows = np.arange(len(nodes))
            feature_offsets = self.feature.astype(np.intp) * len(nodes)
            left = self.left.astype(np.intp)
            for _ in range(levels):
                nodes = left.take(nodes) + (
                    bins.take(feature_offsets.take(nodes) + rows) > self.cut.take(nodes)
                )
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(bins))

    def grafted(self, subtree: Tree) -> Tree:
        """Return a copy of this tree in which `subtree` replaces the leaf at the subtree's root position."""
        (node,) = np.flatnonzero(self.place == subtree.place[0])
        subtree = subtree._replace(
            left=np.where(subtree.left > 0, subtree.left + len(self.left) - 1, node)
        )
        fields = [
            (old[:node], new[:1], old[node + 1 :], new[1:])
            for old, new in zip(self, subtree)
        ]
        return Tree.of(*map(np.concatenate, fields))


def update_histograms(
    histograms: np.ndarray,
    requested_nodes: np.ndarray,
    row_nodes: np.ndarray,
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | None,
) -> None:
    """Accumulate the rows in `requested_nodes` into `histograms`, which has axes (count or sum, node, feature, bin)."""
    offsets = 0
    if requested_nodes[0] > 0:
        is_requested = np.zeros(max(row_nodes.max(), requested_nodes.max()) + 1, bool)
        node_offsets = np.zeros(len(is_requested), np.intp)
        is_requested[requested_nodes], node_offsets[requested_nodes] = (
            True,
            np.arange(len(requested_nodes)) * MAX_BINS,
        )
        rows = np.flatnonzero(is_requested.take(row_nodes))
        offsets = node_offsets.take(row_nodes.take(rows))
        labels = labels.take(rows)
        # All indices are in range, and "wrap" is twice as fast as the default mode.
        bins = bins.take(rows, axis=1, mode="wrap")
        weights = None if weights is None else weights.take(rows)
    weights = None if weights is None else weights.astype(np.float64)
    stats = weights, labels.astype(np.float64) if weights is None else labels * weights
    for feature, feature_bins in enumerate(bins):
        cells = np.add(feature_bins, offsets, dtype=np.intp)
        for totals, values in zip(histograms, stats):
            totals[:, feature] += np.bincount(
                cells, values, len(requested_nodes) * MAX_BINS
            ).reshape(-1, MAX_BINS)


def update_root_histograms(
    histograms: np.ndarray, bins: np.ndarray, labels: np.ndarray
) -> None:
    """Like `update_histograms`, for one root per target in `labels`. The roots share rows, which are counted once."""
    labels = labels.astype(np.float64)
    for feature, feature_bins in enumerate(bins):
        cells = feature_bins.astype(np.intp)
        histograms[0, :, feature] += np.bincount(cells, minlength=MAX_BINS)
        histograms[1, :, feature] += [
            np.bincount(cells, target_labels, MAX_BINS) for target_labels in labels
        ]


class TreeGrower:
    """Grows a tree one level at a time from the histograms of the nodes listed in `wanted`.

    Only the smaller of two siblings is requested; the other's histogram is derived by subtraction from the parent's.
    Nodes with at most `max_subtree_rows` rows are not split here, and their positions are recorded in `branches`.
    """

    def __init__(
        self,
        depth: int,
        min_leaf_rows: int,
        max_subtree_rows: float = 0,
        place: int = 1,
    ):
        self.tree = Tree.leaf(place)
        self.wanted = np.zeros(1, np.intp)
        self.branches = []
        self._depth = depth
        self._min_leaf_rows = min_leaf_rows
        self._branch_rows = max_subtree_rows
        self._open = self.wanted
        self._parents = None
        self._kept = None

    def extend(self, histograms: np.ndarray) -> None:
        """Apply the split that most reduces squared error to each open node, if any split reduces it."""
        if self._parents is None:
            count, label_sum = histograms[:, 0, 0].sum(axis=1)
            self.tree.value[0] = label_sum / max(count, 1)
        else:
            histograms = np.concatenate(
                [histograms, self._parents - histograms], axis=1
            )[:, self._kept]
        cumulative = histograms.cumsum(axis=3)
        totals = cumulative[:, :, :1, -1:]
        right_counts = totals[0] - cumulative[0]
        gains = (
            cumulative[1] - cumulative[0] * (totals[1] / np.maximum(totals[0], 1))
        ) ** 2 / np.maximum(cumulative[0] * right_counts, 1)
        gains = (
            gains * (np.minimum(cumulative[0], right_counts) >= self._min_leaf_rows)
        ).reshape(len(gains), -1)
        to_split = np.flatnonzero(
            (gains.max(axis=1) > 0) & (self.tree.place[self._open] < 2**self._depth)
        )
        feature, cut = np.divmod(gains.argmax(axis=1)[to_split], MAX_BINS)
        left_stats = cumulative[:, to_split, feature, cut]
        counts, sums = np.stack(
            [left_stats, totals[:, to_split, 0, 0] - left_stats], axis=2
        )
        children = self._add_children(self._open[to_split], feature, cut, sums / counts)

        positions = self.tree.place[children]
        can_split = (counts >= 2 * self._min_leaf_rows) & (positions < 2**self._depth)
        is_open = can_split & (counts > self._branch_rows)
        self.branches += positions[can_split & ~is_open].tolist()
        open_pairs = np.flatnonzero(is_open.any(axis=1))
        size_order = counts[open_pairs].argsort(axis=1).T
        self.wanted, self._parents = (
            children[open_pairs, size_order[0]],
            histograms[:, to_split[open_pairs]],
        )
        self._kept = is_open[open_pairs, size_order].ravel()
        self._open = children[open_pairs, size_order].ravel()[self._kept]

    def _add_children(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        cut: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        children = len(self.tree.left) + np.arange(values.size)
        positions = 2 * self.tree.place[nodes, None] + [0, 1]
        child_fields = (
            np.zeros(values.size),
            np.full(values.size, MAX_BINS),
            children,
            positions.ravel(),
            values.ravel(),
        )
        self.tree = tree = Tree.of(*map(np.concatenate, zip(self.tree, child_fields)))
        tree.feature[nodes], tree.cut[nodes], tree.left[nodes] = (
            feature,
            cut,
            children[::2],
        )
        return children.reshape(-1, 2)
