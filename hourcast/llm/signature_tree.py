"""A bitmap signature tree that indexes the sets within one task and prunes dissimilar pairs in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
SIGNATURE_BITS = 4096

_PAIRS_AT_ONCE = 128


class _Level(NamedTuple):
    """The nodes at one level of the tree. Each field aggregates over all sets in a node's subtree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # The maximum, over all sets, of shared tokens minus set bits. The difference comes from bit collisions.
    hidden: np.ndarray

    def parents(self) -> _Level:
        child_starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(field, child_starts)
                for reducer, field in zip(reducers, self)
            )
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity meets the threshold."""
        overlap = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[left], self.hidden[right])
        overlap = np.minimum(
            overlap, np.minimum(self.largest[left], self.largest[right])
        )
        union = (
            np.maximum(self.smallest[left], overlap)
            + np.maximum(self.smallest[right], overlap)
            - overlap
        )
        return overlap * threshold.denominator >= union * threshold.numerator


class SignatureTree:
    """A tree with one leaf per set, in input order. Nodes store the OR of their children's bitmaps and a size range.

    Set `i` has `sizes[i]` tokens. Those that may also occur in other sets are `tokens[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, sizes: np.ndarray, bounds: np.ndarray, tokens: np.ndarray):
        self._sizes = sizes
        self._bounds = bounds
        self._tokens = tokens
        _, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        # A token unique to one set cannot contribute to an intersection, so it is not assigned a bit.
        is_shared = counts[token_ids] > 1
        set_ids = np.repeat(np.arange(len(sizes)), np.diff(bounds))[is_shared]
        bit_positions = np.cumsum(counts > 1)[token_ids[is_shared]] % SIGNATURE_BITS
        bit_matrix = np.zeros(
            (len(sizes), (bit_positions.max(initial=0) // 64 + 1) * 64), bool
        )
        bit_matrix[set_ids, bit_positions] = True
        n_collisions = np.bincount(set_ids, minlength=len(sizes)) - bit_matrix.sum(
            axis=1
        )
        self._levels = [
            _Level(
                np.packbits(bit_matrix, axis=1).view(np.uint64),
                sizes,
                sizes,
                n_collisions,
            )
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def similar_pairs(
        self, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield `(left, right, similarity)` for sets in different groups whose Jaccard similarity meets the threshold.

        The caller may merge `groups` in place between yields; the rest of the traversal uses the updated groups.
        """
        for left, right in self.candidates(threshold, groups):
            if groups[left] != groups[right]:
                overlap = len(
                    np.intersect1d(
                        self._tokens_of(left),
                        self._tokens_of(right),
                        assume_unique=True,
                    )
                )
                similarity = Fraction(
                    overlap, int(self._sizes[left] + self._sizes[right]) - overlap
                )
                if similarity >= threshold:
                    yield left, right, float(similarity)

    def candidates(
        self, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Self-join the tree depth first and yield the leaf pairs that are not pruned."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)] if len(self._levels) > 1 else []
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield from zip(left.tolist(), right.tolist())
                continue
            left, right = self._promising_children(
                height - 1, left, right, threshold, groups
            )
            for batch_start in range(0, len(left), _PAIRS_AT_ONCE):
                batch = slice(batch_start, batch_start + _PAIRS_AT_ONCE)
                stack.append((height - 1, left[batch], right[batch]))

    def _promising_children(
        self,
        height: int,
        left: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
        groups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        level = self._levels[height]
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        left = (left[:, None] * FANOUT + left_offsets).ravel()
        right = (right[:, None] * FANOUT + right_offsets).ravel()
        is_valid = (left <= right) & (right < len(level.bitmaps))
        left, right = left[is_valid], right[is_valid]

        leaf_starts = np.arange(0, len(groups), FANOUT**height)
        min_group = np.minimum.reduceat(groups, leaf_starts)
        max_group = np.maximum.reduceat(groups, leaf_starts)
        is_cross_group = (min_group[left] != max_group[right]) | (
            max_group[left] != min_group[right]
        )
        left = left[is_cross_group]
        right = right[is_cross_group]

        is_candidate = level.may_reach(left, right, threshold)
        return left[is_candidate], right[is_candidate]

    def _tokens_of(self, leaf: int) -> np.ndarray:
        return self._tokens[self._bounds[leaf] : self._bounds[leaf + 1]]
