"""In-memory suffix arrays for a single task: construction, search and longest previous factors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hourcast.llm.batches import run_start_mask


class Matches(NamedTuple):
    """The queries whose first `length` symbols match, each with its suffix array range `[low, high)`."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over a sequence of positive symbols, where zero is a sentinel that matches cannot cross.

    The sequence must end with a sentinel. Construction uses prefix doubling, and each iteration sorts only the
    suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        order = np.argsort(symbols, kind="stable")
        n_sentinels = len(symbols) - np.count_nonzero(symbols)
        is_group_start = run_start_mask(symbols[order])
        is_group_start[:n_sentinels] = True
        rank = np.empty(len(symbols), np.int64)
        tied, depth = np.arange(len(symbols)), 1
        while len(tied):
            rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
            tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
            starts = order[tied]
            keys = rank[starts] * len(symbols) + rank[starts + depth]
            key_order = np.argsort(keys)
            order[tied], is_group_start = starts[key_order], run_start_mask(
                keys[key_order]
            )
            depth *= 2
        self.starts = order[n_sentinels:]

    def search(self, pattern: np.ndarray) -> Iterator[Matches]:
        """Run a vectorized binary search for all suffixes of `pattern`, yielding the matches at each prefix length.

        Each query is identified by the start position of its suffix. The pattern must also end with a sentinel.
        """
        queries = np.flatnonzero(pattern)
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(self.starts))
        depth = 0
        while len(queries):
            targets = pattern[queries + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            has_match = (low < high) & (targets > 0)
            queries = queries[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            if len(queries):
                yield Matches(depth, queries, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below_target = self.symbols[self.starts[mid] + depth] < targets[active]
            low[active[is_below_target]] = mid[is_below_target] + 1
            high[active[~is_below_target]] = mid[~is_below_target]
            active = active[low[active] < high[active]]
        return low


def to_uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, so that numeric order matches byte order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))


def sort_byte_suffixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start:start + length]`, comparing eight bytes at a time.

    Returns the sort order and the longest common prefix (LCP) length of each sorted string with its predecessor.
    """
    blocks = to_uint64_windows(data)
    all_ones = np.uint64(2**64 - 1)
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied, depth = np.arange(len(starts)), 0
    is_group_start = tied == 0
    while len(tied):
        suffix_idx = order[tied]
        n_remaining = (lengths[suffix_idx] - depth).clip(max=9)
        keys = blocks[starts[suffix_idx] + depth] & ~(
            all_ones >> (8 * n_remaining).astype(np.uint64)
        )
        group_ids = np.cumsum(is_group_start) - 1
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[
            group_ids[
                (run_start_mask(keys) | run_start_mask(n_remaining)) & ~is_group_start
            ]
        ] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort(
                (
                    n_remaining[unsorted_idx].astype(np.uint8),
                    keys[unsorted_idx],
                    group_ids[unsorted_idx],
                )
            )
        ]
        order[tied[unsorted_idx]], keys[unsorted_idx], n_remaining[unsorted_idx] = (
            suffix_idx[sorted_idx],
            keys[sorted_idx],
            n_remaining[sorted_idx],
        )

        split_idx = np.flatnonzero(
            (run_start_mask(keys) | run_start_mask(n_remaining) | (n_remaining <= 8))
            & ~is_group_start
        )
        equal_bytes = _leading_zero_bytes(keys[split_idx] ^ keys[split_idx - 1])
        lcp[tied[split_idx]] = depth + np.minimum(
            equal_bytes, np.minimum(n_remaining[split_idx], n_remaining[split_idx - 1])
        )
        is_group_start[split_idx] = True
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[is_tied]
        is_group_start = is_group_start[is_tied]
        depth = depth + 8
    return order, lcp


def _leading_zero_bytes(values: np.ndarray) -> np.ndarray:
    return 8 - np.searchsorted(
        np.uint64(256) ** np.arange(8, dtype=np.uint64), values, side="right"
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """For each sorted suffix, return the length of the longest prefix it shares with a suffix at a smaller position.

    The best match is the nearest suffix with a smaller position, either before or after it in suffix order
    (Crochemore and Ilie, 2008). Factors shorter than `min_length` are reported as 0.
    """
    lcp_before = _lcp_with_previous_smaller(positions, lcp, min_length)
    lcp_after = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(lcp_before, lcp_after)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each previous smaller position by pointer jumping, and return the minimum LCP over the range traversed."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        min_lcp[active], previous[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            previous[skipped],
        )
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)
