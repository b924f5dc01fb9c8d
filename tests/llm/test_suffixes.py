"""Property-based tests that check suffix arrays and longest previous factors against their definitions."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.suffixes import (
    SuffixArray,
    longest_previous_factors,
    sort_byte_suffixes,
)

SYMBOLS = st.lists(st.integers(0, 3), max_size=60).map(lambda symbols: [*symbols, 0])
REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abababab", b"\0" * 9]), min_size=1
).map(b"".join)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(SYMBOLS, SYMBOLS)
def test_search_finds_all_occurrences_of_every_pattern_substring(sequence, pattern):
    index = SuffixArray(np.array(sequence))
    actual = {
        (query, matches.length, start)
        for matches in index.search(np.array(pattern))
        for query, low, high in zip(matches.queries, matches.low, matches.high)
        for start in index.starts[low:high]
    }
    assert actual == {
        (query, length + 1, start)
        for query in range(len(pattern))
        for start in range(len(sequence))
        for length in range(
            len(
                commonprefix(
                    [pattern[query : pattern.index(0, query)], sequence[start:]]
                )
            )
        )
    }


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_BYTES)
def test_sort_byte_suffixes_returns_suffix_and_lcp_arrays(data):
    starts = np.arange(len(data))
    suffix_array, lcp = sort_byte_suffixes(data, starts, len(data) - starts)
    suffixes = sorted(data[start:] for start in starts)
    assert [data[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_BYTES, st.integers(1, 4), st.integers(1, 5))
def test_longest_previous_factors_match_brute_force(data, min_length, tie_width):
    starts = np.arange(len(data))
    suffix_array, lcp = sort_byte_suffixes(data, starts, len(data) - starts)
    factors = longest_previous_factors(suffix_array // tie_width, lcp, min_length)
    for start, factor in zip(suffix_array, factors):
        prev_starts = range(start - start % tie_width)
        max_lcp = max(
            (
                len(commonprefix([data[start:], data[prev_start:]]))
                for prev_start in prev_starts
            ),
            default=0,
        )
        assert factor == (max_lcp if max_lcp >= min_length else 0)
