from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list

from hourcast.llm import components, jaccard_join, signature_tree
from hourcast.llm.batches import sizes_to_offsets
from hourcast.llm.signature_tree import SignatureTree
from tests.llm import brute_force
from tests.llm.support import (
    replace_random_words,
    make_dataframe,
    sort_rows,
    preserves_extra_columns,
    generate_text,
)


def _build_signature_tree(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return SignatureTree(
        sizes,
        sizes_to_offsets(sizes),
        np.array([token for tokens in sets for token in tokens]),
    )


def _make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def _make_edge_case_documents():
    rng = random.Random(2)
    base = generate_text("base", 120)
    parts = [generate_text(seed, 25) for seed in range(9)]
    texts = [replace_random_words(base, n, n % 7) for n in range(40)]
    texts += [_make_numbered_words(offset, offset + 60) for offset in range(0, 140, 7)]
    texts += [" ".join(sorted(rng.sample(parts, rng.randint(4, 7)))) for _ in range(40)]
    texts += [f"{generate_text('common', 40)} {generate_text(n, n)}" for n in range(20)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one  two\x0b",
        "Été",
        "été",
        "a a a a a",
        "a " * 99,
    ]
    texts += [
        generate_text("long", 30_000),
        replace_random_words(generate_text("long", 30_000), 1, 300),
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=80),
    st.sampled_from([4, 4096]),
)
def test_signature_tree_finds_all_pairs_despite_bit_collisions(sets, signature_bits):
    with mock.patch.object(signature_tree, "SIGNATURE_BITS", signature_bits):
        actual = sorted(
            pair[:2]
            for pair in _build_signature_tree(sets).similar_pairs(
                Fraction(3, 4), np.arange(len(sets))
            )
        )
    pairs = combinations(range(len(sets)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]


def test_signature_tree_prunes_by_overlap_size_and_group():
    duplicate_sets = [set(range(i // 2 * 10, i // 2 * 10 + 10)) for i in range(400)]
    assert (
        len(
            list(
                _build_signature_tree(duplicate_sets).candidates(
                    Fraction(3, 4), np.arange(400)
                )
            )
        )
        == 200
    )
    assert not list(
        _build_signature_tree(duplicate_sets).candidates(
            Fraction(3, 4), np.arange(400) // 2
        )
    )
    assert not list(
        _build_signature_tree(
            [set(range(2**power)) for power in range(10)]
        ).candidates(Fraction(3, 4), np.arange(10))
    )


@pytest.mark.parametrize("links_at_once", [500_000, 10])
def test_connected_components_of_long_chain_star_and_cycles(spark, links_at_once):
    chain = random.Random(3).sample(range(1000, 2000), 40)
    edges = {
        *zip(chain, chain[1:]),
        *((7, leaf) for leaf in range(30)),
        (50, 51),
        (51, 50),
    }
    expected = brute_force.connected_components(edges)
    with mock.patch.object(components, "LINKS_AT_ONCE", links_at_once):
        actual = components.connected_components(
            make_dataframe(spark, edges, "a long, b long")
        ).collect()
    assert {row.node: row.component for row in actual} == expected
    assert {(row.component, row.n_nodes) for row in actual} == {
        (min(chain), 40),
        (0, 30),
        (50, 2),
    }


@pytest.mark.parametrize("tile_documents", [256, 4])
def test_near_duplicate_groups_match_brute_force(spark, tile_documents):
    docs = _make_edge_case_documents()
    docs += [docs[0], (None, docs[0][1]), (None, docs[0][1]), (docs[1][0], "one two")]
    component_ids = brute_force.connected_components(
        brute_force.find_similar_pairs(docs)
    )
    with mock.patch.object(jaccard_join, "TILE_DOCUMENTS", tile_documents):
        actual = (
            jaccard_join.near_duplicate_groups(make_dataframe(spark, docs))
            .drop("component_size")
            .collect()
        )
    expected = [
        (doc_id, len(brute_force.shingles(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in docs
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(("threshold", "words"), [(0.75, 5), (0.4, 2)])
def test_similar_pairs_and_link_counts_match_brute_force(spark, threshold, words):
    docs = _make_edge_case_documents()
    docs += [(-100 - n, docs[n % 3][1]) for n in range(7)]
    docs += [
        docs[0],
        (None, docs[0][1]),
        (docs[1][0], "one two"),
        (-200, ""),
        (-100, None),
    ]
    with mock.patch.object(jaccard_join, "TILE_DOCUMENTS", 16):
        joined = jaccard_join.similarity_join(
            make_dataframe(spark, docs), threshold, words
        )
    classes = dict(
        joined.members.groupBy("class_id").agg(collect_list("doc_id")).collect()
    )
    intra_class_pairs = [
        pair for members in classes.values() for pair in combinations(members, 2)
    ]
    inter_class_pairs = [
        pair
        for a, b, _ in joined.pairs.collect()
        for pair in product(classes[a], classes[b])
    ]
    expected = brute_force.find_similar_pairs(docs, Fraction(str(threshold)), words)
    assert sort_rows(map(sorted, intra_class_pairs + inter_class_pairs)) == sort_rows(
        expected
    )

    degrees = Counter(doc_id for edge in expected for doc_id in edge)
    counts = joined.link_counts().select("doc_id", "n_links").collect()
    assert sort_rows(counts) == sort_rows(
        {(doc_id, degrees[doc_id]) for doc_id, _ in docs if doc_id is not None}
    )


def test_exact_duplicates_collapse_to_one_class_pair(spark):
    joined = jaccard_join.similarity_join(
        make_dataframe(
            spark, [(n, _make_numbered_words(0, 7 + n % 2)) for n in range(4000)]
        )
    )
    assert sort_rows(joined.pairs.collect()) == [(0, 1, 0.75)]
    assert sort_rows(joined.link_counts().drop("doc_id").distinct().collect()) == [
        (0, 2000, 3999),
        (1, 2000, 3999),
    ]


def test_avoids_all_pairs_comparison_of_documents_just_below_threshold(spark):
    base = _make_numbered_words(0, 104).split()
    near_duplicates = [" ".join([*base[:-1], f"end{n}"]) for n in range(300)]
    below_threshold = [
        " ".join([*base[:-16], *(f"tail{n}-{i}" for i in range(16))])
        for n in range(300)
    ]
    docs = list(enumerate([*near_duplicates, *below_threshold, " ".join(base[8:])]))
    tile_dfs, original_tiles = [], jaccard_join._tiles

    def tiles_spy(blocks):
        tile_dfs.append(original_tiles(blocks))
        return tile_dfs[-1]

    with mock.patch.object(jaccard_join, "TILE_DOCUMENTS", 8), mock.patch.object(
        jaccard_join, "_tiles", tiles_spy
    ):
        groups_df = jaccard_join.near_duplicate_groups(make_dataframe(spark, docs))
    assert sort_rows(groups_df.groupBy("component_size").count().collect()) == [
        (1, 300),
        (301, 301),
    ]
    assert sum(
        len(row.others) for tile_df in tile_dfs for row in tile_df.collect()
    ) < 3 * len(docs)


def test_threshold_is_inclusive_and_one_document_per_group_is_kept(spark):
    at_threshold = [_make_numbered_words(0, 7), _make_numbered_words(0, 8)]
    below_threshold = [_make_numbered_words(20, 26), _make_numbered_words(20, 27)]
    docs = [
        *zip([9, 4, 1, 2], at_threshold + below_threshold),
        (4, at_threshold[1]),
        (6, None),
        (None, "x"),
        (None, "x"),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(make_dataframe(spark, docs))
    assert sort_rows(deduped_df.select("doc_id").collect()) == [
        (1,),
        (2,),
        (4,),
        (6,),
        (None,),
        (None,),
    ]
    assert preserves_extra_columns(deduped_df)


def test_deduplication_of_repeated_ids_is_independent_of_row_order(spark):
    rows = [("one text", 1, source) for source in "cbad"] + [
        ("second text", 1, ""),
        (None, 1, ""),
        (None, 2, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs = make_dataframe(
            spark, ordered_rows, "text string, doc_id long, source string"
        )
        deduped_df = jaccard_join.drop_near_duplicates(docs)
        assert deduped_df.dtypes == docs.dtypes
        assert sort_rows(deduped_df.select("text", "doc_id", "source").collect()) == [
            ("one text", 1, "a"),
            (None, 2, None),
        ]


def test_handles_empty_input(spark):
    assert jaccard_join.near_duplicate_groups(make_dataframe(spark, [])).isEmpty()
    assert (
        jaccard_join.similarity_join(make_dataframe(spark, [])).link_counts().isEmpty()
    )
