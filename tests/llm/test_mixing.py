from __future__ import annotations

import random

import pandas as pd
import pytest

from hourcast.llm import mixing
from hourcast.llm.columns import word_count
from hourcast.llm.mixing import Mixture
from tests.llm.support import make_dataframe, sort_rows, preserves_extra_columns

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
TARGET_SCHEMA = "source string, source_size long, target double"
EPOCHS = {"thin": 0.3, "once": 1.0, "more": 1.6, None: 0.8, "twice": 2.0}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    sizes = [
        (doc_id, rng.choice(list(EPOCHS)), int(rng.lognormvariate(5, 1.2)) + 1)
        for doc_id in range(10_000)
    ]
    totals = {
        source: sum(size for _, doc_source, size in sizes if doc_source == source)
        for source in EPOCHS
    }
    targets = [
        (source, total, total * EPOCHS[source]) for source, total in totals.items()
    ]
    return make_dataframe(spark, sizes, DOC_SIZE_SCHEMA), make_dataframe(
        spark, targets, TARGET_SCHEMA
    )


@pytest.fixture(scope="module")
def mixed(corpus) -> pd.DataFrame:
    return (
        Mixture(*corpus)
        .with_copies(corpus[0])
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = make_dataframe(
        spark, [("b",), (None,), ("Z",), ("é",), ("a",)], "source string"
    )
    weights = {
        row.source: row.weight
        for row in mixing.assign_round_robin_weights(sources, [3, 1, 2]).collect()
    }
    assert weights == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}


@pytest.mark.parametrize(
    ("epochs", "expected"),
    [(1.5, [20, 640, 840, 0]), (0.01, [5, 10 / 3, 5 / 3, 0]), (9, [20, 640, 1340, 0])],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, epochs, expected):
    sources = [("a", 10, 3.0), ("b", 320, 2.0), ("c", 670, 1.0), ("d", 0, 5.0)]
    targets = mixing.allocate_source_targets(
        make_dataframe(
            spark, sources, "source string, source_size long, weight double"
        ),
        epochs,
        2,
    )
    assert [row.target for row in targets.sort("source").collect()] == pytest.approx(
        expected
    )


def test_sources_approximate_targets_and_copies_are_floor_or_ceil_of_epochs(mixed):
    for source, source_df in mixed.groupby("source", dropna=False):
        epochs = EPOCHS[source if isinstance(source, str) else None]
        assert (source_df["size"] * source_df.copies).sum() == pytest.approx(
            source_df.target.iloc[0], rel=0.02
        )
        assert set(source_df.copies) == {int(epochs), -int(-epochs // 1)}


def test_sample_size_equals_sum_of_inclusion_probabilities(mixed):
    source_df = mixed[mixed.source == "more"]
    is_sampled = source_df.copies == 2
    assert is_sampled.sum() == round(source_df.probability.sum())
    assert (source_df.probability * source_df["size"]).sum() == pytest.approx(
        0.6 * source_df.source_size.iloc[0]
    )
    assert (source_df.probability == 1).any() and is_sampled[
        source_df.probability == 1
    ].all()
    for _, quantile_df in source_df.groupby(
        pd.qcut(source_df.probability, 5), observed=True
    ):
        assert (quantile_df.copies == 2).mean() == pytest.approx(
            quantile_df.probability.mean(), abs=0.04
        )


def test_sampling_depends_on_seed_but_not_on_query_plan(corpus, mixed, as_if_huge):
    docs, targets = corpus

    def get_copy_counts(seed):
        return (
            Mixture(docs.repartition(7), targets, seed=seed)
            .with_copies(docs)
            .sort("doc_id")
            .toPandas()
            .copies
        )

    assert get_copy_counts(42).equals(mixed.copies) and not get_copy_counts(43).equals(
        mixed.copies
    )


def test_repeat_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "w " * 200_000),
        (2, "a", None),
        (3, "a", " "),
        (4, "b", "x"),
    ]
    docs = make_dataframe(spark, rows, "doc_id long, source string, text string")
    mixture = Mixture(
        docs.withColumn("size", word_count("text")),
        make_dataframe(spark, [("a", 200_004, 400_008.0)], TARGET_SCHEMA),
    )
    mixed_df = mixture.repeat(docs, word_count("text"))
    assert sort_rows(mixed_df.select("doc_id", "copy").collect()) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (None, 1),
        (None, 2),
    ]
    assert mixed_df.columns == [*docs.columns, "copy"] and preserves_extra_columns(
        mixed_df
    )


def test_handles_empty_input(spark):
    docs = make_dataframe(spark, [], DOC_SIZE_SCHEMA)
    targets = mixing.allocate_source_targets(
        mixing.assign_round_robin_weights(mixing.source_sizes(docs), [1]), 1.5, 2
    )
    assert Mixture(docs, targets).with_copies(docs).isEmpty()
