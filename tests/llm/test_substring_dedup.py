from __future__ import annotations

import random
from unittest import mock

import pytest

from hourcast.llm import batches, substring_dedup
from hourcast.llm.substring_dedup import remove_repeated_passages
from hourcast.session import setting
from tests.llm import brute_force
from tests.llm.support import (
    replace_random_words,
    make_dataframe,
    sort_rows,
    generate_text,
)

PASSAGE = generate_text("passage", 60)


def _run_dedup(spark, docs, min_bytes=50):
    rows = remove_repeated_passages(make_dataframe(spark, docs), min_bytes).collect()
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    )


def _make_edge_case_documents():
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 10)} {PASSAGE[rng.randrange(40) :]} {generate_text(-n, n % 7)}"
        for n in range(1, 30)
    ]
    texts += [replace_random_words(PASSAGE, n, 3) for n in range(10)]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 300,
        "ab" * 200,
        "\0" * 70,
        "\0" * 90,
        "é" * 60,
    ]
    texts += [
        PASSAGE,
        PASSAGE,
        generate_text("twice", 30) * 2,
        generate_text("long", 30_000) + PASSAGE,
        generate_text("long", 20_000),
    ]
    texts += ["".join(rng.choices("ab", weights=(30, 1), k=400)) for _ in range(10)]
    docs = list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))
    return [
        *docs,
        docs[3],
        (None, PASSAGE),
        (None, generate_text("nobody", 30)),
        (-(2**63), PASSAGE[:80]),
        (5, generate_text("nobody", 30)),
    ]


def test_keeps_first_occurrence_and_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = "".join(chr(ord("A") + n) for n in range(50))
    docs = [
        (2, f"<{passage}>"),
        (1, passage),
        (3, f"({passage[:49]})"),
        (4, f"{passage}{passage}!"),
    ]
    assert _run_dedup(spark, docs) == [
        (1, [], passage.encode()),
        (2, [(1, 51)], b"<>"),
        (3, [], f"({passage[:49]})".encode()),
        (4, [(0, 100)], b"!"),
    ]


@pytest.mark.parametrize("min_bytes", [50, 17])
def test_edge_case_documents_match_brute_force(spark, min_bytes):
    docs = _make_edge_case_documents()
    assert _run_dedup(spark, docs, min_bytes) == sort_rows(
        brute_force.remove_duplicate_substrings(docs, min_bytes)
    )


def test_frequent_anchors_small_shards_and_small_batches_do_not_affect_results(spark):
    docs = [doc for doc in _make_edge_case_documents() if len(doc[1] or "") < 10_000]
    with (
        mock.patch.object(substring_dedup, "FREQUENT_ANCHOR", 12),
        mock.patch.object(batches, "SLICE_BYTES", 2000),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 23),
    ):
        assert _run_dedup(spark, docs) == sort_rows(
            brute_force.remove_duplicate_substrings(docs)
        )


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    assert [
        spans
        for _, spans, _ in _run_dedup(
            spark, [(1, PASSAGE), (1, PASSAGE), (1, f"x {PASSAGE}")]
        )
    ] == [[], [], []]


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result = (
        remove_repeated_passages(
            make_dataframe(spark, [(1, f"{PASSAGE}é"), (2, f"{PASSAGE}è!")])
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (bytes(result.kept), result.text) == (
        "è!".encode()[1:],
        "\N{REPLACEMENT CHARACTER}!",
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, docs):
    assert _run_dedup(spark, docs) == [(1, [], b"")] * len(docs)
