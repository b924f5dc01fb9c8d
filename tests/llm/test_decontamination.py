from __future__ import annotations

from unittest import mock

import pytest

from hourcast.llm import decontamination
from tests.llm import brute_force
from tests.llm.support import (
    make_dataframe,
    sort_rows,
    preserves_extra_columns,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "one two three four five six seven eight nine ten eleven twelve"


def _collect_overlaps(spark, docs, benchmark):
    overlap_df = decontamination.with_overlap(
        make_dataframe(spark, docs), make_dataframe(spark, benchmark, BENCHMARK_SCHEMA)
    )
    return sort_rows(
        overlap_df.select(
            "doc_id", "overlap.n_words", "overlap.n_hit", "overlap.item_ids"
        ).collect()
    )


def test_overlap_requires_ten_consecutive_words(spark):
    words = QUESTION.split()
    docs = [
        (1, "So: " + ",\n".join(words[1:]).upper()),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
        (4, None),
    ]
    docs = make_dataframe(spark, docs)
    benchmark = make_dataframe(spark, [(7, QUESTION)], BENCHMARK_SCHEMA)
    overlap = (
        decontamination.with_overlap(docs, benchmark)
        .filter("doc_id = 1")
        .first()
        .overlap
    )
    assert tuple(overlap) == (12, 11, [(1, 12)], ["7"], 11)
    cleaned_df = decontamination.decontaminate(docs, benchmark)
    assert sorted(row.doc_id for row in cleaned_df.collect()) == [2, 3, 4]
    assert cleaned_df.columns == docs.columns and preserves_extra_columns(cleaned_df)


@pytest.mark.parametrize(
    "block_bytes", [10**6, 700], ids=["one block", "several blocks"]
)
def test_edge_cases_match_brute_force(spark, block_bytes):
    texts = [generate_text(seed, 30) for seed in range(8)]
    benchmark = [
        *enumerate(texts),
        (10, texts[2]),
        (2, QUESTION),
        (None, "no id here"),
        (11, "Été chaud"),
        (12, "a " * 40),
    ]
    benchmark += [
        (13, None),
        (14, ""),
        (15, "?!"),
        (16, "solo"),
        (17, f"{texts[0][-90:]} {texts[1][:90]}"),
        benchmark[3],
    ]
    doc_texts = [
        f"{generate_text(-n, 20)} {text[n * 9 :]} {generate_text(n + 50, 3)}"
        for n, text in enumerate(texts, 1)
    ]
    doc_texts += [
        " ".join(texts),
        QUESTION,
        "No, id here.",
        "été chaud",
        "Été CHAUD",
        "a " * 9,
        "a " * 5000,
        "solos",
        "Solo",
    ]
    doc_texts += [None, "", "...", generate_text("long", 500_000) + " " + texts[5]]
    docs = [*enumerate(doc_texts), (0, doc_texts[0]), (None, QUESTION)]
    with mock.patch.object(decontamination, "BLOCK_BYTES", block_bytes):
        assert _collect_overlaps(spark, docs, benchmark) == sort_rows(
            brute_force.compute_overlaps(docs, benchmark)
        )


def test_longest_matches_break_ties_by_smallest_doc_id(spark):
    docs = [
        (5, "x a b c d"),
        (3, "b c x x b c d"),
        (4, "a b"),
        (None, "a b c d e"),
        (9, "c d"),
    ]
    matches_df = decontamination.longest_matches(
        make_dataframe(spark, docs),
        make_dataframe(spark, [(1, "A b c d e")], BENCHMARK_SCHEMA),
    )
    assert sort_rows(matches_df.collect()) == [
        ("1", 0, 4, 5, 1),
        ("1", 1, 3, 3, 4),
        ("1", 2, 2, 3, 5),
        ("1", 3, 1, 3, 6),
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert _collect_overlaps(spark, [(1, QUESTION)], []) == [(1, 12, 0, [])]
    assert _collect_overlaps(spark, [], [(1, QUESTION)]) == []
