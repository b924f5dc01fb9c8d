"""PII detection and redaction tests. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm import pii, pii_examples, pii_patterns
from hourcast.llm.crf import Crf
from tests.llm import brute_force
from tests.llm.support import make_dataframe, preserves_extra_columns, generate_text

EXAMPLE_SCHEMA = f"text string, spans {pii.SPANS_SCHEMA}"
BOUNDS = np.array([0, 1, 1, 6, 9])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(pii_examples.generate_synthetic_examples(spark))


def _make_random_crf(seed: int) -> tuple[Crf, np.ndarray]:
    rng = np.random.default_rng(seed)
    return Crf(rng.normal(size=(6, 3)) * 2, rng.normal(size=(3, 3))), rng.integers(
        6, size=(2, BOUNDS[-1])
    )


def _compute_path_scores(crf: Crf, features: np.ndarray) -> dict[tuple, float]:
    emissions = crf.emissions(features)
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(crf.transitions[pair] for pair in pairwise([0, *path, 0]))
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    crf, features = _make_random_crf(seed)
    path_scores = [
        _compute_path_scores(crf, features[:, start:end])
        for start, end in pairwise(BOUNDS)
        if end > start
    ]
    assert crf.decode(features, BOUNDS).tolist() == [
        label for scores in path_scores for label in max(scores, key=scores.get)
    ]


def test_gradient_matches_finite_differences_of_log_likelihood():
    crf, features = _make_random_crf(0)
    labels = np.random.default_rng(1).integers(3, size=BOUNDS[-1])

    def log_likelihood() -> float:
        sequences = [
            (_compute_path_scores(crf, features[:, a:b]), tuple(labels[a:b]))
            for a, b in pairwise(BOUNDS)
            if b > a
        ]
        return sum(
            scores[path] - np.logaddexp.reduce(list(scores.values()))
            for scores, path in sequences
        )

    for parameters, gradient in zip(
        (crf.weights, crf.transitions), crf.gradient(features, labels, BOUNDS)
    ):
        for index in np.ndindex(parameters.shape):
            baseline = log_likelihood()
            parameters[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a.@-_+ (é٣",
                "x@y.z",
                "1.2.3",
                "255",
                "256",
                "007",
                "+1 555",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
def test_pattern_spans_match_brute_force(parts):
    text = "".join(parts)
    assert sorted(
        pii_patterns.find_pii_spans(text), key=lambda span: span[1]
    ) == brute_force.find_pattern_spans(text)


def test_tags_held_out_sentences_with_high_precision_and_recall(model):
    rng = random.Random("held out")
    texts, spans = zip(
        *(
            pii_examples.generate_example(rng, template)
            for template in pii_examples.PII_TEMPLATES * 30
        )
    )
    expected = {(i, span) for i, text_spans in enumerate(spans) for span in text_spans}
    actual = {
        (i, span)
        for i, text_spans in enumerate(model.tag(list(texts)))
        for span in text_spans
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_no_false_positives_on_prose_headings_or_repeated_words(model):
    texts = [
        generate_text(1, 20_000),
        generate_text(2, 2000).title(),
        generate_text(3, 2000).upper(),
        "at " * 50,
        "Of " * 50,
        "Of. Here we go.",
    ]
    texts += [
        "In 1998 about 1,200 people paid $30.50 for version 2.4.1 of The Great Plan."
    ]
    assert model.tag(texts) == [[]] * len(texts)


def test_redacts_both_crf_and_pattern_matches(spark, model):
    expected = {
        "é😀 ask Dr. Imre Valtonen, or imre@mail.example.org today": "é😀 ask Dr. [name], or [email] today",
        "moved to 41 Larch Avenue and was born on 1984-03-12": "moved to [address] and was born on [birth_date]",
        'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" first': 'set token = "[secret]" first',
        "pay 4111 1111 1111 1111 from 10.0.0.255 not 10.0.0.256": "pay [card] from [ip] not 10.0.0.256",
        "ring +1 (555) 010-9999 or 1.2.3.4@host.example now": "ring [phone] or [email] now",
        "": "",
        None: None,
    }
    tagged_df = model.with_personal_data(
        make_dataframe(spark, [(None, text) for text in expected] * 2)
    )
    rows = tagged_df.select("text", pii.redact()).collect()
    assert (
        dict(rows) == expected
        and len(rows) == 2 * len(expected)
        and preserves_extra_columns(tagged_df)
    )


def test_scans_long_texts_and_tokens_without_truncation(spark, model):
    texts = [
        f"{filler} or mail a@b.example"
        for filler in (
            generate_text(1, 400_000),
            "x" * 10**6,
            "7" * 10**5,
            "1." * 10**4 + "0" * 5000,
        )
    ]
    for row in model.with_personal_data(
        make_dataframe(spark, enumerate(texts))
    ).collect():
        assert tuple(row.personal_data[-1]) == (
            "email",
            len(row.text) - 11,
            len(row.text),
            True,
        )


def test_fit_supports_custom_entity_types(spark):
    rows = [
        (
            f"{generate_text(n, 1)} AB-{n + 1000} é",
            [("badge", len(generate_text(n, 1)) + 1, len(generate_text(n, 1)) + 8)],
        )
        for n in range(60)
    ]
    rows += [(None, None), ("plain words", None), ("odd span", [(None, 0, 3), None])]
    assert pii.fit(make_dataframe(spark, rows, EXAMPLE_SCHEMA), max_examples=50).tag(
        ["see XY-4321 there"]
    ) == [[("badge", 4, 11)]]


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = pii.fit(make_dataframe(spark, [], EXAMPLE_SCHEMA))
    (row,) = untrained_model.with_personal_data(
        make_dataframe(spark, [(1, "Dr. Who a@b.example")])
    ).collect()
    assert [span.kind for span in row.personal_data] == ["email"]
    assert model.with_personal_data(make_dataframe(spark, [])).isEmpty()


def test_redacts_nested_adjacent_and_many_spans(spark):
    nested_spans = [("a", 1, 7), ("b", 2, 3), ("c", 4, 8), ("d", 8, 9)]
    many_spans = [("n", start, start + 4) for start in range(2, 700_000, 7)]
    rows = [
        (1, "😀12345678é", nested_spans),
        (2, "é 1234 " * 100_000, many_spans),
        (3, "all", [("a", 0, 3)]),
        (4, None, []),
    ]
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string, personal_data {pii.SPANS_SCHEMA}"
    )
    actual = dict(docs.select("doc_id", pii.redact()).collect())
    assert actual == {1: "😀[a][d]é", 2: "é [n] " * 100_000, 3: "[a]", 4: None}
