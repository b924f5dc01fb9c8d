"""Language identification tests. Each language is synthetic, with words built from its own small syllable set."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hourcast.llm import language_id
from hourcast.llm.language_id import LanguageModel, build_codewords
from tests.llm.support import make_dataframe, preserves_extra_columns, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = [consonant + vowel for consonant in "bdklmnrstж" for vowel in "aeiouä"]


def _generate_language_text(language: int, seed: object, n_words: int = 40) -> str:
    return generate_text(
        (language, seed), n_words, random.Random(language).sample(SYLLABLES, 14)
    )


def _make_corpus(spark, n_languages: int, seeds: range):
    return make_dataframe(
        spark,
        [
            (n, _generate_language_text(lang, n), f"l{lang}")
            for lang in range(n_languages)
            for n in seeds
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = make_dataframe(
        spark,
        [(1, None, "l0"), (2, "", "l1"), (3, "unlabelled", None)],
        LABELLED_SCHEMA,
    )
    return language_id.fit(_make_corpus(spark, 4, range(30)).union(invalid_df))


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 40])
def test_decoding_corrects_bit_errors_below_half_the_min_hamming_distance(n_languages):
    codewords = build_codewords(n_languages)
    min_distance = min(
        (left != right).sum()
        for i, left in enumerate(codewords)
        for right in codewords[:i]
    )
    assert (
        min_distance >= codewords.shape[1] / 3
        and (abs(codewords.sum(axis=0)) < n_languages).all()
    )
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    scores = LanguageModel((), codewords, np.empty(0), np.ones(codewords.shape)).decode(
        margins
    )
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -2.0]])
    assert (
        LanguageModel((), codewords, np.empty(0), np.array([[1.5, 0.5], [1, 1]]))
        .decode(margins)
        .argmax()
        == 0
    )
    assert (
        LanguageModel((), codewords, np.empty(0), np.array([[0.5, 1.5], [1, 1]]))
        .decode(margins)
        .argmax()
        == 1
    )


@pytest.mark.parametrize("n_languages", [2, 12])
def test_model_fitted_on_bounded_sample_identifies_held_out_texts(spark, n_languages):
    fitted_model = language_id.fit(
        _make_corpus(spark, n_languages, range(60)), sample_bytes=6000
    )
    rows = fitted_model.identify(
        _make_corpus(spark, n_languages, range(100, 120))
    ).collect()
    assert sum(
        row.language.code == row.lang and not row.language.ambiguous for row in rows
    ) >= 0.98 * len(rows)


def test_identify_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ?! \N{COMBINING ACUTE ACCENT}",
        "漢字かな交じり文" * 9,
        _generate_language_text(1, "loud").upper(),
    ]
    texts += [
        f"{_generate_language_text(0, 'start', 2000)} {_generate_language_text(2, 'rest', 400_000)}"
    ]
    predictions = [
        row.language
        for row in model.identify(make_dataframe(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    ]
    assert [tuple(language) for language in predictions[:3]] == [("und", 0, True)] * 3
    assert predictions[3].code in model.languages and predictions[3].ambiguous
    assert [(language.code, language.ambiguous) for language in predictions[4:]] == [
        ("l1", False),
        ("l2", False),
    ]
    assert all(0 <= language.score <= 1 for language in predictions)


def test_mixed_language_text_scores_lower_and_margins_are_independent_of_batching(
    model,
):
    texts = [
        _generate_language_text(0, 1, 400),
        f"{_generate_language_text(0, 1, 200)} {_generate_language_text(3, 1, 200)}",
        "ka",
        None,
        "bo",
    ]
    batch_margins, _ = model.margins(pa.array(texts))
    individual_margins = [
        model.margins(pa.array([text], pa.string()))[0][0] for text in texts
    ]
    np.testing.assert_allclose(batch_margins, individual_margins, rtol=1e-5)
    monolingual_score, mixed_score = model.decode(batch_margins).max(axis=1)[:2]
    assert monolingual_score > 0.99 and mixed_score < 0.8


def test_keep_identified_relabels_and_preserves_duplicate_rows(spark, model):
    rows = [
        (1, _generate_language_text(1, "x"), "l0"),
        (1, _generate_language_text(1, "x"), "l0"),
        (None, _generate_language_text(2, "x"), None),
        (3, "42", "l0"),
    ]
    filtered_df = model.keep_identified(make_dataframe(spark, rows, LABELLED_SCHEMA))
    assert sorted(row.lang for row in filtered_df.collect()) == [
        "l1",
        "l1",
        "l2",
    ] and preserves_extra_columns(filtered_df)


def test_handles_single_language_no_labels_and_empty_input(spark, model):
    docs = make_dataframe(spark, [(1, "word", None), (2, "42", None)], LABELLED_SCHEMA)
    monolingual_model = language_id.fit(_make_corpus(spark, 1, range(3)))
    empty_model = language_id.fit(docs)
    assert [
        tuple(row.language)
        for row in monolingual_model.identify(docs).sort("doc_id").collect()
    ] == [("l0", 1, False), ("und", 0, True)]
    assert {row.language.code for row in empty_model.identify(docs).collect()} == {
        "und"
    }
    assert [row.doc_id for row in empty_model.keep_identified(docs).collect()] == [1]
    assert model.identify(make_dataframe(spark, [])).isEmpty()
