"""License detection tests. The notices and SPDX tags below are synthetic test data and do not license anything."""

from __future__ import annotations

import random

import pytest

from hourcast.llm.license_expressions import Restrictiveness, evaluate, to_postfix
from hourcast.llm.licenses import NOTICES, with_licenses
from tests.llm import brute_force
from tests.llm.support import make_dataframe, preserves_extra_columns, generate_text

SPDX_TAG = "SPDX-License-Identifier"


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d or e") == "a b c d with and or e or".split()
    assert to_postfix("(a OR b)AND(c)") == "a b or c and".split()


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only", Restrictiveness.PERMISSIVE),
        ("MIT AND GPL-2.0+", Restrictiveness.COPYLEFT),
        ("CC0-1.0 OR MIT AND GPL-2.0", Restrictiveness.PUBLIC_DOMAIN),
        ("(CC0-1.0 OR MIT) AND LGPL-2.1", Restrictiveness.WEAK_COPYLEFT),
        ("GPL-2.0 WITH Classpath-exception-2.0", Restrictiveness.WEAK_COPYLEFT),
        ("GPL-2.0 WITH Unheard-of-exception", Restrictiveness.COPYLEFT),
        ("CC-BY-NC-SA-4.0", Restrictiveness.RESTRICTED),
        ("MITNFA AND LicenseRef-Ours", Restrictiveness.UNKNOWN),
        ("GPL-2.0 AND LicenseRef-Ours", Restrictiveness.UNKNOWN),
        ("CC-BY-NC-4.0 AND LicenseRef-Ours", Restrictiveness.RESTRICTED),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000,
            Restrictiveness.PERMISSIVE,
            id="deep brackets",
        ),
    ],
)
def test_evaluate_returns_least_restrictive_terms_that_satisfy_expression(
    expression, terms
):
    assert evaluate(expression).terms == terms


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "MIT OR",
        "OR MIT",
        "MIT ISC",
        "(MIT",
        "MIT)",
        "()",
        "(a OR b) WITH c",
        "a WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_with_licenses_adds_labels_terms_and_score(spark):
    expected = {
        "Under the MIT\n * License.": (["mit"], "permissive", 0.7),
        "submit license, MIT licenses, MITé license": ([], None, 0),
        "GNU Lesser General Public License": (["gpl", "lgpl"], "weak_copyleft", 0.7),
        "Apache License. All rights reserved": (
            ["apache", "proprietary"],
            "restricted",
            0.7,
        ),
        f"é All rights reserved.\n/* {SPDX_TAG}: (MIT OR GPL-2.0) */": (
            ["gpl", "mit", "proprietary"],
            "permissive",
            1,
        ),
        f"<!-- {SPDX_TAG}: ISC -->\n# {SPDX_TAG}: MPL-2.0\r\nAND more": (
            ["isc", "mpl"],
            "weak_copyleft",
            1,
        ),
        f"{SPDX_TAG}: MIT AND": (["other"], "unknown", 0.3),
        f"add an {SPDX_TAG}": ([], None, 0),
        ": MIT": ([], None, 0),
        "": ([], None, 0),
        None: ([], None, 0),
    }
    licenses_df = with_licenses(
        make_dataframe(spark, [(None, text) for text in expected] * 2)
    )
    rows = licenses_df.select(
        "text", "licenses.labels", "licenses.terms", "licenses.score"
    ).collect()
    assert {text: tuple(rest) for text, *rest in rows} == expected
    assert len(rows) == 2 * len(expected) and preserves_extra_columns(licenses_df)


def test_finds_all_occurrences_of_notice_phrases(spark):
    rng = random.Random(6)
    fragments = [
        *"MIT mit license License apache general public lesser cc by nc sa é".split(),
        "general public license",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", ",\n", "_", ""])
            for _ in range(300)
        )
        for _ in range(20)
    ]
    texts.append(generate_text(1, 400_000) + " MIT license")
    for row in with_licenses(make_dataframe(spark, enumerate(texts))).collect():
        words = [word.decode() for word in brute_force.words(row.text)]
        starts = [start for start, word in enumerate(words) if word in fragments]
        expected = [
            (start, phrase)
            for start in starts
            for phrase in NOTICES
            if f"{' '.join(words[start : start + 5])} ".startswith(f"{phrase} ")
        ]
        assert expected and sorted(
            (match.word, match.phrase) for match in row.licenses.findings
        ) == sorted(expected)
        assert row.licenses.n_words == len(words)


def test_handles_custom_notices_and_empty_input(spark):
    (row,) = with_licenses(
        make_dataframe(spark, [(1, "For internal use, only.")]),
        {"Internal use only": "internal"},
    ).collect()
    assert (row.licenses.labels, row.licenses.terms) == (["internal"], "unknown")
    assert with_licenses(make_dataframe(spark, [])).isEmpty()


def test_detects_creative_commons_conditions_across_spelling_variants(spark):
    expected = {
        "Creative Commons Attribution 4.0 International": "permissive",
        "https://creativecommons.org/licenses/by/4.0/": "permissive",
        "Creative Commons Attribution-Share Alike 3.0 Unported": "copyleft",
        "https://creativecommons.org/licenses/by-sa/3.0/": "copyleft",
        "Creative Commons Attribution-NoDerivs 3.0": "restricted",
        "Creative Commons Attribution-No Derivative Works 2.5": "restricted",
        "Creative Commons Attribution Non-Commercial License": "restricted",
        "Creative Commons Attribution (https://creativecommons.org/licenses/by-nc-sa/4.0/)": "restricted",
        "https://creativecommons.org/publicdomain/zero/1.0/": "public_domain",
    }
    licenses_df = with_licenses(make_dataframe(spark, list(enumerate(expected))))
    assert dict(licenses_df.select("text", "licenses.terms").collect()) == expected


def test_expression_parsing_continues_after_document_ref(spark):
    docs = make_dataframe(
        spark, [(1, f"{SPDX_TAG}: DocumentRef-tool:LicenseRef-own OR MIT")]
    )
    actual = with_licenses(docs).first().licenses
    assert (actual.labels, actual.terms) == (["mit", "other"], "permissive")


def test_expression_parsing_stops_at_trailing_text_or_next_tag(spark):
    expected = {
        f"{SPDX_TAG}: GPL-3.0-only Copyright (c) Nobody": (["gpl"], "copyleft", 1),
        f"{SPDX_TAG}: (MIT OR ISC)AND(MPL-2.0) originally by Nobody": (
            ["isc", "mit", "mpl"],
            "weak_copyleft",
            1,
        ),
        f"{SPDX_TAG}: MIT. And that is all": (["mit"], "permissive", 1),
        f"{SPDX_TAG}: MIT {SPDX_TAG}: GPL-2.0+": (["gpl", "mit"], "copyleft", 1),
        f"{SPDX_TAG}: CC-BY-ND-4.0 {SPDX_TAG}: LicenseRef-Ours": (
            ["cc-by-nd", "other"],
            "restricted",
            1,
        ),
    }
    licenses_df = with_licenses(make_dataframe(spark, list(enumerate(expected))))
    rows = licenses_df.select(
        "text", "licenses.labels", "licenses.terms", "licenses.score"
    ).collect()
    assert {text: tuple(rest) for text, *rest in rows} == expected


def test_scans_long_line_of_tags_in_single_pass(spark):
    licenses_df = with_licenses(
        make_dataframe(spark, [(1, f"{SPDX_TAG}:MIT OR " * 20_000 + "ISC")])
    )
    assert licenses_df.select("licenses.findings.kind").first()[0] == [
        "malformed_tag"
    ] * 19_999 + ["tag"]
