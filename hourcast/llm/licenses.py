"""Detect licenses in documents, matching all notice phrases and SPDX tags in a single Aho-Corasick pass.

Matching runs on tokenized text, so phrases are found across line breaks, comment markers and punctuation. The value
after a tag is read from the raw text and evaluated as a license expression. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourcast.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    sizes_to_offsets,
    to_list_array,
    map_texts,
    segment_indices,
)
from hourcast.llm.license_expressions import (
    RESTRICTIVENESS_BY_FAMILY,
    UNKNOWN_FAMILY,
    Evaluation,
    Restrictiveness,
    evaluate,
)

TAG = "spdx license identifier"

# Phrases from the names and standard notices of common licenses, mapped to their license family.
NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "free and unencumbered software released into the public domain": "unlicense",
    "dedicated to the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "creative commons attribution": "cc-by",
    "creativecommons org licenses by": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creativecommons org licenses by sa": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creativecommons org licenses by nc": "cc-by-nc",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creativecommons org licenses by nd": "cc-by-nd",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "proprietary",
}

# Confidence that a finding declares the document's own license. A notice phrase may only be a mention.
_CONFIDENCE = {"tag": 1.0, "notice": 0.7, "malformed_tag": 0.3}

# Match only operands joined by operators, since a copyright notice or comment terminator may follow the expression.
_OPERAND = r"[( \t]*(?:[a-z0-9]+(?:[.:-]+[a-z0-9]+)*+\+?)?[) \t]*"
_EXPRESSION = re.compile(
    rf"[ \t]*:({_OPERAND}(?:(?:and|or|with)(?![\w-]){_OPERAND})*+)".encode(),
    re.IGNORECASE,
)

_FINDING = "struct<kind: string, phrase: string, word: long, labels: array<string>, terms: string>"
_FIELDS = f"n_words long, findings array<{_FINDING}>, labels array<string>, terms string, score double"


def with_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add a `licenses` struct column with the license detection results. `notices` maps phrases to labels.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The struct contains:

    - `n_words`: the word count.
    - `findings`: one entry per phrase or tag occurrence, in text order, with its `kind`, `phrase`, zero-based starting
      `word` index, `labels` and `terms`.
    - `labels`: all distinct labels, sorted.
    - `terms`: the document's overall restrictiveness.
    - `score`: the confidence, from 0 to 1.

    The highest-confidence findings set the score, and the most restrictive of them sets the terms. A phrase nested in
    a longer match is reported but does not affect the terms. An expression ends at the end of the line, at the next
    tag, or where unrelated text begins. Malformed expressions are labelled `other`.

    Each row is processed independently on its full text, so null or duplicate ids have no effect. Null or empty text
    yields no findings, null terms and a score of 0. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "licenses", map_texts(_LicenseScanner(notices).scan, "text", _FIELDS)
    )


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        labels = {**notices, TAG: None}
        tokens = TokenizedBatch(pa.array(list(labels)), NOT_ALPHANUMERIC)
        for (phrase, label), key, n_words in zip(
            labels.items(), _to_normalized_texts(tokens), tokens.counts.tolist()
        ):
            if n_words:
                self._automaton.add_word(key, (phrase, label, n_words))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[dict]:
        tokens = TokenizedBatch(texts, NOT_ALPHANUMERIC)
        space_offsets = sizes_to_offsets(tokens.ends - tokens.starts + 1)
        return [
            _summarize_findings(
                tokens.counts[doc_idx],
                list(self._findings(tokens, space_offsets, doc_idx, normalized_text)),
            )
            for doc_idx, normalized_text in enumerate(_to_normalized_texts(tokens))
        ]

    def _findings(
        self,
        tokens: TokenizedBatch,
        space_offsets: np.ndarray,
        doc_idx: int,
        normalized_text: str,
    ) -> Iterator[dict]:
        """Yield findings in reverse order, so each expression can stop at the next tag and no text is parsed twice."""
        first_token = tokens.bounds[doc_idx]
        parse_end = tokens.texts.bounds[doc_idx + 1]
        for match_end, (phrase, label, n_words) in reversed(
            list(self._automaton.iter(normalized_text))
        ):
            next_token = segment_indices(
                space_offsets, space_offsets[first_token] + match_end
            )
            if label is not None:
                kind = "notice"
                evaluation = Evaluation(
                    frozenset([label]),
                    RESTRICTIVENESS_BY_FAMILY.get(label, Restrictiveness.UNKNOWN),
                )
            elif expression_match := _EXPRESSION.match(
                tokens.texts.data, tokens.ends[next_token - 1], parse_end
            ):
                kind, evaluation = _parse_spdx_tag(expression_match[1].decode())
                parse_end = tokens.starts[next_token - n_words]
            else:
                continue
            span = {
                "word": next_token - n_words - first_token,
                "end": next_token - first_token,
            }
            yield {
                "kind": kind,
                "phrase": phrase,
                **span,
                "labels": sorted(evaluation.families),
                "terms": evaluation.terms,
            }


def _to_normalized_texts(tokens: TokenizedBatch) -> list[str]:
    """Join and pad each text's lowercased tokens with single spaces. Latin-1 keeps one character per byte."""
    joined = pc.binary_join(to_list_array(tokens.bounds, tokens.lowered), b" ")
    return [f" {text.decode('latin-1')} " for text in joined.to_pylist()]


def _parse_spdx_tag(expression: str) -> tuple[str, Evaluation]:
    try:
        return "tag", evaluate(expression)
    except ValueError:
        return "malformed_tag", Evaluation(
            frozenset([UNKNOWN_FAMILY]), Restrictiveness.UNKNOWN
        )


def _summarize_findings(n_words: int, findings: list[dict]) -> dict:
    findings.sort(key=lambda finding: (finding["word"], -finding["end"]))
    candidates, max_end = [], 0
    for finding in findings:
        if finding["end"] > max_end:
            candidates.append((_CONFIDENCE[finding["kind"]], finding["terms"]))
            max_end = finding["end"]
    score, terms = max(candidates, default=(0.0, None))
    return {
        "n_words": n_words,
        "findings": [
            finding | {"terms": finding["terms"].name.lower()} for finding in findings
        ],
        "labels": sorted(
            {label for finding in findings for label in finding["labels"]}
        ),
        "terms": None if terms is None else terms.name.lower(),
        "score": score,
    }
