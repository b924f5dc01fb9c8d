"""Detect and redact PII using regexes and a conditional random field (CRF) over word shapes.

Regexes match PII with a fixed format. The CRF adds entities that can only be identified by shape and context, such as
a name after a title, a street address, or a key after `token =`. Its only lexical features are a short list of cue
words, so it trains on a small labelled dataset and generalizes to any vocabulary. Documents are tagged within their
input partitions, with no shuffle.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_size,
    col,
    concat,
    element_at,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from hourcast.functions.values import let
from hourcast.llm import pii_patterns
from hourcast.llm.batches import (
    WHITE_SPACE,
    TokenizedBatch,
    map_texts,
    segment_indices,
    concat_ranges,
    run_start_mask,
)
from hourcast.llm.crf import Crf

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
MAX_EXAMPLES = 5000

# Cue words that introduce PII or are part of it. Words on the same line share one feature.
CUES = (
    "mr mrs ms miss dr prof herr frau mme madame monsieur sra señor señora",
    "dear regards sincerely signed attn",
    "name named surname nom nombre",
    "street road avenue lane drive boulevard rd ave",
    "born birth birthday dob geboren nacimiento",
    "january february march april may june july august september october november december",
    "phone tel telephone mobile fax call telefon téléphone teléfono",
    "account iban ssn passport card konto compte cuenta",
    "password passwd secret token key apikey api_key secret_key access_token bearer",
    "commit checksum hash sha256 md5 isbn version order",
    "dot",
    "com org net edu",
)

_CUE_WORDS = pa.array([word for line in CUES for word in line.split()])
_CUE_OF_WORD = np.array(
    [cue_id for cue_id, line in enumerate(CUES, start=1) for _ in line.split()] + [0],
    np.uint8,
)

# Byte classes for word shape features. All other punctuation forms one extra class, and non-ASCII counts as lowercase.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "-/",
    ".",
    "@_",
    "()[]+",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
        len(_BYTE_KINDS) * (byte < 128),
    )
    for byte in range(256)
)
_BIT_OF_BYTE = bytes(1 << kind for kind in _KIND_OF_BYTE)
_DIGIT = _BYTE_KINDS.index(string.digits)
_SIZE_CLASS = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 12, 20], np.arange(21), side="right"
).astype(np.uint8)

# Relative token offsets at which each attribute is used as a feature. Attribute values are below `_PADDING_VALUE`.
_CONTEXT_RADIUS = 3
_FEATURE_TEMPLATES = {
    "kinds": (-1, 0, 1),
    "edges": (-1, 0, 1),
    "sizes": (0,),
    "digits": (-1, 1),
    "cue": range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1),
}
_PADDING_VALUE = 256
_N_FEATURES = sum(map(len, _FEATURE_TEMPLATES.values())) * (_PADDING_VALUE + 1)


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF tagger for PII. Label `i` maps to `kinds[i - 1]`, and label 0 means no PII."""

    kinds: tuple[str, ...]
    crf: Crf

    def with_personal_data(self, docs: DataFrame) -> DataFrame:
        """Add `personal_data`, an array of PII spans with `kind`, `start`, `end` and `by_pattern`.

        Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in `pii_patterns.KINDS`
        order, with CRF spans last. All regex matches are kept; CRF spans contained in a regex match are dropped.

        Each row is processed independently on its full text, so null or duplicate ids have no effect. Null or empty
        text yields no spans. Empty input returns an empty DataFrame.
        """
        schema = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
        return docs.withColumn(
            "personal_data", map_texts(self._find, "text", schema)["spans"]
        )

    def _find(self, column: pa.Array) -> list[dict]:
        texts = [
            (text or b"").decode(errors="replace")
            for text in column.cast(pa.large_binary()).to_pylist()
        ]
        return [
            {"spans": _merge_with_regex_spans(text, crf_spans)}
            for text, crf_spans in zip(texts, self.tag(texts))
        ]

    def tag(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Return (kind, start, end) spans per text, merging adjacent tokens with the same label. Runs on executors."""
        tokens = TokenizedBatch(pa.array(texts, pa.large_string()), WHITE_SPACE)
        labels = self.crf.decode(_features(tokens), tokens.bounds)
        is_run_start = np.append(run_start_mask(labels), True)
        is_run_start[tokens.bounds] = True
        first_tokens = np.flatnonzero(is_run_start[:-1] & (labels > 0))
        last_tokens = np.flatnonzero(is_run_start[1:] & (labels > 0))
        doc_indices = segment_indices(tokens.bounds, first_tokens)
        starts, ends = _to_code_point_offsets(
            tokens, doc_indices, tokens.starts[first_tokens], tokens.ends[last_tokens]
        )
        spans = [[] for _ in texts]
        for doc_idx, label, start, end in zip(
            doc_indices, labels[first_tokens], starts.tolist(), ends.tolist()
        ):
            spans[doc_idx].append(
                (
                    self.kinds[label - 1],
                    *_trim_span_punctuation(texts[doc_idx], start, end),
                )
            )
        return spans


def fit(labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Train a PII model on short examples with `text` and `spans` (`SPANS_SCHEMA`, with code point offsets).

    At most `max_examples` rows are selected by hash and collected to the driver. Each token is labelled with the kind
    of a span it overlaps. Null texts and spans with a null field are ignored. With no examples, the model returns only
    regex matches.
    """
    examples = labelled_docs.select("text", col("spans").cast(SPANS_SCHEMA)).dropna(
        subset="text"
    )
    table = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    tokens = TokenizedBatch(table["text"], WHITE_SPACE)
    span_lists = table["spans"].combine_chunks()
    spans = pa.table(
        [*span_lists.flatten().flatten(), span_lists.value_parent_indices()],
        ["kind", "start", "end", "doc"],
    )
    spans = spans.drop_null().to_pylist()
    kinds = tuple(sorted({span["kind"] for span in spans}))

    starts, ends = _to_code_point_offsets(
        tokens,
        np.repeat(np.arange(table.num_rows), tokens.counts),
        tokens.starts,
        tokens.ends,
    )
    labels = np.zeros(len(starts), np.int64)
    for span in spans:
        doc_slice = slice(tokens.bounds[span["doc"]], tokens.bounds[span["doc"] + 1])
        labels[doc_slice][
            (starts[doc_slice] < span["end"]) & (ends[doc_slice] > span["start"])
        ] = (kinds.index(span["kind"]) + 1)
    return PiiModel(
        kinds,
        Crf.fit(
            _features(tokens), labels, tokens.bounds, (_N_FEATURES, len(kinds) + 1)
        ),
    )


def redact(
    text_col: Column | str = "text", spans_col: Column | str = "personal_data"
) -> Column:
    """Replace each PII span in the text with `[kind]`. Overlapping spans are merged and use the first span's kind.

    The text is split into characters once, because `substring` would rescan it from the start for every span.
    """
    # A span overlaps none of the n preceding spans if it starts at or after the n-th smallest end offset.
    sorted_ends = array_prepend(
        sort_array(transform(spans_col, lambda span: span["end"])), 0
    )

    def replace_spans(chars: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        def build_segment(span: Column, n: Column) -> Column:
            placeholder = concat(lit("["), span["kind"], lit("]"))
            return when(
                span["start"] >= ends[n],
                concat(slice_text(ends[n], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(ends, -1), size(chars))
        return concat(array_join(transform(spans_col, build_segment), ""), suffix)

    def redact_if_needed(text: Column) -> Column:
        redacted = let(
            split(text, ""),
            lambda chars: let(sorted_ends, lambda ends: replace_spans(chars, ends)),
        )
        return when(array_size(spans_col) == 0, text).otherwise(redacted)

    return let(text_col, redact_if_needed)


def _features(tokens: TokenizedBatch) -> np.ndarray:
    """Return a matrix of feature ids, with one row per (attribute, offset) template and one column per token."""
    padded_indices = concat_ranges(
        tokens.bounds[:-1] + _CONTEXT_RADIUS * np.arange(1, len(tokens.bounds)),
        tokens.counts,
    )
    rows = []
    for name, values in _word_attributes(tokens).items():
        padded = np.full(
            len(values) + _CONTEXT_RADIUS * len(tokens.bounds),
            _PADDING_VALUE,
            np.uint16,
        )
        padded[padded_indices] = values
        for offset in _FEATURE_TEMPLATES[name]:
            rows.append(
                padded[padded_indices + offset]
                + np.uint16(len(rows) * (_PADDING_VALUE + 1))
            )
    return np.stack(rows)


def _word_attributes(tokens: TokenizedBatch) -> dict[str, np.ndarray]:
    """Compute each token's byte class bitmask, first and last byte classes, length and digit buckets, and cue id."""
    byte_classes = np.frombuffer(tokens.texts.data.translate(_KIND_OF_BYTE), np.uint8)
    class_bits = np.frombuffer(
        tokens.texts.data.translate(_BIT_OF_BYTE, WHITE_SPACE), np.uint8
    )
    lengths = tokens.ends - tokens.starts
    digit_counts = np.bincount(
        segment_indices(tokens.starts, np.flatnonzero(byte_classes == _DIGIT)),
        minlength=len(lengths),
    )
    length_bucket, digit_bucket = _SIZE_CLASS.take([lengths, digit_counts], mode="clip")
    trimmed = pc.ascii_trim(tokens.lowered.view(pa.string()), string.punctuation)
    return {
        "kinds": np.bitwise_or.reduceat(class_bits, np.cumsum(lengths) - lengths),
        "edges": byte_classes[tokens.starts] * np.uint8(8)
        + byte_classes[tokens.ends - 1],
        "sizes": length_bucket * np.uint8(10) + digit_bucket,
        "digits": digit_bucket,
        "cue": _CUE_OF_WORD[pc.index_in(trimmed, _CUE_WORDS).fill_null(-1).to_numpy()],
    }


def _to_code_point_offsets(
    tokens: TokenizedBatch, doc_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert batch-relative byte offsets to document-relative code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(tokens.texts.data, np.uint8) >> 6 == 2)
    doc_starts, *char_offsets = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (tokens.texts.bounds[doc_indices], *byte_offsets)
    )
    return [offsets - doc_starts for offsets in char_offsets]


def _trim_span_punctuation(text: str, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to exclude leading quotes and brackets, and trailing punctuation."""
    trimmed = text[start:end].rstrip(string.punctuation) or text[start:end]
    return start + len(trimmed) - len(trimmed.lstrip("\"'<[{") or trimmed), start + len(
        trimmed
    )


def _merge_with_regex_spans(
    text: str, crf_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    regex_spans = sorted(pii_patterns.find_pii_spans(text), key=lambda span: span[1])
    starts = [start for _, start, _ in regex_spans]
    max_ends = list(accumulate((end for _, _, end in regex_spans), max, initial=0))
    extra_spans = [
        (kind, start, end, False)
        for kind, start, end in crf_spans
        if end > max_ends[bisect_right(starts, start)]
    ]
    return sorted(
        [*((*span, True) for span in regex_spans), *extra_spans],
        key=lambda span: span[1],
    )
