"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. For each bit, a binary naive Bayes classifier over hashed character n-grams separates the
languages with that bit set from the rest. A text is assigned the language whose codeword minimises the loss against
the classifier margins, which corrects a few wrong bits. Each bit is weighted by its classifier's reliability for the
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010). A text is ambiguous if its top two scores are close.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
    median,
    octet_length,
    posexplode,
    shiftrightunsigned,
    sign,
    xxhash64,
)

from hourcast.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    split_batch,
    to_struct_array,
)
from hourcast.llm.columns import unpack_row, pack_row
from hourcast.scratch import discarding_intermediates, materialize
from hourcast.workers import ship_library

UNDETERMINED = "und"
SAMPLE_BYTES = 8 * 1024 * 1024
MAX_LANGUAGES = 256

# A text is ambiguous unless its top language score exceeds the second highest by at least this much.
MIN_SCORE_GAP = 0.3

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Pseudo-count added to a text's letter count when averaging margins, so that short texts get lower confidence.
_NEUTRAL_LETTERS = 10
_TYPICAL_MARGIN = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    `code` and `reliability` have shape (n_languages, n_bits). `weights` has one row per hashed n-gram and one column
    per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def identify(
        self, docs: DataFrame, min_score_gap: float = MIN_SCORE_GAP
    ) -> DataFrame:
        """Add a `language` struct of `code`, `score` (0 to 1) and `ambiguous`, predicted from the full `text` alone.

        The result is an ambiguous `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first. Returns exactly one row per input row.
        """
        return docs.withColumn("language", self._language(docs, min_score_gap))

    def keep_identified(
        self, docs: DataFrame, min_score_gap: float = MIN_SCORE_GAP
    ) -> DataFrame:
        """Keep documents with an unambiguous language and set `lang` to the prediction.

        A model with no languages only drops documents without letters, and leaves `lang` unchanged.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        rows = docs.select(
            pack_row(), self._language(docs, min_score_gap).alias("language")
        )
        return unpack_row(
            rows.filter("NOT language.ambiguous").withColumn(
                "lang", col("language.code")
            ),
            "lang",
        )

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the signed margin per text and classifier, and a mask of texts with letters. Runs on executors."""
        normalized = _NormalizedTexts(texts)
        log_odds = np.zeros((len(texts), self.code.shape[1]))
        for features in normalized.features():
            for bit, weights in enumerate(self.weights.T):
                log_odds[:, bit] += np.add.reduceat(
                    weights[features], normalized.starts
                )
        return (
            log_odds / (normalized.counts + _NEUTRAL_LETTERS)[:, None],
            normalized.counts > 0,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Score each language by the weighted logistic loss of its codeword. Each text's scores sum to 1."""
        pos_weights = self.reliability * (self.code > 0)
        neg_weights = self.reliability * (self.code < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)

    def _language(self, docs: DataFrame, min_score_gap: float) -> Column:
        if not self.languages:
            return expr(
                f"named_struct('code', '{UNDETERMINED}', 'score', 0D, 'ambiguous', true)"
            )
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.StructArray:
            margins, has_letter = model_bc.value.margins(texts)
            scores = model_bc.value.decode(margins) * has_letter[:, None]
            second, best = np.sort(np.pad(scores, ((0, 0), (0, 1))))[:, -2:].T
            codes = np.where(
                has_letter,
                np.array(model_bc.value.languages, object)[scores.argmax(axis=1)],
                UNDETERMINED,
            )
            return to_struct_array(
                code=codes,
                score=best,
                ambiguous=(best - second < min_score_gap) | ~has_letter,
            )

        return map_texts(
            predict, "text", "code string, score double, ambiguous boolean"
        )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one +1/-1 codeword per language.

    Up to five languages use an exhaustive code of all binary splits. Larger sets use about 8 log2(n) balanced splits,
    each chosen greedily from random candidates to best separate the most similar codewords so far.
    """
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(np.resize([1, -1], n_languages), (200, 1))
    code = np.empty((n_languages, 0), np.int64)
    while code.shape[1] < 8 * math.log2(n_languages):
        splits = rng.permuted(balanced_splits, axis=1)
        similarity = np.triu(np.exp(code @ code.T / 2), 1)
        code = np.column_stack(
            [code, splits[((splits @ similarity) * splits).sum(axis=1).argmin()]]
        )
    return code


@discarding_intermediates()
def fit(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns, ignoring rows where either is null.

    Languages with more than `sample_bytes` of text are downsampled to about that size, selecting whole texts by hash.
    The model has a fixed size per bit. Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    rows = labelled.select("text", col("lang").cast("string")).dropna()
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    stats = (
        rows.groupBy("lang")
        .agg(F.sum(octet_length("text")), F.min(sample_key))
        .sort("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang."
        )
    languages = tuple(language for language, _, _ in stats)
    code = build_codewords(len(languages))
    model = LanguageModel(
        languages, code, np.zeros((_FEATURES, code.shape[1])), np.ones(code.shape)
    )
    if len(languages) < 2:
        return model

    label = array_position(lit(list(languages)), col("lang")).cast("int") - 1
    fractions = lit(
        [
            max(sample_bytes / max(n_bytes, 1), min_sample_key)
            for _, n_bytes, min_sample_key in stats
        ]
    )
    sample = materialize(
        rows.filter(sample_key <= get(fractions, label)).select(
            "text", label.alias("label")
        )
    )
    return _calibrate(replace(model, weights=_log_odds(sample, code)), sample)


def _log_odds(sample: DataFrame, code: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio for each bit (set versus unset), weighting languages equally."""
    ship_library()
    partial_counts = sample.mapInArrow(
        _count_features, "label int, feature int, n long"
    )
    counts = (
        partial_counts.groupBy("label", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.zeros((len(code), _FEATURES))
    frequencies[counts["label"].to_numpy(), counts["feature"].to_numpy()] = counts[
        "n"
    ].to_numpy()
    frequencies[:, 0] = 0
    frequencies /= frequencies.sum(axis=1, keepdims=True).clip(min=1)

    def log_frequency(mask: np.ndarray) -> np.ndarray:
        return np.log((mask / mask.sum(axis=0)).T @ frequencies + 1 / _FEATURES)

    return (log_frequency(code > 0) - log_frequency(code < 0)).astype(np.float32).T


def _count_features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            texts, counts = batch["text"].filter(labels == label), np.zeros(
                _FEATURES, np.int64
            )
            for part in split_batch(texts):
                counts += sum(
                    np.bincount(hashes, minlength=_FEATURES)
                    for hashes in _NormalizedTexts(texts[part]).features()
                )
            features = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "label": np.full_like(features, label),
                    "feature": features,
                    "n": counts[features],
                }
            )


def _calibrate(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Rescale all classifiers to a common margin and estimate their reliability from per-language accuracy."""
    model_bc = sample.sparkSession.sparkContext.broadcast(model)
    n_bits = model.code.shape[1]

    def compute_margins(texts: pa.Array) -> pa.StructArray:
        margins, has_letter = model_bc.value.margins(texts)
        return to_struct_array(
            margins=to_list_array(
                sizes_to_offsets(has_letter * n_bits), margins[has_letter].ravel()
            )
        )

    scored = sample.select(
        "label",
        map_texts(compute_margins, "text", "margins array<double>").alias("measured"),
    )
    margins = scored.select(
        "label", posexplode("measured.margins").alias("bit", "margin")
    )
    abs_margins = np.zeros(model.code.shape)
    accuracy = np.full(model.code.shape, 0.5)
    summary = margins.groupBy("label", "bit").agg(
        median(F.round("margin", 3)), avg(sign("margin"))
    )
    for label, bit, median_margin, mean_sign in summary.collect():
        abs_margins[label, bit], accuracy[label, bit] = (
            abs(median_margin),
            (1 + mean_sign * model.code[label, bit]) / 2,
        )
    scale = (_TYPICAL_MARGIN / abs_margins.mean(axis=0).clip(min=1e-3)).astype(
        np.float32
    )
    reliability = accuracy.clip(min=1e-3)
    return replace(
        model,
        weights=model.weights * scale,
        reliability=reliability / reliability.mean(axis=1)[:, None],
    )


class _NormalizedTexts:
    """Texts as a flat array of code points, with letters and combining marks lowercased and everything else zeroed.

    Each text is prefixed with a zero, which also terminates the last word of the previous text.
    """

    def __init__(self, texts: pa.Array):
        decoded = [
            " " + (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        codepoints = np.frombuffer(
            "".join(decoded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        lowercase = np.zeros(codepoints.max() + 1, np.uint32)
        is_letter = np.zeros(codepoints.max() + 1, bool)
        for cp in np.flatnonzero(np.bincount(codepoints)):
            category = unicodedata.category(chr(cp))[0]
            lowercase[cp], is_letter[cp] = (
                ord(chr(cp).lower()[0]) * (category in "LM"),
                category == "L",
            )
        self._points = lowercase[codepoints]
        self.starts = sizes_to_offsets([len(text) for text in decoded])[:-1]
        self.counts = np.add.reduceat(is_letter[codepoints], self.starts)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the n-gram hash at each position, as one array per n-gram length.

        The hash is 0 unless the n-gram lies within a single word and its boundary characters.
        """
        padded = np.pad(self._points, (0, _MAX_NGRAM_LENGTH))
        shifted = [
            padded[offset : offset + len(self._points)]
            for offset in range(_MAX_NGRAM_LENGTH)
        ]
        hashes = np.zeros_like(self._points)
        for length, codepoints in enumerate(shifted, start=1):
            hashes = (hashes ^ (codepoints + np.uint32(1))) * _HASH_MULTIPLIER
            if length <= 2:
                valid = reduce(np.logical_or, shifted[:length], False)
            else:
                valid = reduce(np.logical_and, shifted[1 : length - 1], True)
            yield ((hashes >> np.uint32(32 - _FEATURE_BITS)) * valid).astype(np.intp)
