"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer is `k` consecutive words. It is a closed syncmer if its first or last s-mer (`s` consecutive words) has the
minimum hash among its s-mers. Selection depends only on the k-mer, so a passage has the same anchors regardless of its
position or of edits around it. About `2 / (k - s + 1)` of all k-mers are selected, and every passage of `2k - s - 1`
words contains at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline_outer,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hourcast.functions.values import let
from hourcast.llm.shards import checkpoint_and_free_shuffle

# Thai, Lao, Myanmar, Khmer, kana and ideographs are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}"
)
_WORD = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# All anchors of a passage share this key (an alignment diagonal). Each partition is bounded by its document's length.
_DIAGONAL_KEY = ("doc_id", "origin_id", "shift")


@dataclass(frozen=True)
class Syncmers:
    """Extracts closed syncmers of `k` words using s-mers of `s` words, ignoring case and whitespace differences.

    A text too short to contain a syncmer gets one anchor covering all its words, so fingerprints are never empty. Null
    text is treated as empty. Long texts are not truncated, and a row's fingerprint depends only on its text.
    """

    k: int = 5
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k.")

    def anchors(self, text: Column | str) -> Column:
        """Return a text's syncmers in order, as structs of `position` (0-based word offset) and a 64-bit `hash`."""
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
        return let(
            transform(words, lambda word: xxhash64(word)), self._anchors_of_words
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the sorted, distinct hashes of a text's syncmers."""
        return sort_array(array_distinct(self.anchors(text)["hash"]))

    def shared_passages(
        self, docs: DataFrame, min_anchors: int = 8, max_gap: int = 50
    ) -> DataFrame:
        """Find passages shared with earlier documents by chaining anchor matches that have the same relative offset.

        Each anchor is joined to its first occurrence in the corpus, so a passage in n documents yields n - 1 rows
        rather than all pairs. Each row has `doc_id`, word offsets `start` and `end` (exclusive), `origin_id` (the
        earlier document), `origin_start` and `n_anchors`. A passage tolerates word substitutions, but ends when the
        next anchor is more than `max_gap` words away. Rows with a null ID are skipped, duplicate rows count once, and
        empty input produces empty output.
        """
        valid_docs = docs.filter("doc_id IS NOT NULL")
        anchors = checkpoint_and_free_shuffle(
            valid_docs.select("doc_id", inline_outer(self.anchors("text")))
        )
        origins = anchors.groupBy("hash").agg(
            F.min(struct("doc_id", "position")).alias("origin"),
            F.max("doc_id").alias("last_id"),
        )
        matches = anchors.join(
            checkpoint_and_free_shuffle(origins.filter("origin.doc_id < last_id")),
            "hash",
        ).filter("origin.doc_id < doc_id")
        shift = expr("origin.position - position").alias("shift")
        aligned_matches = matches.select(
            "doc_id", "position", col("origin.doc_id").alias("origin_id"), shift
        )
        diagonal_window = Window.partitionBy(*_DIAGONAL_KEY).orderBy("position")
        gaps = aligned_matches.withColumn(
            "gap", col("position") - lag("position").over(diagonal_window)
        )
        chained_matches = gaps.withColumn(
            "chain", count_if(col("gap") > max_gap).over(diagonal_window)
        )
        passages = chained_matches.groupBy(*_DIAGONAL_KEY, "chain").agg(
            F.min("position").alias("start"),
            (F.max("position") + self.k).alias("end"),
            count_distinct("position").alias("n_anchors"),
        )
        return passages.filter(col("n_anchors") >= min_anchors).selectExpr(
            "doc_id",
            "start",
            "end",
            "origin_id",
            "start + shift AS origin_start",
            "n_anchors",
        )

    def _anchors_of_words(self, word_hashes: Column) -> Column:
        def get_ngram_starts(length: int) -> Column:
            return sequence(lit(0), size(word_hashes) - length)

        def is_closed_syncmer(smer_hashes: Column, start: Column) -> Column:
            first, *middle, last = _consecutive_elements(
                smer_hashes, start, self.k - self.s + 1
            )
            return least(first, last) <= reduce(least, middle or [first])

        def find_syncmer_starts(smer_hashes: Column) -> Column:
            return F.filter(
                get_ngram_starts(self.k),
                lambda start: is_closed_syncmer(smer_hashes, start),
            )

        def build_anchor(position: Column, *hash_inputs: Column) -> Column:
            return struct(
                position.alias("position"), xxhash64(*hash_inputs).alias("hash")
            )

        def build_anchors(positions: Column) -> Column:
            anchors = transform(
                positions,
                lambda start: build_anchor(
                    start, *_consecutive_elements(word_hashes, start, self.k)
                ),
            )
            return when(array_size(positions) > 0, anchors).otherwise(
                array(build_anchor(lit(0), word_hashes))
            )

        smer_hashes = transform(
            get_ngram_starts(self.s),
            lambda start: xxhash64(*_consecutive_elements(word_hashes, start, self.s)),
        )
        return let(
            when(size(word_hashes) >= self.k, let(smer_hashes, find_syncmer_starts)),
            build_anchors,
        )


def _consecutive_elements(values: Column, start: Column, length: int) -> list[Column]:
    """Return `length` consecutive array elements. Indexing them individually is several times faster than `slice`."""
    return [values[start + offset if offset else start] for offset in range(length)]


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), " ")
