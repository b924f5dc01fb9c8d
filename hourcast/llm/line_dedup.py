"""Remove boilerplate lines that appear on many distinct sites, using only built-in Spark functions.

Raw line frequency is a weak signal because a single site can repeat its own text. Cookie notices and standard footers
are instead identified by their distinct site count, estimated with one HyperLogLog sketch per line. Sketches merge as
partial aggregates, so even a line on every page costs only one small row per task. Only lines with an estimate close
to the threshold are counted exactly. Lines are joined only with materialized tables, which lets adaptive query
execution (AQE) split the skewed partitions caused by very frequent lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from hourcast.functions.values import let
from hourcast.llm.columns import unpack_row, pack_row
from hourcast.llm.shards import checkpoint_and_free_shuffle

MIN_SITES = 10

# A sketch has 2**SKETCH_BITS registers. Estimates within _STANDARD_ERRORS standard errors of the threshold are
# replaced by exact counts.
SKETCH_BITS = 10
_STANDARD_ERRORS = 6

_BLANK = " \t\r\f\v"


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Return lines on at least `min_sites` sites: `line` (MD5 digest), `n_sites` and whether the count is `exact`."""
    return _find_frequent_lines(_explode_lines(docs, site_col), min_sites)


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from `text`, and add `n_lines` and `n_removed`.

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines are always kept, and
    retained lines are unchanged. Documents with a null site do not contribute to site counts but are still cleaned.

    Returns one row per input row, including duplicates and rows with null ids. Null text stays null and has zero
    lines. Long texts are not truncated. Empty input returns an empty DataFrame.
    """
    return unpack_row(
        _remove_frequent_lines(docs, min_sites, site_col),
        "text",
        "n_lines",
        "n_removed",
    )


def strip_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Like `remove_boilerplate`, but omit the counts and keep the original text if the result would be blank.

    In that case the whole document is duplicated across sites, so it is left to deduplication to keep one copy.
    """
    text = when(col("text").rlike(r"\S"), col("text")).otherwise(col("row.text"))
    return unpack_row(
        _remove_frequent_lines(docs, min_sites, site_col).withColumn("text", text),
        "text",
    )


def _document_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    texts = docs.select(
        _document_key(),
        when(isnotnull(site_col), xxhash64(site_col)).alias("site"),
        "text",
    )
    lines = texts.select(
        "document", "site", posexplode(split("text", "\n")).alias("place", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_BLANK))).filter("line != ''")
    return checkpoint_and_free_shuffle(trimmed.withColumn("line", unhex(md5("line"))))


def _find_frequent_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2.")
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**SKETCH_BITS))
    line_sites = lines.filter("site IS NOT NULL").select("line", "site")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", SKETCH_BITS))
    n_sites = col("n_sites")
    candidates = checkpoint_and_free_shuffle(
        line_sites.groupBy("line")
        .agg(estimate.alias("n_sites"))
        .filter(n_sites >= min_sites - margin)
    )

    is_confident = n_sites >= min_sites + margin
    # A large site's footer may be near the threshold, so deduplicate before shuffling by line to avoid skew.
    borderline = line_sites.distinct().join(
        candidates.filter(~is_confident), "line", "left_semi"
    )
    exact_counts = (
        borderline.groupBy("line")
        .agg(count("*").alias("n_sites"))
        .filter(n_sites >= min_sites)
    )
    return (
        candidates.filter(is_confident)
        .withColumn("exact", lit(False))
        .union(exact_counts.withColumn("exact", lit(True)))
    )


def _remove_frequent_lines(docs: DataFrame, min_sites: int, site_col: str) -> DataFrame:
    """Return each input row as a `row` struct, with the cleaned `text`, `n_lines` and `n_removed`."""
    lines = _explode_lines(docs, site_col)
    boilerplate = lines.join(
        checkpoint_and_free_shuffle(_find_frequent_lines(lines, min_sites)),
        "line",
        "left_semi",
    )
    removals = checkpoint_and_free_shuffle(
        boilerplate.groupBy("document").agg(collect_set("place").alias("removed"))
    )
    joined = docs.select(_document_key(), pack_row()).join(removals, "document", "left")
    text_lines = split("row.text", "\n")

    def join_retained_lines(line_array: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(line_array) - 1), "removed"
        )
        return array_join(
            transform(retained_indices, lambda idx: line_array[idx]), "\n"
        )

    return joined.select(
        "row",
        when(isnull("removed"), col("row.text"))
        .otherwise(let(text_lines, join_retained_lines))
        .alias("text"),
        zeroifnull(array_size(text_lines)).cast("long").alias("n_lines"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed"),
    )
