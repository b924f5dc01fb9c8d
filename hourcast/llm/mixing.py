"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

`allocate_source_targets` converts weights to a target word count per source. `Mixture` then samples to those targets:

1. Every document gets one guaranteed copy for each full epoch of its source that fits in the target.
2. The remainder is sampled with inclusion probabilities that increase with document size. Probabilities are capped
   at 1, and the uncapped ones are scaled up to compensate.
3. The probabilities determine the sample size of each stratum (documents of similar size from one source).
   Stratifying keeps the sampled word count close to the target even for small sources.
4. The documents with the lowest ratio of random odds to inclusion odds are selected.

Only sources, sizes and random numbers are shuffled. Ranking uses a range-partitioned sort, so a large source is split
across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hourcast.llm.columns import unpack_row, pack_row
from hourcast.llm.shards import checkpoint_and_free_shuffle
from hourcast.operators.joins import LookupTable
from hourcast.operators.ordering import add_global_row_number

_STRATA_PER_DOUBLING = 3
_STRATUM_COLUMNS = ["key", "stratum"]


def source_sizes(docs: DataFrame) -> DataFrame:
    """Sum `size` per `source` as `source_size`. A null source forms its own group."""
    return checkpoint_and_free_shuffle(
        docs.groupBy("source").agg(F.sum(_non_negative_size()).alias("source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a `weight` column by cycling through `weights`, with sources sorted by code point, nulls last."""
    numbered, _ = add_global_row_number(sources, [asc_nulls_last("source")], "weight")
    weight_idx = ((col("weight") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    )


def allocate_source_targets(
    sources: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column that splits `epochs` times the total `source_size` in proportion to `weight`.

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed among uncapped sources,
    or left unallocated if there are none. Sources with a null, zero or negative weight get a target of 0.
    """
    weight = greatest("weight", lit(0.0))
    max_target = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_target <= weight * words_per_weight
        aggregates = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        next_words_per_weight = (
            (epochs * total_words - max_epochs * (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_target, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


class Mixture:
    """A sampling plan that assigns each document a copy count to approximate its source's target word count.

    `docs` has `doc_id`, `source` and `size`; `targets` has one row per `source`, with `source_size` and `target`.
    Inclusion probabilities are proportional to `size ** tilt`, so a `tilt` of 0 samples independently of length.

    Sampling is deterministic for a given seed and input, regardless of row order or partitioning. A null source forms
    its own group. Documents with a null or zero size, or whose source has no target, get zero copies. Rows with the
    same id (including null), source and size tie in the ranking and are sampled together. Empty input produces empty
    output.
    """

    def __init__(
        self, docs: DataFrame, targets: DataFrame, tilt: float = 0.5, seed: int = 42
    ):
        if tilt < 0:
            raise ValueError("tilt must not be negative.")
        self._tilt, self._seed = tilt, seed
        units = self._units(docs).drop("row")
        strata = LookupTable(self._strata(units, targets), _STRATUM_COLUMNS)
        self._plan = LookupTable(
            strata.table.join(self._cutoffs(units, strata), _STRATUM_COLUMNS, "left"),
            _STRATUM_COLUMNS,
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add `source_size`, `target`, `probability` (of an extra copy beyond the full epochs) and `copies`."""
        return unpack_row(
            self._decide(docs, "size"), "source_size", "target", "probability", "copies"
        )

    def repeat(self, docs: DataFrame, size_col: Column | str = "size") -> DataFrame:
        """Return the mixed dataset, with one row per document copy and a one-based `copy` number."""
        sampled = self._decide(docs, size_col).filter("copies > 0")
        return unpack_row(
            sampled.select("row", explode(sequence(lit(1), "copies")).alias("copy")),
            "copy",
        )

    def _units(self, docs: DataFrame, size_col: Column | str = "size") -> DataFrame:
        packed = docs.select(
            pack_row(), _source_key(), _non_negative_size(size_col).alias("size")
        )
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self._seed), col("row.doc_id").cast("long"), "key", "size"), 12
        )
        stratum = floor(log2(col("size") + 1) * _STRATA_PER_DOUBLING)
        return packed.withColumns(
            {"uniform": (hash_bits + 0.5) / 2.0**52, "stratum": stratum}
        )

    def _probability(self) -> Column:
        return when(
            col("size") > 0, least(lit(1.0), col("scale") * F.pow("size", self._tilt))
        ).otherwise(0.0)

    def _ranking(self) -> Column:
        """Return the ratio of random odds to inclusion odds: 0 if the probability is 1, null if it is 0."""
        uniform = col("uniform")
        probability = self._probability()
        return try_divide(uniform * (1 - probability), (1 - uniform) * probability)

    def _strata(self, units: DataFrame, targets: DataFrame) -> DataFrame:
        """Compute each stratum's sample size (`n_drawn`) and its source's full epochs (`whole`) and probability `scale`.

        The window functions run on pre-aggregated data, with one row per distinct size in each source.
        """
        full_epochs = zeroifnull(floor(try_divide("target", "source_size"))).alias(
            "whole"
        )
        target_lookup = LookupTable(
            targets.select(_source_key(), "source_size", "target", full_epochs), ["key"]
        )
        size_counts = target_lookup.attach(
            units.groupBy(*_STRATUM_COLUMNS, "size").agg(count("*").alias("n"))
        )

        # For each size, compute the scale needed if only the larger documents had probability 1.
        # The correct scale is the maximum of these candidates.
        size_desc_window = Window.partitionBy("key").orderBy(desc("size"))
        n_words = col("size") * col("n")
        remaining_words = expr("target - whole * source_size") - (
            F.sum(n_words).over(size_desc_window) - n_words
        )
        cumulative_mass = F.sum(n_words * F.pow("size", self._tilt)).over(
            Window.partitionBy("key").orderBy("size")
        )
        candidate_scales = size_counts.withColumn(
            "scale", try_divide(remaining_words, cumulative_mass)
        )
        scaled = candidate_scales.withColumn(
            "scale", zeroifnull(F.max("scale").over(Window.partitionBy("key")))
        )

        # Round the running total so each stratum's rounding error carries over to the next smaller size.
        running_totals = scaled.withColumn(
            "total",
            F.round(F.sum(col("n") * self._probability()).over(size_desc_window)),
        )
        increments = running_totals.withColumn(
            "step", col("total") - lag("total", default=0).over(size_desc_window)
        )
        strata = increments.groupBy(
            *_STRATUM_COLUMNS, "source_size", "target", "whole", "scale"
        )
        return strata.agg(F.sum("step").cast("long").alias("n_drawn"))

    def _cutoffs(self, units: DataFrame, strata: LookupTable) -> DataFrame:
        """Return the ranking value of the last sampled document in each stratum."""
        ranked = (
            strata.attach(units)
            .filter("n_drawn > 0")
            .select(*_STRATUM_COLUMNS, "n_drawn", self._ranking().alias("ranking"))
        )
        numbered, _ = add_global_row_number(ranked, [*_STRATUM_COLUMNS, "ranking"])
        stratum_starts = LookupTable(
            numbered.groupBy(*_STRATUM_COLUMNS).agg(F.min("position").alias("start")),
            _STRATUM_COLUMNS,
        )
        sampled = stratum_starts.attach(numbered).filter("position - start < n_drawn")
        return sampled.groupBy(*_STRATUM_COLUMNS).agg(F.max("ranking").alias("cutoff"))

    def _decide(self, docs: DataFrame, size_col: Column | str) -> DataFrame:
        extra_copy = zeroifnull((self._ranking() <= col("cutoff")).cast("long"))
        copies = zeroifnull(when(col("size") > 0, col("whole") + extra_copy))
        units_with_plan = self._plan.attach(self._units(docs, size_col))
        return units_with_plan.withColumns(
            {"probability": self._probability(), "copies": copies}
        )


def _non_negative_size(size_col: Column | str = "size") -> Column:
    return greatest(size_col, lit(0)).cast("long")


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )
