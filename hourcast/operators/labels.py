"""Next-hour labels and train/test splits of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from hourcast.functions.times import due_time
from hourcast.functions.values import all_not_null
from hourcast.operators.ordering import (
    ascending,
    add_global_row_number,
    add_group_row_number,
    with_lead_columns,
)
from hourcast.schemas import MEASURES, TARGETS, TRAINING

TRAIN_SHARE = Fraction(4, 5)
SEED = 42

TRAIN = "split = 'train'"
TEST = "split = 'test'"

# A city can have duplicate timestamps. Break ties on the measures so that labels don't depend on input order.
_SERIES_ORDER = ("time", *MEASURES)


def attach_labels(cleaned: DataFrame, strict: bool = False) -> DataFrame:
    """Build the training table by labelling each cleaned row with the four targets from its city's next row.

    The next row may follow a time gap or have the same timestamp. With `strict`, it provides labels only if
    it is exactly one hour later. Unlabelled rows are kept with null labels.
    """
    lead_columns = {
        "_next_time": "time",
        **{f"target_{target}": target for target in TARGETS},
    }
    df = with_lead_columns(cleaned, ["city"], ascending(_SERIES_ORDER), lead_columns)
    if strict:
        is_next_hour = col("_next_time") == due_time("time")
        df = df.withColumns(
            {name: when(is_next_hour, col(name)) for name in lead_columns}
        )
    return df.select(*TRAINING.names)


def filter_labelled(df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Keep the rows that have a non-null label for every target."""
    return df.filter(all_not_null(f"target_{target}" for target in targets))


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def _total_order(df: DataFrame, leading_columns: Sequence[str]) -> list[Column]:
    """Return sort keys for the leading columns, then all others, so that splits don't depend on input order."""
    return ascending(
        [
            *leading_columns,
            *(name for name in df.columns if name not in leading_columns),
        ]
    )


def ordered_split(
    df: DataFrame,
    order: Sequence[str] = ("city", "time"),
    train_share: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Add `position` and `split` from a global sort, assigning the first `train_share` of rows to training."""
    numbered, row_count = add_global_row_number(df, _total_order(df, order))
    split = _split_label(col("position") <= int(row_count * train_share))
    return numbered.select("position", split.alias("split"), *df.columns)


def repartition_test_rows(df: DataFrame) -> DataFrame:
    """Repartition an ordered split's test rows, which cluster in its last files, so costly scoring uses all cores."""
    return df.filter(TEST).repartition(
        df.sparkSession.sparkContext.defaultParallelism, "position"
    )


def _split_label_by_position(row_count: Column, train_share: Fraction) -> Column:
    return _split_label(
        col("position") * train_share.denominator <= row_count * train_share.numerator
    )


def split_within_cities(
    df: DataFrame, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Add a chronological `split` per city, with earlier rows for training and the latest for testing."""
    numbered = add_group_row_number(
        df, ["city"], _total_order(df.drop("city"), ["time"])
    )
    return numbered.select(
        *df.columns,
        _split_label_by_position(col("group_size"), train_share).alias("split"),
    )


def label_and_split_within_cities(
    cleaned: DataFrame, target: str, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Combine `attach_labels`, `filter_labelled` and `split_within_cities` in one sort, for a single non-null target."""
    label_column = f"target_{target}"
    numbered = add_group_row_number(
        cleaned, ["city"], ascending(_SERIES_ORDER), following={label_column: target}
    )
    split = _split_label_by_position(col("group_size") - 1, train_share)
    return filter_labelled(numbered, [target]).select(
        *cleaned.columns, label_column, split.alias("split")
    )


def random_split(
    df: DataFrame, train_share: Fraction = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split` from a hash of seed, city and time, so a row's assignment is independent of the other rows."""
    hash_bucket = pmod(
        xxhash64(lit(seed), "city", "time"), lit(train_share.denominator)
    )
    return df.withColumn("split", _split_label(hash_bucket < train_share.numerator))
