"""Mitigate data skew by detecting hot keys and salting them across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from hourcast.scratch import materialize

SALT = "_salt"

# A key is hot if its row count exceeds both HOT_KEY_ROWS and total rows / _MOST_HOT_KEYS. The second
# threshold caps the number of hot keys, and therefore the broadcast size.
HOT_KEY_ROWS = 100_000
_MOST_HOT_KEYS = 100_000


class HotKeys:
    """A DataFrame's hot keys and the number of salt buckets for each. All other keys use one bucket.

    Keys are identified by their hash, which is fixed-size and also handles null keys.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._hash = xxhash64(
            *(col(name).try_cast(df.schema[name].dataType) for name in key)
        )
        key_counts = materialize(df.groupBy(self._hash.alias("_hash")).count())
        rows_per_bucket = max(
            HOT_KEY_ROWS,
            (key_counts.agg(F.sum("count")).first()[0] or 0) / _MOST_HOT_KEYS,
        )
        self._pieces = key_counts.select(
            "_hash", ceil(col("count") / rows_per_bucket).alias("_pieces")
        ).filter("_pieces > 1")

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row a `SALT` bucket by input partition ID, so even exact duplicates can be split up."""
        return (
            self._with_pieces(df)
            .withColumn(SALT, spark_partition_id() % col("_pieces"))
            .drop("_pieces")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `SALT` bucket of its key."""
        return (
            self._with_pieces(df)
            .withColumn(SALT, expr("explode(sequence(0, _pieces - 1))"))
            .drop("_pieces")
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", self._hash)
        return (
            hashed.join(broadcast(self._pieces), "_hash", "left")
            .fillna({"_pieces": 1})
            .drop("_hash")
        )


def repartition_if_scattered(
    df: DataFrame, key: Sequence[str], min_rows_per_key: int
) -> DataFrame:
    """Repartition by salted key, unless partitions already average at least `min_rows_per_key` rows per key.

    Partial aggregation with a large per-key state only reduces data when keys repeat often within a
    partition. Otherwise it would shuffle one aggregation buffer for nearly every row.
    """
    partition_key_counts = df.groupBy(spark_partition_id(), *key).count()
    if (
        partition_key_counts.agg(avg("count")).first()[0] or min_rows_per_key
    ) >= min_rows_per_key:
        return df
    return HotKeys(df, key).deal(df).repartition(*key, SALT).select(*df.columns)
