"""Skew-aware joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hourcast import schemas
from hourcast.operators.skew import SALT, HotKeys
from hourcast.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
FEW_ROWS = 10_000


def _estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size of a table with a flat schema: 8 bytes per field, plus string data."""
    string_size_exprs = [
        f"nvl(octet_length(`{f.name}`), 0)"
        for f in table.schema
        if f.dataType == schemas.STRING
    ]
    row_size = " + ".join([f"{8 * (len(table.columns) + 1)}L", *string_size_exprs])
    return table.selectExpr(f"sum({row_size})").first()[0] or 0


class LookupTable:
    """A lookup table with few rows per join key, prepared for joining to a potentially skewed DataFrame.

    The table's size is estimated once, and it is broadcast if within `BROADCAST_BYTES`. Otherwise a salted
    shuffle join is used: each hot key's rows are spread across as many salt buckets as needed, and the
    lookup rows for that key are replicated to every bucket.

    With `expect_few`, a table of at most `FEW_ROWS` rows is kept in memory instead of being written to storage.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], expect_few: bool = False):
        self.key = list(key)
        if (
            expect_few
            and (arrow_table := table.limit(FEW_ROWS + 1).toArrow()).num_rows
            <= FEW_ROWS
        ):
            self.table = table.sparkSession.createDataFrame(arrow_table, table.schema)
            size_bytes = arrow_table.nbytes
        else:
            self.table = materialize(table)
            size_bytes = _estimate_size_in_bytes(self.table)
        self.is_small = size_bytes <= BROADCAST_BYTES

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup columns to `df` using a left or inner join."""
        if self.is_small:
            joined = df.join(broadcast(self.table), self.key, how)
        else:
            hot_keys = HotKeys(df, self.key)
            joined = hot_keys.deal(df).join(
                hot_keys.copy(self.table), [*self.key, SALT], how
            )
        return joined.select(
            *df.columns, *(name for name in self.table.columns if name not in self.key)
        )
