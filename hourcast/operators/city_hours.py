"""Filter large tables to the (city, hour) keys that a set of rows can affect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit

from hourcast.functions.times import add_hours, truncate_to_hour, utc_date
from hourcast.operators.grouping import collect_distinct_days
from hourcast.operators.joins import LookupTable
from hourcast.sources.stored_table import StoredTable


class CityHours:
    """The (city, UTC hour) keys at given offsets from a DataFrame's rows.

    Offsets are in hours, relative to each row's hour. Hours at the `revised` offsets must be recomputed, while
    hours at the `context` offsets are needed only as input to that computation.
    """

    def __init__(
        self,
        df: DataFrame,
        timestamp_col: str,
        revised: Sequence[int] = (0,),
        context: Sequence[int] = (),
    ):
        offsets = explode(lit([*revised, *context])).alias("offset")
        keys_df = (
            df.select("city", truncate_to_hour(timestamp_col).alias("start"), offsets)
            .groupBy("city", add_hours("start", col("offset")).alias("_hour"))
            .agg(bool_or(col("offset").isin(*revised)).alias("revised"))
        )
        self._cells = LookupTable(keys_df, ["city", "_hour"])

    @cached_property
    def days(self) -> list[date]:
        return collect_distinct_days(self._cells.table, utc_date("_hour"))

    def select(self, df: DataFrame, timestamp_col: Column | str) -> DataFrame:
        """Return the rows whose city and `timestamp_col` hour match these keys, with the `revised` flag added."""
        return self._cells.attach(
            df.withColumn("_hour", truncate_to_hour(timestamp_col)), how="inner"
        ).drop("_hour")

    def rows_of(self, table: StoredTable, timestamp_col: Column | str) -> DataFrame:
        """Apply `select` to a table partitioned by the UTC date of `timestamp_col`, pruning all other dates."""
        return self.select(table.read(self.days), timestamp_col)
