"""Column helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace; return 0 for a null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by `pack_row`, adding or overwriting those in `result_columns`."""
    row = col("row")
    for name in result_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
