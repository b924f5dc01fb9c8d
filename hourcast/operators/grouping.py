"""Common aggregation helpers. Each uses partial aggregation before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    inline,
    inline_outer,
    lit,
    max_by,
    struct,
)

AggregateBuilder = Callable[[str], Mapping[str, Column]]


def keep_last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that sorts last by `order`. Nulls in `order` sort first."""
    non_key_columns = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        max_by(struct(*non_key_columns), struct(*order)).alias("_winner")
    )
    return deduplicated.select(*key, "_winner.*").select(*df.columns)


def _build_struct_array(
    name_column: str, names: Iterable[str], build_columns: AggregateBuilder
) -> Column:
    return array(
        *(
            struct(
                lit(name).alias(name_column),
                *(expr.alias(field) for field, expr in build_columns(name).items()),
            )
            for name in names
        )
    )


def stack_by_name(
    name_column: str, names: Iterable[str], build_columns: AggregateBuilder
) -> Column:
    """Return a generator expression that emits one row per name: `name_column`, then `build_columns(name)`."""
    return inline(_build_struct_array(name_column, names, build_columns))


def aggregate_and_stack(
    grouped: GroupedData,
    name_column: str,
    names: Iterable[str],
    build_aggregates: AggregateBuilder,
) -> DataFrame:
    """Return one row per group and name, with the aggregates from `build_aggregates(name)`.

    All names are aggregated together and only the results are unpivoted, so the input is scanned once and
    its rows are not exploded.
    """
    aggregated = grouped.agg(
        _build_struct_array(name_column, names, build_aggregates).alias("_figures")
    )
    return aggregated.select("*", inline_outer("_figures")).drop("_figures")


def get_max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*by).agg(count("*").alias("_size")).agg(F.max("_size")).first()[0]
        or 0
    )


def collect_distinct_days(df: DataFrame, date_column: Column) -> list[date]:
    """Collect distinct dates to the driver. The result size is bounded by the date range, not the row count."""
    return [day for (day,) in df.select(date_column).distinct().collect()]
