"""Row numbers, lead values and running maxima that avoid processing a whole table or very large group in one task.

A window function sends each group to a single task. That is the cheapest plan for typical cities and is
used after checking group sizes. Only groups larger than `WINDOW_ROWS` fall back to a distributed sort,
which gives the same result while splitting them across range partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from hourcast.operators.joins import LookupTable
from hourcast.scratch import materialize

# A little over eleven years of hourly rows.
WINDOW_ROWS = 100_000

# `monotonically_increasing_id` stores the per-partition row index in these low bits and the partition ID above them.
_ROW_BITS = 33

Order = Sequence[Column | str]
_Transform = Callable[[DataFrame], DataFrame]


def ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def add_global_row_number(
    df: DataFrame, order: Order, name: str = "position"
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at 1, and return the DataFrame and its row count.

    Only one count per sorted partition is collected. Using the input partition ID as the last sort key
    lets the range partitioner split even a long run of identical rows.
    """
    ordered = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    materialized = materialize(ordered.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return materialized.withColumn(name, offset + col(name) % 2**_ROW_BITS), sum(
        partition_sizes.values()
    )


def add_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str = "position",
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number each group's rows from 1 and add `group_size`. The `by` columns must not be null.

    `following` adds lead columns as in `with_lead_columns`, reusing the same sort.
    """

    def number_small_groups(small_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            name: row_number().over(window).cast("long"),
            "group_size": count("*").over(unbounded_window),
        }
        return small_groups.withColumns(
            {**_lead_by_window(window, following or {}), **window_columns}
        )

    return _transform_by_group_size(
        df,
        by,
        number_small_groups,
        lambda large_groups: add_large_group_row_number(
            large_groups, by, order, name, following
        ),
    )


def add_large_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str = "position",
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number rows like `add_group_row_number` using one materialized distributed sort, with no group size check."""
    numbered, _ = add_global_row_number(df, [*by, *order], name)
    group_offsets = LookupTable(
        numbered.groupBy(*by).agg(
            F.min(name).alias("_first"), count("*").alias("group_size")
        ),
        by,
    )
    joined = group_offsets.attach(
        _lead_by_self_join(numbered, name, by, following) if following else numbered
    )
    return joined.withColumn(name, col(name) - col("_first") + 1).drop("_first")


def with_lead_columns(
    df: DataFrame, by: Sequence[str], order: Order, lead_columns: Mapping[str, str]
) -> DataFrame:
    """Add next-row values per group, null on the last row. `lead_columns` maps new columns to source columns."""

    def add_leads_by_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumns(
            _lead_by_window(Window.partitionBy(*by).orderBy(*order), lead_columns)
        )

    def add_leads_by_sort(large_groups: DataFrame) -> DataFrame:
        numbered, _ = add_global_row_number(large_groups, [*by, *order], "_row")
        return _lead_by_self_join(numbered, "_row", by, lead_columns).drop("_row")

    return _transform_by_group_size(df, by, add_leads_by_window, add_leads_by_sort)


def running_max(df: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """Replace `value` with its running maximum within each group, including rows tied on `order`.

    Large groups are range-partitioned, and each range is seeded with an extra row holding the maximum of earlier ranges.
    Each output partition contains groups that are adjacent when sorted by `by`.
    """

    def apply_running_max(partitioned: DataFrame, *extra_keys: str) -> DataFrame:
        return partitioned.withColumn(
            value,
            F.max(value).over(Window.partitionBy(*by, *extra_keys).orderBy(order)),
        )

    def apply_running_max_by_range(large_groups: DataFrame) -> DataFrame:
        partitioned = materialize(
            large_groups.repartitionByRange(*by, order).withColumn(
                "_range", spark_partition_id()
            )
        )
        preceding_window = (
            Window.partitionBy(*by)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        range_maxima = partitioned.groupBy(*by, "_range").agg(F.max(value).alias(value))
        seed_rows = range_maxima.withColumns(
            {value: F.max(value).over(preceding_window), "_is_start": lit(True)}
        )
        running_maxima = apply_running_max(
            partitioned.unionByName(seed_rows, allowMissingColumns=True), "_range"
        )
        return running_maxima.filter(isnull("_is_start")).drop("_range", "_is_start")

    return _transform_by_group_size(
        df,
        by,
        lambda small_groups: apply_running_max(small_groups.repartitionByRange(*by)),
        apply_running_max_by_range,
    )


def _transform_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    transform_small: _Transform,
    transform_large: _Transform,
) -> DataFrame:
    large_group_keys = df.groupBy(*by).count().filter(col("count") > WINDOW_ROWS)
    if large_group_keys.isEmpty():
        return transform_small(df)
    flagged = LookupTable(
        large_group_keys.select(*by, lit(True).alias("_large")), by
    ).attach(df)
    small_groups, large_groups = (
        flagged.filter(predicate("_large")).drop("_large")
        for predicate in (isnull, isnotnull)
    )
    return transform_small(small_groups).unionByName(transform_large(large_groups))


def _lead_by_window(
    window: WindowSpec, lead_columns: Mapping[str, str]
) -> dict[str, Column]:
    return {name: lead(source).over(window) for name, source in lead_columns.items()}


def _lead_by_self_join(
    numbered: DataFrame,
    row_number_column: str,
    by: Sequence[str],
    lead_columns: Mapping[str, str],
) -> DataFrame:
    lead_exprs = [col(source).alias(name) for name, source in lead_columns.items()]
    next_rows = numbered.select(
        (col(row_number_column) - 1).alias(row_number_column), *by, *lead_exprs
    )
    return numbered.join(next_rows, [row_number_column, *by], "left").select(
        *numbered.columns, *lead_columns
    )
