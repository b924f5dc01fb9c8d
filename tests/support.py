"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from itertools import count
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hourcast.operators import joins, ordering, quantiles, skew
from hourcast.schemas import TABLES
from hourcast.session import setting
from hourcast.sources.files import Location


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_table(folder: str | os.PathLike, name: str, rows: Iterable[Mapping]) -> str:
    """Write the named table to `folder` as Parquet and return its path. Columns missing from a row are null."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name])), path
    )
    return path


@contextmanager
def with_tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small tables use the query plans meant for large or skewed data."""
    with (
        mock.patch.object(joins, "BROADCAST_BYTES", -1),
        mock.patch.object(joins, "FEW_ROWS", 1),
        mock.patch.object(skew, "HOT_KEY_ROWS", 5),
        mock.patch.object(ordering, "WINDOW_ROWS", 2),
        mock.patch.object(quantiles, "HISTOGRAM_VALUES", 2),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.shuffle.partitions", 3),
    ):
        yield


def use_non_utc_time_zone(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use a session time zone with daylight saving time and a half-hour offset."""
    return setting(spark, "spark.sql.session.timeZone", "America/St_Johns")


def inject_write_failure(
    fail_at: int, write_counter: Iterator[int] | None = None, path_filter: str = ""
) -> AbstractContextManager:
    """Make one write fail after its data is on disk but before it is marked as complete.

    `fail_at` is a zero-based index that counts only writes to paths containing `path_filter`.
    """
    write_counter, original_write_text = write_counter or count(), Location.write_text

    def write_or_fail(location: Location, text: str) -> None:
        if path_filter in location.qualified() and next(write_counter) == fail_at:
            raise InterruptedError("stopped for the test")
        original_write_text(location, text)

    return mock.patch.object(Location, "write_text", write_or_fail)


def run_sql(sql: str, data_dir: str | os.PathLike) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name in TABLES:
            if os.path.exists(path := os.path.join(data_dir, f"{name}.parquet")):
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so that floating-point error doesn't reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timezone-aware timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in to_arrow_table(result).columns]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*columns)), key=_sort_key
    )


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual = to_sorted_tuples(result)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        column_matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(row, expected_row, strict=True)
        ]
        assert all(column_matches), f"{row} instead of {expected_row}"


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Timestamps may differ in whether they are timezone-aware."""
    result = to_arrow_table(result)
    expected = to_arrow_table(expected)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).split("[")[0].split("<")[0])
            for field in table.schema
        ]

    assert get_column_types(result) == get_column_types(
        expected
    ), f"{get_column_types(result)} instead of {get_column_types(expected)}"
    assert_rows_equal(result, to_sorted_tuples(expected))
