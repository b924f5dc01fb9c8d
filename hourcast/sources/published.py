"""Publish job outputs that are fully replaced on every run.

Each run writes a new release under the output folder, and readers use the latest committed one. Related tables,
such as records and their filter lists, are therefore updated atomically. Within a release, each table is
stored in the folder `table=<name>`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from hourcast.session import run_concurrently
from hourcast.sources import formats
from hourcast.sources.commits import list_active_commits, new_commit


@contextmanager
def new_release(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a folder that replaces the current release if the block exits without an error."""
    with new_commit(spark, output_dir, "release", first=0) as commit:
        yield commit.folder


def get_current_release(spark: SparkSession, output_dir: str) -> str | None:
    """Return the folder of the latest committed release, or None if there is none yet."""
    active = list_active_commits(spark, output_dir)
    return active[-1].folder if active else None


def resolve_table_path(spark: SparkSession, path: str, table_name: str) -> str:
    """Resolve a table's location from either its direct path or the output folder of the job that publishes it."""
    release = get_current_release(spark, path)
    return f"{release}/table={table_name}" if release else path


def publish(
    output_dir: str,
    tables: Mapping[str, DataFrame],
    file_formats: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write the tables as one release and read them back. Uses Parquet unless overridden in `file_formats`."""
    spark = next(iter(tables.values())).sparkSession
    with new_release(spark, output_dir) as folder:
        writes = [
            partial(
                formats.write,
                df,
                f"{folder}/table={name}",
                (file_formats or {}).get(name, "parquet"),
            )
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(spark, writes)))


def publish_with_rejects(
    output_dir: str,
    df: DataFrame,
    table_name: str,
    valid_columns: Sequence[str],
    reject_columns: Sequence[str],
) -> DataFrame:
    """Publish rows with a `reason` to the `rejects` table and valid rows to `table_name`, in a single pass.

    `valid_columns` and `reject_columns` are the columns each table needs. No folder is created for an empty
    table. Returns the valid rows, read back from the release.
    """
    partition_col = (
        when(isnull("reason"), table_name).otherwise("rejects").alias("table")
    )
    with new_release(df.sparkSession, output_dir) as folder:
        df.select(
            *dict.fromkeys([*valid_columns, *reject_columns]), partition_col
        ).write.partitionBy("table").parquet(folder)
    schema = df.select(*valid_columns, partition_col).schema
    return (
        formats.read(df.sparkSession, folder, schema)
        .filter(col("table") == table_name)
        .select(*valid_columns)
    )
