"""Hourly history tables. A folder holds either ingested lines or merged hours, never both, as their keys differ."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from hourcast import schemas
from hourcast.scratch import materialize
from hourcast.session import run_concurrently
from hourcast.sources import city_csv, city_files, formats
from hourcast.sources.stored_table import StoredTable

# History columns plus source-line lineage and the upsert action. Both are null for initial rows.
STORED_HISTORY = schemas.struct(
    **schemas.columns_of(schemas.HISTORY),
    delivered_at=schemas.TIMESTAMP,
    file_id=schemas.LONG,
    line_no=schemas.INT,
    action=schemas.STRING,
)

# An ingested line: either a history row, or the raw text of an invalid line and its rejection reason.
STORED_LINES = schemas.struct(
    **schemas.columns_of(STORED_HISTORY[:-1]),
    reason=schemas.STRING,
    line=schemas.STRING,
)

HOUR_KEY = ("city", "time")
LINE_KEY = ("file_id", "line_no")

# Sentinel date that puts invalid lines in a separate partition from the history.
_QUARANTINE_DAY = date.max


class HistoryKindError(ValueError):
    """Raised when a job expects merged history but the folder holds ingested history, or vice versa."""


def _table_keyed_by_hour(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/history", STORED_HISTORY, HOUR_KEY, col("time").cast("date")
    )


def _table_keyed_by_line(spark: SparkSession, folder: str) -> StoredTable:
    partition_date = when(isnull("reason"), col("time").cast("date")).otherwise(
        lit(_QUARANTINE_DAY)
    )
    return StoredTable(spark, f"{folder}/lines", STORED_LINES, LINE_KEY, partition_date)


def history_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the merged history table, in which a revision overwrites the row for its city and hour."""
    if _table_keyed_by_line(spark, folder).exists():
        raise HistoryKindError(
            f"{folder} holds ingested files. Merge into another folder, and give this one as its earlier history."
        )
    return _table_keyed_by_hour(spark, folder)


def lines_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ingested history table, which retains every line of every file and quarantines invalid ones."""
    if _table_keyed_by_hour(spark, folder).exists():
        raise HistoryKindError(
            f"{folder} holds a merged history. Merge the files into it, or ingest them elsewhere."
        )
    return _table_keyed_by_line(spark, folder)


def stored_history(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ingested history table if it exists, otherwise the merged history table."""
    ingested_table = _table_keyed_by_line(spark, folder)
    return (
        ingested_table
        if ingested_table.exists()
        else _table_keyed_by_hour(spark, folder)
    )


def bad_lines_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/bad_lines", city_csv.BAD_LINES, LINE_KEY)


def merge_files(deliveries: DataFrame, folder: str) -> None:
    """Upsert the valid lines of delivered files into the history in `folder`, and quarantine the invalid ones."""
    spark = deliveries.sparkSession
    parsed_df = materialize(
        city_csv.parse_lines(
            city_files.explode_delivery_lines(
                formats.ensure_min_parallelism(deliveries)
            )
        )
    )
    run_concurrently(
        spark,
        [
            lambda: history_table(spark, folder).upsert(
                city_csv.get_valid_lines(parsed_df), city_csv.REVISION_ORDER, "action"
            ),
            lambda: bad_lines_table(spark, folder).insert_new(
                city_csv.bad_lines(parsed_df)
            ),
        ],
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read history from the output folder of an ingest or merge job, or from plain Parquet."""
    table = stored_history(spark, path)
    if not table.exists():
        return formats.read(spark, path, schemas.HISTORY)
    df = table.read()
    return (df.filter("reason IS NULL") if table.key == LINE_KEY else df).select(
        *schemas.HISTORY.names
    )


def read_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by an ingest or merge job, with their source file and rejection reason."""
    table = stored_history(spark, folder)
    if table.key == LINE_KEY:
        return city_csv.bad_lines(table.read([_QUARANTINE_DAY]))
    return bad_lines_table(spark, folder).read()
