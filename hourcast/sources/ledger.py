"""The prediction ledger: one row per prediction, with actuals backfilled later."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct

from hourcast import schemas
from hourcast.functions.times import format_iso_seconds, issue_date, to_utc_ntz
from hourcast.functions.values import all_null
from hourcast.operators import actuals
from hourcast.operators.grouping import keep_last_per_key
from hourcast.operators.ordering import add_global_row_number
from hourcast.schemas import ACTUAL_COLUMNS, LEDGER
from hourcast.scratch import materialize
from hourcast.session import shuffle_cleanup
from hourcast.sources import formats
from hourcast.sources.files import Location
from hourcast.sources.stored_table import StoredTable

# Ledger columns plus the prediction's source payload and exact due time, the matched observation,
# and the latest update.
STORED_LEDGER = schemas.struct(
    **schemas.columns_of(LEDGER),
    predicted_from=schemas.LONG,
    due_at=schemas.TIMESTAMP,
    observed_at=schemas.TIMESTAMP,
    payload_id=schemas.LONG,
    recorded_at=schemas.TIMESTAMP,
    update_id=schemas.LONG,
)

_MATCH_ORDER = ("observed_at", "payload_id")
_UPDATE_ORDER = ("recorded_at", "update_id")

# Ids increase over time, so filtering on a few ranges that cover a batch's ids lets a scan skip most files.
_ID_BUCKETS = 4096
_ID_RANGES = 32


class Ledger:
    """The prediction ledger stored in `folder`. Every write is atomic and idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = StoredTable(
            spark,
            f"{folder}/predictions",
            STORED_LEDGER,
            ["id"],
            issue_date(),
            serial="id",
        )

    def start_from(self, seed_log_path: str | None) -> Ledger:
        """Seed the ledger from an existing Parquet prediction log, unless the ledger already exists."""
        if seed_log_path is not None:
            with shuffle_cleanup(self.spark):
                self.table.create(
                    formats.read(self.spark, seed_log_path, LEDGER).to(STORED_LEDGER)
                )
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in id ranges that cover every `id` in `df`. May include other ids."""
        return self.read().filter(
            _build_id_range_filter(df, self.table.greatest_serial() or 0)
        )

    def log(self, predictions: DataFrame) -> DataFrame:
        """Append the predictions whose payload isn't logged yet, and return the added rows."""
        return self.append(self.number_unlogged(predictions, "issued_at"))

    def number_unlogged(self, df: DataFrame, issued_at_col: str) -> DataFrame:
        """Drop already logged payloads, assign an `id` to the rest, and rename `payload_id` to `predicted_from`.

        New ids continue from the current maximum, in payload id order.
        """
        df = df.withColumnRenamed("payload_id", "predicted_from")
        stored_df = self.table.read(
            self.table.days_of(_with_timestamp(df, issued_at_col))
        )
        logged_ids = stored_df.filter("predicted_from IS NOT NULL").select(
            "predicted_from"
        )
        # Skip the anti join when there are no duplicates, as it would still shuffle every row.
        duplicate_ids = logged_ids.join(df, "predicted_from", "left_semi")
        if not (logged_ids.isEmpty() or duplicate_ids.isEmpty()):
            df = df.join(duplicate_ids, "predicted_from", "left_anti")
        numbered_df, _ = add_global_row_number(df, ["predicted_from"], "id")
        return numbered_df.withColumn(
            "id", col("id") + (self.table.greatest_serial() or 0)
        )

    def append(self, predictions: DataFrame, clustered: bool = False) -> DataFrame:
        """Append predictions whose ids were assigned by `number_unlogged`. See `StoredTable.append`."""
        return self.table.append(
            _with_timestamp(predictions, "issued_at").to(STORED_LEDGER), clustered
        )

    def fill_actuals(self, candidates: DataFrame, observations: DataFrame) -> None:
        """Backfill rows from `get_backfill_candidates` with the observation as of their due time.

        Rows already matched to the same or a later observation are left unchanged.
        """
        target_df = candidates.withColumn("_held", struct(*_MATCH_ORDER)).drop(
            *ACTUAL_COLUMNS, *_MATCH_ORDER
        )
        self.table.put(
            actuals.match(target_df, observations).filter(
                struct(*_MATCH_ORDER) > col("_held")
            )
        )

    def apply_updates(self, updates: DataFrame) -> None:
        """Merge fetched actuals by id, keeping the latest update across this batch and earlier merges.

        An update overwrites all four actuals, including with nulls. Updates for unknown ids are ignored.
        """
        latest_df = materialize(
            keep_last_per_key(
                updates.withColumnRenamed("prediction_id", "id"), ["id"], _UPDATE_ORDER
            )
        )
        stored_df = self.read_around(latest_df).withColumn(
            "_held", struct(*_UPDATE_ORDER)
        )
        merged_df = stored_df.drop(*ACTUAL_COLUMNS, *_MATCH_ORDER, *_UPDATE_ORDER).join(
            latest_df, "id"
        )
        self.table.put(
            merged_df.filter(struct(*_UPDATE_ORDER) > col("_held")).to(STORED_LEDGER)
        )


def _with_timestamp(df: DataFrame, issued_at_col: str) -> DataFrame:
    return df.withColumn("timestamp", format_iso_seconds(to_utc_ntz(issued_at_col)))


def _build_id_range_filter(df: DataFrame, max_id: int) -> Column:
    """Build a range predicate that covers the ids in `df` up to `max_id` and excludes the widest gaps between them."""
    bucket = expr(f"if(id < 0, -1, id DIV {abs(max_id) // _ID_BUCKETS + 1})")
    buckets_df = (
        df.filter(col("id") <= max_id)
        .groupBy(bucket)
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
    )
    if not (ranges := sorted(buckets_df.collect())):
        return lit(False)
    gaps = [(prev.high, curr.low) for prev, curr in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _ID_RANGES - 1]
    bounds = sorted(
        [
            ranges[0].low,
            ranges[-1].high,
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    return expr(
        " OR ".join(
            f"id >= {lower} AND id <= {upper}" for lower, upper in batched(bounds, 2)
        )
    )


def get_backfill_candidates(stored_df: DataFrame) -> DataFrame:
    """Return the stored rows whose actuals can be backfilled from a reading, with their `due_at`.

    Includes both pending and previously matched rows, since the feed may have been incomplete at match time.
    """
    # `timestamp` is truncated to seconds, so relying on it could make a prediction's source reading look later.
    due_at = coalesce("due_at", actuals.ledger_due_time())
    return stored_df.filter(
        all_null(ACTUAL_COLUMNS) | isnotnull("payload_id")
    ).withColumn("due_at", due_at)


def read_ledger(
    spark: SparkSession, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read a ledger folder or a plain Parquet log. The result is empty if nothing has been logged yet.

    If `days` is given, return only the rows issued on those dates, scanning only their monthly partitions.
    """
    return read_with_sources(spark, path, days).select(*LEDGER.names)


def read_with_sources(
    spark: SparkSession, path: str, days: Collection[date] | None = None
) -> DataFrame:
    """Like `read_ledger`, but add `source` and `source_id`: `live` with the payload id, or `log` with the row id."""
    table = Ledger(spark, path).table
    if Location(spark, path).exists() and not Location(spark, table.path).exists():
        df = formats.read(spark, path, LEDGER).withColumn(
            "predicted_from", lit(None).cast("long")
        )
        df = df if days is None else df.filter(issue_date().isin(*days))
    else:
        df = table.read(days)
    source_exprs = (
        "nvl2(predicted_from, 'live', 'log') AS source",
        "nvl(predicted_from, id) AS source_id",
    )
    return df.selectExpr(*source_exprs, *LEDGER.names)
