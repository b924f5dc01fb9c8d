"""Match predictions to the weather observed as of their due time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from hourcast.functions.times import HORIZON, due_time, parse_utc_timestamp
from hourcast.functions.values import all_null
from hourcast.operators.as_of import as_of_join
from hourcast.schemas import ACTUAL_COLUMNS, TARGETS


def ledger_due_time() -> Column:
    """Return the due time of a ledger row."""
    return due_time(parse_utc_timestamp("timestamp"))


def get_pending_predictions(ledger_df: DataFrame) -> DataFrame:
    """Return the ledger rows whose actuals are all null, with `due_at` added."""
    return ledger_df.filter(all_null(ACTUAL_COLUMNS)).withColumn(
        "due_at", ledger_due_time()
    )


def as_observations(readings_df: DataFrame) -> DataFrame:
    """Convert live readings to observations, renaming the target columns to `ACTUAL_COLUMNS`."""
    actual_cols = [
        col(target).alias(actual) for target, actual in zip(TARGETS, ACTUAL_COLUMNS)
    ]
    return readings_df.select(
        "city", "payload_id", col("fetched_at").alias("observed_at"), *actual_cols
    )


def match(predictions_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Join each prediction (id, city, due_at) to its city's latest observation as of the due time.

    The observation must be later than the issue time, so a prediction is never evaluated against its own
    input. Unmatched predictions get nulls in the added columns.
    """
    return as_of_join(
        predictions_df,
        observations_df,
        key="city",
        probe_time="due_at",
        probe_id="id",
        event_time="observed_at",
        event_id="payload_id",
        within=HORIZON,
    )


def get_overdue_predictions(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return pending predictions that were due by the ledger's latest issue time and have no matching update."""
    latest_issue_time = ledger_df.agg(F.max(parse_utc_timestamp("timestamp"))).scalar()
    updated_ids_df = updates_df.select(col("prediction_id").alias("id")).distinct()
    return (
        get_pending_predictions(ledger_df)
        .withColumn(
            "overdue_seconds", unix_seconds(latest_issue_time) - unix_seconds("due_at")
        )
        .filter("overdue_seconds >= 0")
        .join(updated_ids_df, "id", "left_anti")
        .select("id", "city", "due_at", "overdue_seconds")
    )
