"""Streaming jobs that log live predictions, record the actuals an hour later, and track accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hourcast import schemas
from hourcast.functions import metrics
from hourcast.functions.times import (
    due_time,
    truncate_to_hour,
    utc_date,
    parse_utc_timestamp,
)
from hourcast.models import scoring, store
from hourcast.models.store import LATEST
from hourcast.operators import actuals
from hourcast.operators.city_hours import CityHours
from hourcast.operators.grouping import aggregate_and_stack
from hourcast.schemas import (
    ACTUAL_COLUMNS,
    LEDGER_NAMES,
    METRICS,
    PREDICTED_COLUMNS,
    TARGETS,
)
from hourcast.scratch import materialize
from hourcast.session import run_concurrently
from hourcast.sources import live
from hourcast.sources.formats import ensure_min_parallelism
from hourcast.sources.ledger import Ledger, get_backfill_candidates
from hourcast.streaming.base import StreamJob

_PENDING_FIELDS = {
    "id": schemas.LONG,
    "city": schemas.STRING,
    "due_at": schemas.TIMESTAMP,
}
_MATCH_FIELDS = {
    "payload_id": schemas.LONG,
    "observed_at": schemas.TIMESTAMP,
    **schemas.columns_of_type(ACTUAL_COLUMNS),
}
_OBSERVATIONS = schemas.struct(city=schemas.STRING, **_MATCH_FIELDS)

_COUNTS = schemas.columns_of_type(("n_predictions", "n_matched"), schemas.LONG)
_ERROR_SUMS = schemas.columns_of_type(f"squared_errors_{metric}" for metric in METRICS)
_HOURLY_ERRORS = schemas.struct(
    city=schemas.STRING, issue_hour=schemas.TIMESTAMP, **_COUNTS, **_ERROR_SUMS
)
_DAILY_ERRORS = schemas.struct(
    issue_date=schemas.DATE, target=schemas.STRING, **_COUNTS, rmse=schemas.DOUBLE
)


class PredictAndLog(StreamJob):
    """Parse, score and log each live payload once, even if it is late or redelivered."""

    def __init__(
        self,
        spark: SparkSession,
        payloads: str,
        models: str,
        output: str,
        version: str = LATEST,
    ):
        super().__init__(spark, output)
        self.payloads = payloads
        self.models = store.load(spark, models, version)
        self.log = self.table(
            "log", scoring.PREDICTIONS_SCHEMA, ["payload_id"], utc_date("issued_at")
        )
        self.rejects = live.rejects_table(spark, output)

    def source(self) -> DataFrame:
        return self.files(self.payloads, schemas.LIVE_PAYLOADS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log_predictions(batch_df)

    def log_predictions(self, batch_df: DataFrame) -> DataFrame:
        """Log a batch's predictions and rejects, and return its valid readings."""
        parsed_df = materialize(live.parse_and_deduplicate(batch_df))
        run_concurrently(
            self.spark,
            [
                lambda: self.log.insert_new(
                    scoring.predictions_to_log(live.readings(parsed_df), self.models)
                ),
                lambda: self.rejects.insert_new(live.rejects(parsed_df)),
            ],
        )
        return live.readings(parsed_df)

    def result(self) -> DataFrame:
        return self.log.read()


class DailyAccuracy(PredictAndLog):
    """Score each reading, match the prediction to the reading an hour later, and maintain daily RMSE.

    Squared errors are summed per city and issue hour. Each batch recomputes the hours affected by its readings
    and then re-aggregates the days that contain them.
    """

    def __init__(
        self,
        spark: SparkSession,
        payloads: str,
        models: str,
        output: str,
        version: str = LATEST,
    ):
        super().__init__(spark, payloads, models, output, version)
        self.hours = self.table(
            "hourly_errors",
            _HOURLY_ERRORS,
            ["city", "issue_hour"],
            utc_date("issue_hour"),
        )
        self.days = self.table("daily_errors", _DAILY_ERRORS, ["issue_date", "target"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A reading issues a prediction in its own hour, and may be the actual for those issued in that hour or the previous one.
        affected_hours = CityHours(
            self.log_predictions(batch_df), "fetched_at", revised=(-1, 0), context=(1,)
        )
        hourly_df = self.hours.put(self._hourly_errors(affected_hours))
        self.days.put(
            self._daily_errors(self.hours.read(self.hours.days_of(hourly_df)))
        )

    def _hourly_errors(self, affected_hours: CityHours) -> DataFrame:
        actual_exprs = [f"current_{metric} AS actual_{metric}" for metric in METRICS]
        select_exprs = [
            "payload_id",
            "city",
            "issued_at",
            "due_at",
            "revised",
            *PREDICTED_COLUMNS,
            *actual_exprs,
        ]
        logged_df = materialize(
            affected_hours.rows_of(self.log, "issued_at").selectExpr(*select_exprs)
        )
        predictions_df = (
            logged_df.filter("revised")
            .drop(*ACTUAL_COLUMNS)
            .withColumnRenamed("payload_id", "id")
        )
        observations_df = logged_df.selectExpr(
            "city", "payload_id", "issued_at AS observed_at", *ACTUAL_COLUMNS
        )
        squared_error_sums = map(
            metrics.squared_error_sum, PREDICTED_COLUMNS, ACTUAL_COLUMNS
        )
        return (
            actuals.match(predictions_df, observations_df)
            .groupBy("city", truncate_to_hour("issued_at"))
            .agg(count("*"), count("payload_id"), *squared_error_sums)
            .toDF(*_HOURLY_ERRORS.names)
        )

    @staticmethod
    def _daily_errors(hourly_df: DataFrame) -> DataFrame:
        def build_aggregations(target: str) -> dict[str, Column]:
            return {
                "n_predictions": F.sum("n_predictions"),
                "n_matched": F.sum("n_matched"),
                "rmse": metrics.rmse_from_sums(
                    F.sum(f"squared_errors_{LEDGER_NAMES[target]}"), F.sum("n_matched")
                ),
            }

        return aggregate_and_stack(
            hourly_df.groupBy(utc_date("issue_hour").alias("issue_date")),
            "target",
            TARGETS,
            build_aggregations,
        )

    def result(self) -> DataFrame:
        return self.days.read()


class KeepLedger(StreamJob):
    """Maintain the ledger: log a prediction for each reading and backfill actuals from later readings.

    This is the streaming equivalent of the `predict_and_log` and `backfill_actuals` jobs, and shares their ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        payloads: str,
        models: str,
        ledger: str,
        version: str = LATEST,
        earlier_log: str | None = None,
    ):
        super().__init__(spark, ledger)
        self.payloads = payloads
        self.models = store.load(spark, models, version)
        self.ledger = Ledger(spark, ledger).start_from(earlier_log)
        self.observed = self.table(
            "observed", _OBSERVATIONS, ["payload_id"], utc_date("observed_at")
        )
        self.rejects = live.rejects_table(spark, ledger)

    def source(self) -> DataFrame:
        return self.files(self.payloads, schemas.LIVE_PAYLOADS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Backfill existing rows, then append new ones. New rows are matched to actuals first to avoid a second write."""
        parsed_df = materialize(live.parse_and_deduplicate(batch_df))
        readings_df = live.readings(parsed_df)
        existing_df, observations_df = self._in_reach(readings_df)
        new_readings_df, *_ = run_concurrently(
            self.spark,
            [
                lambda: self.ledger.number_unlogged(readings_df, "fetched_at"),
                lambda: self.observed.insert_new(actuals.as_observations(readings_df)),
                lambda: self.rejects.insert_new(live.rejects(parsed_df)),
            ],
        )
        if self.ledger.table.exists():
            self.ledger.fill_actuals(
                materialize(get_backfill_candidates(existing_df)), observations_df
            )
        matched_df = actuals.match(
            new_readings_df.withColumn("due_at", due_time("fetched_at")),
            observations_df,
        )
        passthrough_columns = ["id", "predicted_from", "observed_at", *ACTUAL_COLUMNS]
        self.ledger.append(
            scoring.predictions_to_log(matched_df, self.models, passthrough_columns),
            clustered=True,
        )

    def _in_reach(self, readings_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ledger rows a batch may backfill, and the candidate observations for those rows and the batch's own."""
        observations_df = actuals.as_observations(readings_df)
        if not self.observed.exists():
            days = {
                day - timedelta(days=offset)
                for day in self.observed.days_of(observations_df)
                for offset in (0, 1)
            }
            return self.ledger.table.read(days), observations_df
        affected_hours = CityHours(
            readings_df, "fetched_at", revised=(-1, 0), context=(1,)
        )
        existing_df = affected_hours.rows_of(
            self.ledger.table, parse_utc_timestamp("timestamp")
        ).filter("revised")
        stored_observations_df = materialize(
            affected_hours.rows_of(self.observed, "observed_at").drop("revised")
        )
        return existing_df, observations_df.unionByName(stored_observations_df)

    def result(self) -> DataFrame:
        """Return the predictions made from live payloads, dropping `id` because it depends on arrival order."""
        logged_df = self.ledger.read().filter("predicted_from IS NOT NULL")
        return logged_df.selectExpr(
            "predicted_from AS payload_id", *schemas.LEDGER.names
        ).drop("id")


class RecordActuals(StreamJob):
    """Match each pending prediction to the latest reading as of its due time.

    Predictions and readings are both persisted, so either may arrive first or late. A match is provisional
    and is overwritten if a better-matching reading arrives.
    """

    def __init__(
        self, spark: SparkSession, predictions: str, payloads: str, output: str
    ):
        super().__init__(spark, output)
        self.predictions = predictions
        self.payloads = payloads
        self.waiting = self.table(
            "waiting", schemas.struct(**_PENDING_FIELDS), ["id"], utc_date("due_at")
        )
        self.observed = self.table(
            "observed", _OBSERVATIONS, ["payload_id"], utc_date("observed_at")
        )
        self.actuals = self.table(
            "actuals",
            schemas.struct(**_PENDING_FIELDS, **_MATCH_FIELDS),
            ["id"],
            utc_date("due_at"),
        )

    def source(self) -> DataFrame:
        """Union both streams so that they share a single checkpoint. Only predictions have an `id`."""
        pending_df = actuals.get_pending_predictions(
            self.files(self.predictions, schemas.LEDGER)
        ).select(*_PENDING_FIELDS)
        return pending_df.unionByName(
            self.files(self.payloads, schemas.LIVE_PAYLOADS), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match only the readings relevant to pending predictions. Duplicate readings don't affect matches, so they are kept."""
        parsed_df = materialize(live.parse_payloads(ensure_min_parallelism(batch_df)))
        predictions_df = parsed_df.filter("id IS NOT NULL").select(*_PENDING_FIELDS)
        observations_df = actuals.as_observations(live.readings(parsed_df))
        pending_df = predictions_df
        if self.waiting.exists():
            # A reading can match predictions due in the same hour or the next.
            affected_predictions_df = CityHours(
                observations_df, "observed_at", revised=(0, 1)
            ).rows_of(self.waiting, "due_at")
            pending_df = pending_df.union(affected_predictions_df.drop("revised"))
        candidate_hours = CityHours(pending_df, "due_at", context=(-1,))
        candidate_observations_df = candidate_hours.select(
            observations_df.union(self.observed.read(candidate_hours.days)),
            "observed_at",
        ).drop("revised")

        def upsert_actuals() -> None:
            matched_df = actuals.match(pending_df, candidate_observations_df).filter(
                "payload_id IS NOT NULL"
            )
            self.actuals.upsert(matched_df, ["observed_at", "payload_id"])

        insert_tasks = [
            lambda: self.waiting.insert_new(predictions_df),
            lambda: self.observed.insert_new(observations_df),
        ]
        run_concurrently(self.spark, [upsert_actuals, *insert_tasks])

    def result(self) -> DataFrame:
        return self.actuals.read()


class ApplyActualUpdates(StreamJob):
    """Merge fetched actuals into the ledger, keeping the latest update regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        updates: str,
        ledger: str,
        earlier_log: str | None = None,
    ):
        super().__init__(spark, ledger)
        self.updates = updates
        self.ledger = Ledger(spark, ledger).start_from(earlier_log)

    def source(self) -> DataFrame:
        return self.files(self.updates, schemas.ACTUAL_UPDATES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.apply_updates(batch_df)

    def result(self) -> DataFrame:
        return self.ledger.read().select(
            "id", *ACTUAL_COLUMNS, "update_id", "recorded_at"
        )
