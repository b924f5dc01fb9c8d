"""Queries that read a data directory's tables as streams and return each stream's final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.plans.serving import SERVED_VERSION
from hourcast.scratch import new_scratch_path
from hourcast.sources.formats import table_path
from hourcast.streaming import feeds, predictions


def _get_stream_paths(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return the input table paths followed by a new output path."""
    return [
        *(table_path(data_dir, name) for name in tables),
        new_scratch_path(spark, "stream"),
    ]


def stream_ingest_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert city files into the hourly history, with later deliveries taking precedence."""
    return feeds.IngestCityFiles(
        spark, *_get_stream_paths(spark, data_dir, "city_files")
    ).catch_up()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading and its condition label for each city."""
    return feeds.CurrentConditions(
        spark, *_get_stream_paths(spark, data_dir, "live_payloads")
    ).catch_up()


def stream_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed to one row per city and hour."""
    return feeds.HourlyReadings(
        spark, *_get_stream_paths(spark, data_dir, "live_payloads")
    ).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live feed's rows, distinct payloads, invalid payloads and late arrivals by day."""
    return feeds.FeedHealth(
        spark, *_get_stream_paths(spark, data_dir, "live_payloads")
    ).catch_up()


def stream_latest_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's latest forecast for each place and day."""
    return feeds.LatestDailyForecast(
        spark, *_get_stream_paths(spark, data_dir, "forecast_payloads")
    ).catch_up()


def stream_predict_and_log(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Log one prediction for each valid live reading and return the log."""
    paths = _get_stream_paths(spark, data_dir, "live_payloads", "model_weights")
    return predictions.PredictAndLog(spark, *paths, version).catch_up()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Compute the daily error by comparing each reading's prediction with the reading an hour later."""
    paths = _get_stream_paths(spark, data_dir, "live_payloads", "model_weights")
    return predictions.DailyAccuracy(spark, *paths, version).catch_up()


def stream_keep_ledger(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Build the live service's ledger: one prediction per reading, with actuals backfilled from later readings."""
    paths = _get_stream_paths(spark, data_dir, "live_payloads", "model_weights")
    return predictions.KeepLedger(spark, *paths, version).catch_up()


def stream_record_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending prediction to the latest reading as of its due time."""
    return predictions.RecordActuals(
        spark, *_get_stream_paths(spark, data_dir, "prediction_log", "live_payloads")
    ).catch_up()


def stream_apply_actual_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched actuals into the ledger and return each row's actuals with the update that set them."""
    paths = _get_stream_paths(spark, data_dir, "actual_updates")
    return predictions.ApplyActualUpdates(
        spark, *paths, table_path(data_dir, "prediction_log")
    ).catch_up()
