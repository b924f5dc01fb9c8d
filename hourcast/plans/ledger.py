"""Queries that backfill the prediction ledger, build its dashboard and measure prediction accuracy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import ledger as jobs
from hourcast.models import evaluation
from hourcast.operators import accuracy, actuals, dashboard
from hourcast.operators.dashboard import Selection
from hourcast.plans.serving import SERVED_VERSION
from hourcast.schemas import ACTUAL_COLUMNS, PREDICTED_COLUMNS
from hourcast.scratch import new_scratch_path
from hourcast.sources.formats import load, table_path
from hourcast.streaming.predictions import KeepLedger

SAVED_SELECTIONS = {
    "one_city": Selection(city="Vorrowmere"),
    "every_january": Selection(month="January"),
    "city_month": Selection(city="Vorrowmere", year=2024, month="December"),
    "one_day": Selection(date="2024-12-31"),
    "contradiction": Selection(year=2023, date="2024-12-31"),
}


def backfill_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill actuals for pending predictions using the latest reading as of one hour after issue time."""
    payloads_path = table_path(data_dir, "live_payloads")
    log_path = table_path(data_dir, "prediction_log")
    return jobs.backfill_actuals(
        spark, payloads_path, new_scratch_path(spark, "ledger"), log_path
    )


def apply_actual_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched actuals into the ledger, keeping the latest update per id."""
    updates_path = table_path(data_dir, "actual_updates")
    log_path = table_path(data_dir, "prediction_log")
    return jobs.apply_actual_updates(
        spark, updates_path, new_scratch_path(spark, "ledger"), log_path
    )


def overdue_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions whose actuals were due but never fetched."""
    return actuals.get_overdue_predictions(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "actual_updates")
    )


def build_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full ledger as dashboard records, newest first, with filter columns."""
    return jobs.build_dashboard(
        spark,
        table_path(data_dir, "prediction_log"),
        new_scratch_path(spark, "dashboard"),
    )


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's sorted filter options: cities, years, months and dates."""
    return dashboard.build_facets(load(spark, data_dir, "prediction_log"))


def dashboard_filter(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return the ledger rows matching each named combination of city, year, month and date filters."""
    selected = dashboard.select(load(spark, data_dir, "prediction_log"), selections)
    return selected.select(
        "selection", "id", "city", "timestamp", *PREDICTED_COLUMNS, *ACTUAL_COLUMNS
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series of predicted and actual values for the four targets by issue time."""
    return dashboard.chart_series(load(spark, data_dir, "prediction_log"))


def _build_service_ledger(spark: SparkSession, data_dir: str, version: str) -> str:
    """Build the service ledger from the existing log, live predictions and actuals, and return its path."""
    payloads_path, weights_path, log_path = (
        table_path(data_dir, name)
        for name in ("live_payloads", "model_weights", "prediction_log")
    )
    ledger_path = new_scratch_path(spark, "ledger")
    KeepLedger(
        spark, payloads_path, weights_path, ledger_path, version, log_path
    ).catch_up()
    return ledger_path


def serve_dashboard(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Return chart series from the service ledger, both unfiltered and for each saved selection."""
    ledger_path = _build_service_ledger(spark, data_dir, version)
    output_path = new_scratch_path(spark, "dashboard")
    return jobs.serve_selections(
        spark, ledger_path, output_path, SAVED_SELECTIONS | jobs.FULL_LEDGER_SELECTION
    )


def report_service_accuracy(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> DataFrame:
    """Write accuracy reports for the service ledger and return one scorecard row per city and target."""
    return jobs.report_accuracy(
        spark,
        _build_service_ledger(spark, data_dir, version),
        new_scratch_path(spark, "accuracy"),
    )


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each logged prediction as a JSON response with its condition label and display values."""
    return jobs.export_responses(
        spark,
        table_path(data_dir, "prediction_log"),
        new_scratch_path(spark, "responses"),
    )


def ledger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared of the logged predictions, per city and target."""
    return accuracy.accuracy_by_city(load(spark, data_dir, "prediction_log"))


def dashboard_accuracy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and error metrics for every combination of city, year and month filters."""
    return accuracy.build_accuracy_cube(load(spark, data_dir, "prediction_log"))


def skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged predictions with a persistence baseline, which assumes unchanged weather."""
    return accuracy.skill_against_persistence(load(spark, data_dir, "prediction_log"))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day error per city, to detect model degradation."""
    return accuracy.rolling_errors(load(spark, data_dir, "prediction_log"))


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest errors per city and target."""
    return accuracy.worst_misses(load(spark, data_dir, "prediction_log"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute error, per month and target."""
    return accuracy.error_quantiles(load(spark, data_dir, "prediction_log"))


def backtest_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every loadable model version on the ledger's inputs and actuals."""
    return evaluation.backtest_versions(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "model_weights")
    )


def training_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift between training data and serving inputs, per measure."""
    return accuracy.input_drift(
        load(spark, data_dir, "training_rows"), load(spark, data_dir, "prediction_log")
    )
