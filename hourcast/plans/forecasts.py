"""Queries for place resolution and external provider forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import forecasts as jobs
from hourcast.operators import place_search, places, provider_forecasts
from hourcast.scratch import new_scratch_path
from hourcast.sources import forecasts, series
from hourcast.sources.forecasts import DAILY, HOURLY
from hourcast.sources.formats import load, table_path


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested city name to a single place and its coordinates."""
    resolved = places.resolve_requests(
        load(spark, data_dir, "forecast_requests"), load(spark, data_dir, "places")
    )
    return resolved.select("request_id", "city", "place_id", "latitude", "longitude")


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise requested city names that have no match in the gazetteer."""
    return places.summarize_unresolved_names(
        load(spark, data_dir, "forecast_requests"), load(spark, data_dir, "places")
    )


def search_places_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each request to the most likely place, allowing misspellings and free-text phrases."""
    return place_search.search(
        load(spark, data_dir, "forecast_requests"), load(spark, data_dir, "places")
    )


def _flatten(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return jobs.flatten_forecasts(
        spark,
        kind,
        table_path(data_dir, "forecast_payloads"),
        new_scratch_path(spark, kind),
    )


def parse_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid daily forecasts to one row per response and day."""
    return _flatten(spark, data_dir, "daily")


def parse_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid hourly forecasts to one row per response and hour."""
    return _flatten(spark, data_dir, "hourly")


def _serve(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    input_paths = [
        table_path(data_dir, name)
        for name in ("forecast_requests", "places", "forecast_payloads")
    ]
    return jobs.serve_forecasts(
        spark, kind, *input_paths, new_scratch_path(spark, "answers")
    )


def serve_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily forecast for each request that does not specify a day."""
    return _serve(spark, data_dir, "daily")


def serve_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request that specifies a day, return that day's rows from the latest hourly forecast."""
    return _serve(spark, data_dir, "hourly")


def unanswered_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unanswered forecast requests with the reason: invalid day, unknown city or no forecast."""
    requests = load(spark, data_dir, "forecast_requests")
    gazetteer = load(spark, data_dir, "places")
    payloads = load(spark, data_dir, "forecast_payloads")
    daily, hourly = (
        provider_forecasts.assign_responses(
            requests, gazetteer, forecasts.parse_responses(payloads, kind), kind
        )
        for kind in (DAILY, HOURLY)
    )
    return provider_forecasts.get_unanswered_requests(daily.unionByName(hourly))


def daily_summary_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly forecasts into the seven daily variables, including dominant wind direction."""
    parsed_responses = forecasts.parse_responses(
        load(spark, data_dir, "forecast_payloads"), HOURLY
    )
    return provider_forecasts.daily_summary(forecasts.flatten(parsed_responses, HOURLY))


def verify_provider_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the provider's hourly forecasts against observations, by lead day."""
    parsed_responses = forecasts.parse_responses(
        load(spark, data_dir, "forecast_payloads"), HOURLY
    )
    return provider_forecasts.compute_forecast_errors(
        parsed_responses,
        load(spark, data_dir, "places"),
        load(spark, data_dir, "hourly_obs"),
    )


def expand_regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid fixed-interval series to one row per UTC timestamp."""
    return jobs.expand_series(
        spark,
        table_path(data_dir, "series_responses"),
        new_scratch_path(spark, "series"),
    )


def forecast_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations in the fixed-interval series, with elevation and UTC offset."""
    return series.get_distinct_locations(load(spark, data_dir, "series_responses"))
