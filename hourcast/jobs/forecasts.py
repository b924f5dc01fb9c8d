"""Jobs that process forecasts from an external provider. `kind` is `daily` or `hourly`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast import schemas
from hourcast.operators import provider_forecasts
from hourcast.scratch import discarding_intermediates, materialize
from hourcast.sources import forecasts, formats, series
from hourcast.sources.forecasts import KINDS
from hourcast.sources.published import publish


def _parse(spark: SparkSession, payloads: str, kind: str) -> DataFrame:
    return materialize(
        forecasts.parse_responses(
            formats.read(spark, payloads, schemas.FORECAST_PAYLOADS), KINDS[kind]
        )
    )


@discarding_intermediates()
def flatten_forecasts(
    spark: SparkSession, kind: str, payloads: str, output: str
) -> DataFrame:
    """Flatten raw forecasts to one row per response and time, and publish them with the rejected responses."""
    parsed_df = _parse(spark, payloads, kind)
    tables = {
        "forecasts": forecasts.flatten(parsed_df, KINDS[kind]),
        "rejects": forecasts.rejects(parsed_df),
    }
    return publish(output, tables)["forecasts"]


@discarding_intermediates()
def serve_forecasts(
    spark: SparkSession,
    kind: str,
    requests: str,
    places: str,
    payloads: str,
    output: str,
) -> DataFrame:
    """Publish the forecast for each request as JSON records, along with unanswered requests and their reasons."""
    parsed_df = _parse(spark, payloads, kind)
    assigned_df = provider_forecasts.assign_responses(
        formats.read(spark, requests, schemas.FORECAST_REQUESTS),
        formats.read(spark, places, schemas.PLACES),
        parsed_df,
        KINDS[kind],
    )
    assigned_df = materialize(assigned_df)
    tables = {
        "answers": provider_forecasts.get_requested_forecasts(
            assigned_df, parsed_df, KINDS[kind]
        ),
        "unanswered": provider_forecasts.get_unanswered_requests(assigned_df),
    }
    return publish(output, tables, dict.fromkeys(tables, "json"))["answers"]


def expand_series(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Publish fixed-interval forecast series as one row per timestamp, and invalid series with rejection reasons."""
    responses_df = formats.read(spark, responses, schemas.SERIES_RESPONSES)
    return publish(
        output,
        {
            "points": series.explode_series(responses_df),
            "rejects": series.rejects(responses_df),
        },
    )["points"]
