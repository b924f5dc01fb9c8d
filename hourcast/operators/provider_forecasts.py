"""Serve, summarise and evaluate forecasts from an external provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from hourcast.functions import metrics
from hourcast.functions.times import format_hour_minute, parse_date
from hourcast.functions.values import nan_to_null
from hourcast.functions.weather import dominant_direction
from hourcast.operators.as_of import as_of_join
from hourcast.operators.grouping import aggregate_and_stack
from hourcast.operators.joins import LookupTable
from hourcast.operators.places import resolve_requests
from hourcast.scratch import materialize
from hourcast.sources.forecasts import DAILY, HOURLY, ForecastKind, flatten

# Maps each observed measure to the provider's corresponding forecast variable.
FORECAST_VARIABLE_BY_MEASURE = {
    "temp": "temperature_2m",
    "rhum": "relative_humidity_2m",
    "pres": "pressure_msl",
    "wspd": "windspeed_10m",
}


def assign_responses(
    requests: DataFrame,
    places: DataFrame,
    parsed_responses: DataFrame,
    kind: ForecastKind,
) -> DataFrame:
    """Match each request of the given kind to a response, setting `reason` if it cannot be answered.

    Requests that specify a day are hourly; the rest are daily. Each is matched to the latest valid response
    for its place as of the request time, with no fallback to older responses if the requested day is missing.
    """
    is_hourly_request = isnotnull("day_text")
    resolved_requests = resolve_requests(
        requests.filter(is_hourly_request if kind is HOURLY else ~is_hourly_request),
        places,
    )
    valid_responses = parsed_responses.filter(
        "reason IS NULL AND size(time) > 0"
    ).selectExpr(
        "place_id",
        "fetched_at",
        "response_id",
        "array_distinct(CAST(time AS array<date>)) AS covered",
    )
    matched = as_of_join(
        resolved_requests.select(
            *requests.columns, "place_id", parse_date("day_text").alias("date")
        ),
        valid_responses,
        key="place_id",
        probe_time="requested_at",
        probe_id="request_id",
        event_time="fetched_at",
        event_id="response_id",
    )
    reason = (
        when(is_hourly_request & isnull("date"), "bad_day")
        .when(isnull("place_id"), "city_not_found")
        .when(
            isnull("response_id") | ~array_contains("covered", col("date")),
            "no_forecast",
        )
    )
    return matched.select(
        *requests.columns, "place_id", "response_id", "date", reason.alias("reason")
    )


def get_requested_forecasts(
    assignments: DataFrame, parsed_responses: DataFrame, kind: ForecastKind
) -> DataFrame:
    """Return forecast rows per answered request: all days in the response, or the requested day's hours."""
    join_keys = ["response_id"] if kind is DAILY else ["response_id", "date"]
    answered_requests = assignments.filter("reason IS NULL").select(
        "request_id", *join_keys
    )
    matched_responses = parsed_responses.join(
        answered_requests.select("response_id").distinct(), "response_id", "left_semi"
    )
    forecasts = LookupTable(flatten(matched_responses, kind), join_keys).attach(
        answered_requests, how="inner"
    )
    time_columns = (
        ["date"]
        if kind is DAILY
        else ["datetime", format_hour_minute("datetime").alias("time_label")]
    )
    return forecasts.select(
        "request_id", "place_id", "response_id", *time_columns, *kind.variables
    )


def get_unanswered_requests(assignments: DataFrame) -> DataFrame:
    return assignments.filter("reason IS NOT NULL").drop("response_id", "date")


def daily_summary(hourly_forecasts: DataFrame) -> DataFrame:
    """Aggregate flattened hourly forecasts into the seven daily variables per response and local date."""
    return hourly_forecasts.groupBy("response_id", "place_id", "date").agg(
        count("*").alias("n_hours"),
        F.max("temperature_2m").alias("temperature_2m_max"),
        F.min("temperature_2m").alias("temperature_2m_min"),
        F.sum("precipitation").alias("precipitation_sum"),
        F.max("windspeed_10m").alias("windspeed_10m_max"),
        dominant_direction("windspeed_10m", "winddirection_10m").alias(
            "winddirection_10m_dominant"
        ),
        avg("cloudcover").alias("cloudcover_mean"),
        F.max("uv_index").alias("uv_index_max"),
    )


def compute_forecast_errors(
    parsed_responses: DataFrame, places: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute bias, MAE and RMSE of hourly forecasts against observations, per variable and lead day."""
    responses = parsed_responses.filter("reason IS NULL").select(
        "response_id", "place_id", "time", *FORECAST_VARIABLE_BY_MEASURE.values()
    )
    responses = materialize(
        responses.withColumn("first_day", array_min("time").cast("date"))
    )
    time_bounds = responses.agg(
        F.min(array_min("time")).cast("string"), F.max(array_max("time")).cast("string")
    )
    min_time, max_time = (
        lit(bound).cast("timestamp_ntz") for bound in time_bounds.first()
    )
    observations = (
        history.filter(col("time").between(min_time, max_time))
        .groupBy("city", "time")
        .agg(
            *(
                avg(nan_to_null(measure)).alias(measure)
                for measure in FORECAST_VARIABLE_BY_MEASURE
            )
        )
    )
    hourly_forecasts = (
        LookupTable(places.select("place_id", "city"), ["place_id"])
        .attach(responses, how="inner")
        .select(
            "response_id",
            "city",
            "first_day",
            inline(arrays_zip("time", *FORECAST_VARIABLE_BY_MEASURE.values())),
        )
    )
    joined = LookupTable(observations, ["city", "time"]).attach(
        hourly_forecasts, how="inner"
    )

    def build_error_metrics(measure: str) -> dict[str, Column]:
        column_pair = FORECAST_VARIABLE_BY_MEASURE[measure], measure
        return {
            "n_pairs": metrics.pair_count(*column_pair),
            "bias": metrics.bias(*column_pair),
            "mae": metrics.mae(*column_pair),
            "rmse": metrics.rmse(*column_pair),
        }

    by_lead_days = joined.groupBy(
        datediff(col("time").cast("date"), "first_day").alias("lead_days")
    )
    report = aggregate_and_stack(
        by_lead_days, "variable", FORECAST_VARIABLE_BY_MEASURE, build_error_metrics
    ).filter("n_pairs > 0")
    return report.select("variable", "lead_days", "n_pairs", "bias", "mae", "rmse")
