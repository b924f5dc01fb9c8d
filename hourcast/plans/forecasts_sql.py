"""DuckDB SQL equivalents of the `hourcast.plans.forecasts` queries, where expressible. Timestamps are in UTC."""

from __future__ import annotations

import json

from hourcast.plans.history_sql import RAW_HISTORY, format_each
from hourcast.plans.serving_sql import to_utc_sql
from hourcast.schemas import DAILY_VARIABLES, HOURLY_VARIABLES

_DATE = r"\d{4}-\d\d-\d\d"


def _trim_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x85\pZ]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


RESOLVE_PLACES = f"""
SELECT request_id, {_trim_sql("city_text")} AS city, place_id, latitude, longitude
FROM forecast_requests LEFT JOIN places ON lower({_trim_sql("city_text")}) = lower({_trim_sql("places.city")})
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY importance DESC NULLS LAST, place_id) = 1
"""

UNRESOLVED_PLACES = f"""
SELECT lower(city) AS name, count(*) AS n_requests,
       {to_utc_sql("min(requested_at)")} AS first_requested_at, {to_utc_sql("max(requested_at)")} AS last_requested_at
FROM ({RESOLVE_PLACES}) JOIN forecast_requests USING (request_id)
WHERE city NOT NULL AND place_id IS NULL GROUP BY name
"""


def _flatten_forecasts_sql(
    kind: str, variables: tuple[str, ...], time_pattern: str
) -> str:
    json_schema = json.dumps(
        {kind: {"time": ["VARCHAR"], **dict.fromkeys(variables, ["DOUBLE"])}}
    )
    return f"""
    WITH bodies AS (
        SELECT DISTINCT response_id, place_id, fetched_at, if(json_valid(payload), payload, NULL) AS body
        FROM forecast_payloads WHERE kind = '{kind}'
    ),
    lists AS MATERIALIZED (SELECT * EXCLUDE (body), unnest(from_json(body, '{json_schema}').{kind}) FROM bodies)
    SELECT response_id, place_id, {to_utc_sql("fetched_at")} AS fetched_at, try_cast(unnest(time) AS TIMESTAMP) AS datetime,
           {format_each("unnest({0}) AS {0}", variables)}
    FROM lists
    WHERE {format_each("len({0}) = len(time)", variables, " AND ")}
      AND len(time) = len([
          t FOR t IN time IF regexp_full_match(t, '{time_pattern}') AND try_cast(t AS TIMESTAMP) IS NOT NULL
      ])
    """


PARSE_DAILY_FORECASTS = f"""
SELECT response_id, place_id, fetched_at, datetime::DATE AS date, {format_each("{0}", DAILY_VARIABLES)}
FROM ({_flatten_forecasts_sql("daily", DAILY_VARIABLES, _DATE)})
"""

_MINUTE = rf"{_DATE}T([01]\d|2[0-3]):[0-5]\d"

PARSE_HOURLY_FORECASTS = f"""
SELECT response_id, place_id, fetched_at, datetime, datetime::DATE AS date, {format_each("{0}", HOURLY_VARIABLES)}
FROM ({_flatten_forecasts_sql("hourly", HOURLY_VARIABLES, _MINUTE)})
"""


def _requested_forecasts_sql(forecasts_query: str) -> str:
    return f"""
    WITH forecasts AS ({forecasts_query}),
    chosen AS (
        SELECT request_id, day_text, response_id
        FROM forecast_requests JOIN ({RESOLVE_PLACES}) USING (request_id)
        JOIN (SELECT DISTINCT place_id, response_id, fetched_at FROM forecasts) USING (place_id)
        WHERE fetched_at <= {to_utc_sql("requested_at")}
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
    )
    SELECT * FROM chosen JOIN forecasts USING (response_id)
    """


SERVE_DAILY_FORECASTS = f"""
SELECT request_id, place_id, response_id, date, {format_each("{0}", DAILY_VARIABLES)}
FROM ({_requested_forecasts_sql(PARSE_DAILY_FORECASTS)}) WHERE day_text IS NULL
"""

SERVE_HOURLY_FORECASTS = f"""
SELECT request_id, place_id, response_id, datetime, strftime(datetime, '%H:%M') AS time_label,
       {format_each("{0}", HOURLY_VARIABLES)}
FROM ({_requested_forecasts_sql(PARSE_HOURLY_FORECASTS)}) WHERE day_text = strftime(date, '%Y-%m-%d')
"""

UNANSWERED_FORECAST_REQUESTS = f"""
SELECT request_id, {to_utc_sql("requested_at")} AS requested_at, city_text, day_text, place_id, CASE
    WHEN day_text IS DISTINCT FROM strftime(try_cast(day_text AS DATE), '%Y-%m-%d') THEN 'bad_day'
    WHEN place_id IS NULL THEN 'city_not_found'
    ELSE 'no_forecast'
END AS reason
FROM forecast_requests JOIN ({RESOLVE_PLACES}) USING (request_id)
ANTI JOIN ({SERVE_DAILY_FORECASTS}) USING (request_id)
ANTI JOIN ({SERVE_HOURLY_FORECASTS}) USING (request_id)
"""

DAILY_SUMMARY_FROM_HOURLY = f"""
WITH days AS (
    SELECT response_id, place_id, date, count(*) AS n_hours,
           max(temperature_2m) AS temperature_2m_max, min(temperature_2m) AS temperature_2m_min,
           sum(precipitation) AS precipitation_sum, max(windspeed_10m) AS windspeed_10m_max,
           avg(cloudcover) AS cloudcover_mean, max(uv_index) AS uv_index_max,
           sum(windspeed_10m * sin(radians(winddirection_10m))) AS east,
           sum(windspeed_10m * cos(radians(winddirection_10m))) AS north,
           (degrees(atan2(east, north)) + 360) % 360 AS angle,
           CASE
               WHEN sqrt(east ** 2 + north ** 2) < 1e-6 THEN NULL
               WHEN least(angle, 360 - angle) <= 1e-6 THEN 0
               ELSE angle
           END AS winddirection_10m_dominant
    FROM ({PARSE_HOURLY_FORECASTS}) GROUP BY response_id, place_id, date
)
SELECT response_id, place_id, date, n_hours, {format_each("{0}", DAILY_VARIABLES)} FROM days
"""

VERIFY_PROVIDER_FORECASTS = f"""
WITH observed AS (
    SELECT city, time AS datetime, {format_each("avg({0}) AS {0}", ["temp", "rhum", "pres", "wspd"])}
    FROM ({RAW_HISTORY}) GROUP BY city, time
),
forecasts AS (
    SELECT *, (date - min(date) OVER (PARTITION BY response_id))::INT AS lead_days FROM ({PARSE_HOURLY_FORECASTS})
),
errors AS (
    SELECT lead_days, unnest(['temp', 'rhum', 'pres', 'wspd']) AS variable,
           unnest([temperature_2m - temp, relative_humidity_2m - rhum, pressure_msl - pres, windspeed_10m - wspd])
               AS error
    FROM forecasts JOIN places USING (place_id) JOIN observed USING (city, datetime)
)
SELECT variable, lead_days, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error ** 2)) AS rmse
FROM errors WHERE error NOT NULL GROUP BY variable, lead_days
"""

EXPAND_REGULAR_SERIES = """
SELECT series_id, latitude, longitude, make_timestamp(unnest(axis) * 1000000) AS valid_at,
       unnest([if(isnan(x), NULL, x) FOR x IN temperature_2m]) AS temperature_2m,
       unnest([if(isnan(x), NULL, x) FOR x IN relative_humidity_2m]) AS relative_humidity_2m
FROM (SELECT *, range(start_epoch, end_epoch, step_seconds) AS axis FROM series_responses WHERE step_seconds > 0)
WHERE len(temperature_2m) = len(axis) AND len(relative_humidity_2m) = len(axis)
"""

FORECAST_LOCATIONS = f"""
SELECT latitude, longitude, elevation, utc_offset_seconds, count(*) AS n_responses,
       {to_utc_sql("max(fetched_at)")} AS last_fetched_at
FROM series_responses GROUP BY ALL
"""
