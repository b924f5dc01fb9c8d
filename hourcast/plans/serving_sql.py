"""DuckDB SQL equivalents of the SQL-expressible queries in `hourcast.plans.serving`. Timestamps are in UTC."""

from __future__ import annotations

from hourcast.plans.history_sql import RAW_HISTORY, calendar_columns_sql, format_each
from hourcast.plans.training_sql import LABELLED_ROWS
from hourcast.schemas import (
    ACTUAL_COLUMNS,
    CURRENT_COLUMNS,
    FEATURES,
    MEASURES,
    PREDICTED_COLUMNS,
    TARGETS,
)


def to_utc_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def alias_columns_sql(columns: str, aliases: tuple[str, ...]) -> str:
    return ", ".join(
        f"{column} AS {alias}" for column, alias in zip(columns.split(", "), aliases)
    )


def _json_number_sql(path: str) -> str:
    return f"if(json_type(body, '$.{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), body ->> '$.{path}', NULL)::DOUBLE"


VALIDATED_PAYLOADS = f"""
WITH bodies AS (
    SELECT payload_id, city, {to_utc_sql("fetched_at")} AS fetched_at, {to_utc_sql("landed_at")} AS landed_at, payload,
           if(json_valid(payload), payload, NULL) AS body
    FROM live_payloads
),
numbers AS (
    SELECT *, {_json_number_sql("main.temp")} AS temp, {_json_number_sql("main.humidity")} AS rhum,
           {_json_number_sql("main.pressure")} AS pres, {_json_number_sql("weather[0].id")} AS weather_id,
           coalesce({_json_number_sql("wind.speed")}, 0) AS wspd, coalesce({_json_number_sql("wind.gust")}, 0) AS wpgt,
           coalesce({_json_number_sql("wind.deg")}, 0) AS wdir, coalesce({_json_number_sql("rain.1h")}, 0) AS prcp
    FROM bodies
)
SELECT *, 17.27e0 * temp / nullif(237.7e0 + temp, 0) + ln(if(rhum > 0, rhum / 100, NULL)) AS vapour,
       237.7e0 * vapour / nullif(17.27e0 - vapour, 0) AS dwpt,
       CASE floor(weather_id / 100)
           WHEN 2 THEN 95 WHEN 3 THEN 51 WHEN 5 THEN 61 WHEN 6 THEN 71 WHEN 7 THEN 45
           WHEN 8 THEN if(weather_id >= 801, 3, 0) ELSE 0
       END::DOUBLE AS coco,
       CASE
           WHEN payload IS NULL THEN 'no_body'
           WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
           WHEN temp + rhum + pres IS NULL THEN 'no_measures'
           WHEN weather_id IS NULL THEN 'no_condition'
       END AS reason
FROM numbers
"""

PARSE_LIVE_PAYLOADS = f"""
SELECT DISTINCT payload_id, city, fetched_at, {format_each("{0}", MEASURES)} FROM ({VALIDATED_PAYLOADS}) WHERE reason IS NULL
"""

LIVE_PAYLOAD_REJECTS = f"""
SELECT DISTINCT payload_id, city, fetched_at, reason, payload FROM ({VALIDATED_PAYLOADS}) WHERE reason NOT NULL
"""

BUILD_SERVING_ROWS = f"""
SELECT time, {format_each("coalesce({0}, 0) AS {0}", MEASURES[:-1])}, coalesce(coco, 1) AS coco, {calendar_columns_sql("time")},
       city, {format_each("(raw.{0} IS NULL)::INT", MEASURES, " + ")} AS n_defaulted
FROM ({RAW_HISTORY}) AS raw
"""

LEDGER_FEATURES = f"""
SELECT *, {alias_columns_sql(format_each("{0}", CURRENT_COLUMNS), MEASURES)}, {calendar_columns_sql("timestamp::TIMESTAMP")}
FROM prediction_log
"""

COMPLETE_LEDGER_FEATURES = (
    f"{LEDGER_FEATURES} WHERE {format_each('{0} NOT NULL', CURRENT_COLUMNS, ' AND ')}"
)

ENCODE_FEATURES = f"""
WITH vocabulary AS (
    SELECT city, (12 + row_number() OVER (ORDER BY city))::INT AS city_slot FROM ({LABELLED_ROWS}) GROUP BY city
)
SELECT id, [{format_each("{0}", FEATURES)}]::DOUBLE[] AS numeric_features, city_slot,
       (SELECT 13 + count(*) FROM vocabulary)::INT AS width
FROM ({LEDGER_FEATURES}) LEFT JOIN vocabulary USING (city)
"""

CHECK_STORED_MODELS = f"""
WITH models AS (SELECT DISTINCT version, unnest({list(TARGETS)}) AS target FROM model_weights),
found AS (
    SELECT version, target, list(coalesce(term, '')) AS terms, count(DISTINCT city) FILTER (term = 'city') AS n_cities
    FROM models LEFT JOIN model_weights USING (version, target) GROUP BY ALL
),
checked AS (
    SELECT *, [term FOR term IN {["intercept", *FEATURES]} IF NOT list_contains(terms, term)] AS missing FROM found
)
SELECT version, target, coalesce(array_to_string(missing, ','), '') AS missing_terms, n_cities,
       len(missing) = 0 AS model_complete, bool_and(len(missing) = 0) OVER (PARTITION BY version) AS version_loadable
FROM checked
"""

WIDE_WEIGHTS = f"""
SELECT version, target, {format_each("max(weight) FILTER (term = '{0}') AS w_{0}", ["intercept", *FEATURES])},
       map(list(city) FILTER (term = 'city' AND city NOT NULL),
           list(weight) FILTER (term = 'city' AND city NOT NULL)) AS w_city
FROM model_weights GROUP BY ALL
"""


def prediction_sql(model_alias: str) -> str:
    """Build the linear prediction expression. `model_alias` must name an in-scope `WIDE_WEIGHTS` row."""
    weighted_sum = format_each(f"{{0}} * {model_alias}.w_{{0}}", FEATURES, " + ")
    return f"{model_alias}.w_intercept + {weighted_sum} + coalesce({model_alias}.w_city[city], 0)"


_SERVED_MODELS = ", ".join(
    f"(SELECT w FROM ({WIDE_WEIGHTS}) AS w WHERE version = 'v2' AND target = '{target}') AS model_{target}"
    for target in TARGETS
)
_PREDICTIONS = ", ".join(
    f"{prediction_sql(f'model_{target}')} AS next_{target}" for target in TARGETS
)


def _score_rows_sql(query: str) -> str:
    return f"SELECT *, {_PREDICTIONS} FROM (SELECT *, {_SERVED_MODELS} FROM ({query}))"


SCORE_HISTORY = f"""
SELECT city, time, {format_each("({0} IS NULL)::INT", FEATURES, " + ")} AS n_missing,
       next_temp AS temperature, next_rhum AS humidity, next_pres AS pressure, next_wspd AS wind_speed
FROM ({_score_rows_sql(RAW_HISTORY)})
"""

_READING_FEATURES = f"""
SELECT * REPLACE (coalesce(dwpt, 0) AS dwpt), {calendar_columns_sql("fetched_at")} FROM ({PARSE_LIVE_PAYLOADS})
"""

LIVE_PREDICTIONS = f"""
SELECT payload_id, city, fetched_at AS issued_at, fetched_at + INTERVAL 1 HOUR AS due_at,
       {alias_columns_sql(format_each("{0}", MEASURES), CURRENT_COLUMNS)}, {alias_columns_sql(format_each("next_{0}", TARGETS), PREDICTED_COLUMNS)}
FROM ({_score_rows_sql(_READING_FEATURES)})
"""

PREDICT_AND_LOG = f"""
SELECT payload_id,
       (SELECT coalesce(max(id), 0) FROM prediction_log) + row_number() OVER (ORDER BY payload_id) AS id,
       city, {format_each("{0}", CURRENT_COLUMNS + PREDICTED_COLUMNS)}, {format_each("NULL::DOUBLE AS {0}", ACTUAL_COLUMNS)},
       strftime(issued_at, '%Y-%m-%dT%H:%M:%S') AS timestamp
FROM ({LIVE_PREDICTIONS})
"""

FORECAST_SIX_HOURS_AHEAD = f"""
WITH RECURSIVE steps AS (
    SELECT id, city, 0 AS step, timestamp::TIMESTAMP AS valid_at, {format_each("{0}", MEASURES)}, {_SERVED_MODELS}
    FROM ({COMPLETE_LEDGER_FEATURES})
    UNION ALL
    SELECT id, city, step + 1, valid_at + INTERVAL 1 HOUR,
           next_temp, dwpt, next_rhum, prcp, wdir, next_wspd, wpgt, next_pres, coco, {format_each("model_{0}", TARGETS)}
    FROM (SELECT *, {_PREDICTIONS} FROM (SELECT *, {calendar_columns_sql("valid_at")} FROM steps WHERE step < 6))
)
SELECT id, step, valid_at, {alias_columns_sql(format_each("{0}", TARGETS), PREDICTED_COLUMNS)} FROM steps WHERE step > 0
"""
