"""DuckDB SQL equivalents of the final output tables of `hourcast.plans.streams`. Timestamps are in UTC."""

from __future__ import annotations

from hourcast.plans.forecasts_sql import PARSE_DAILY_FORECASTS
from hourcast.plans.history_sql import LATEST_LINES, format_each, condition_label_sql
from hourcast.plans.ledger_sql import (
    PREDICTIONS_WITH_ACTUALS,
    PENDING_PREDICTIONS,
    UPDATED_LEDGER,
    match_readings_sql,
)
from hourcast.plans.serving_sql import (
    VALIDATED_PAYLOADS,
    LIVE_PREDICTIONS,
    PARSE_LIVE_PAYLOADS,
)
from hourcast.plans.training_sql import rmse_sql
from hourcast.schemas import (
    ACTUAL_COLUMNS,
    DAILY_VARIABLES,
    MEASURES,
    PREDICTED_COLUMNS,
    TARGETS,
)

STREAM_INGEST_CITY_FILES = LATEST_LINES

STREAM_CURRENT_CONDITIONS = f"""
SELECT city, payload_id, fetched_at, {format_each("{0}", MEASURES)}, {condition_label_sql("coco")} AS condition
FROM ({PARSE_LIVE_PAYLOADS})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

STREAM_HOURLY_READINGS = f"""
SELECT city, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_readings,
       min(temp) AS temp_min, max(temp) AS temp_max,
       {format_each("last({0} ORDER BY fetched_at, payload_id) AS {0}", TARGETS)}
FROM ({PARSE_LIVE_PAYLOADS}) GROUP BY city, hour_start
"""

STREAM_FEED_HEALTH = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_rows, count(DISTINCT payload_id) AS n_payloads,
       count(DISTINCT payload_id) FILTER (reason NOT NULL) AS n_invalid,
       count(DISTINCT payload_id) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM ({VALIDATED_PAYLOADS}) GROUP BY fetch_date
"""

STREAM_LATEST_DAILY_FORECAST = f"""
SELECT place_id, date, response_id, fetched_at, {format_each("{0}", DAILY_VARIABLES)} FROM ({PARSE_DAILY_FORECASTS})
QUALIFY row_number() OVER (PARTITION BY place_id, date ORDER BY fetched_at DESC, response_id DESC) = 1
"""

STREAM_PREDICT_AND_LOG = LIVE_PREDICTIONS

STREAM_KEEP_LEDGER = f"""
SELECT id AS payload_id, * EXCLUDE (id, issued_at, due_at), strftime(issued_at, '%Y-%m-%dT%H:%M:%S') AS timestamp
FROM ({PREDICTIONS_WITH_ACTUALS})
"""

STREAM_DAILY_ACCURACY = f"""
WITH pairs AS (
    SELECT issued_at::DATE AS issue_date, unnest({list(TARGETS)}) AS target,
           unnest([{format_each("{0}", PREDICTED_COLUMNS)}]) AS predicted, unnest([{format_each("{0}", ACTUAL_COLUMNS)}]) AS actual
    FROM ({PREDICTIONS_WITH_ACTUALS})
)
SELECT issue_date, target, count(*) AS n_predictions, count(actual) AS n_matched,
       {rmse_sql("predicted", "actual")} AS rmse
FROM pairs GROUP BY issue_date, target
"""

STREAM_RECORD_ACTUALS = match_readings_sql(PENDING_PREDICTIONS)

STREAM_APPLY_ACTUAL_UPDATES = f"""
SELECT id, {format_each("{0}", ACTUAL_COLUMNS)}, update_id, recorded_at FROM ({UPDATED_LEDGER})
"""
