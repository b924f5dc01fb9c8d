"""DuckDB SQL equivalents of the SQL-expressible queries in `hourcast.plans.ledger`. Timestamps are in UTC."""

from __future__ import annotations

from hourcast.plans.history_sql import format_each
from hourcast.plans.serving_sql import (
    CHECK_STORED_MODELS,
    COMPLETE_LEDGER_FEATURES,
    LEDGER_FEATURES,
    LIVE_PREDICTIONS,
    PARSE_LIVE_PAYLOADS,
    WIDE_WEIGHTS,
    prediction_sql,
    to_utc_sql,
)
from hourcast.plans.training_sql import r2_sql, rmse_sql
from hourcast.schemas import (
    ACTUAL_COLUMNS,
    LEDGER,
    MEASURES,
    METRICS,
    PREDICTED_COLUMNS,
)

_IS_PENDING = format_each("{0} IS NULL", ACTUAL_COLUMNS, " AND ")

PENDING_PREDICTIONS = f"""
SELECT id, city, timestamp::TIMESTAMP + INTERVAL 1 HOUR AS due_at FROM prediction_log WHERE {_IS_PENDING}
"""


def match_readings_sql(predictions: str) -> str:
    """Build SQL that joins each prediction (id, city, due_at) to the latest reading in the hour ending at `due_at`."""
    return f"""
    SELECT id, p.city, due_at, r.payload_id, fetched_at AS observed_at,
           temp AS actual_temp, rhum AS actual_hum, pres AS actual_pres, wspd AS actual_wspd
    FROM ({predictions}) AS p JOIN ({PARSE_LIVE_PAYLOADS}) AS r
        ON p.city = r.city AND fetched_at > due_at - INTERVAL 1 HOUR AND fetched_at <= due_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, r.payload_id DESC) = 1
    """


BACKFILL_ACTUALS = f"""
SELECT id, log.city, timestamp,
       CASE WHEN payload_id NOT NULL THEN 'filled' WHEN waits THEN 'pending' ELSE 'kept' END AS status,
       payload_id, {format_each("coalesce(found.{0}, log.{0}) AS {0}", ACTUAL_COLUMNS)}
FROM (SELECT *, {_IS_PENDING} AS waits FROM prediction_log) AS log
LEFT JOIN ({match_readings_sql(PENDING_PREDICTIONS)}) AS found USING (id)
"""

PREDICTIONS_WITH_ACTUALS = f"""
WITH predictions AS (SELECT payload_id AS id, * EXCLUDE (payload_id) FROM ({LIVE_PREDICTIONS}))
SELECT predictions.*, {format_each("{0}", ACTUAL_COLUMNS)}
FROM predictions LEFT JOIN ({match_readings_sql("FROM predictions")}) USING (id)
"""

SERVICE_LEDGER = f"""
SELECT 'log' AS source, log.* REPLACE ({format_each("filled.{0} AS {0}", ACTUAL_COLUMNS)})
FROM prediction_log AS log JOIN ({BACKFILL_ACTUALS}) AS filled USING (id)
UNION ALL BY NAME
SELECT 'live' AS source, * EXCLUDE (issued_at, due_at), strftime(issued_at, '%Y-%m-%dT%H:%M:%S') AS timestamp
FROM ({PREDICTIONS_WITH_ACTUALS})
"""

# Shadow `prediction_log` so that queries following these CTEs read the service ledger instead of the original log.
_SERVICE_LEDGER_CTES = (
    f"service AS MATERIALIZED ({SERVICE_LEDGER}), prediction_log AS (FROM service)"
)

UPDATED_LEDGER = f"""
WITH latest AS (
    SELECT * FROM actual_updates
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY recorded_at DESC, update_id DESC) = 1
)
SELECT log.* REPLACE ({format_each("if(update_id IS NULL, log.{0}, latest.{0}) AS {0}", ACTUAL_COLUMNS)}),
       update_id, {to_utc_sql("recorded_at")} AS recorded_at
FROM prediction_log AS log LEFT JOIN latest ON prediction_id = id
"""

APPLY_ACTUAL_UPDATES = (
    f"SELECT {format_each('{0}', LEDGER.names)} FROM ({UPDATED_LEDGER})"
)

OVERDUE_ACTUALS = f"""
SELECT * FROM (
    SELECT *, date_diff('second', due_at, (SELECT max(timestamp)::TIMESTAMP FROM prediction_log)) AS overdue_seconds
    FROM ({PENDING_PREDICTIONS}) ANTI JOIN actual_updates ON prediction_id = id
)
WHERE overdue_seconds >= 0
"""

DATED_LEDGER = """
SELECT *, year(timestamp::TIMESTAMP)::INT AS year, monthname(timestamp::TIMESTAMP) AS month_name,
       timestamp::TIMESTAMP::DATE AS issue_date
FROM prediction_log
"""

BUILD_DASHBOARD = f"SELECT row_number() OVER (ORDER BY timestamp DESC, id) AS position, * FROM ({DATED_LEDGER})"

DASHBOARD_FACETS = f"""
WITH log AS ({DATED_LEDGER})
SELECT 'city' AS facet, city AS value, dense_rank() OVER (ORDER BY city) AS position FROM log
UNION SELECT 'year', year::VARCHAR, dense_rank() OVER (ORDER BY year DESC) FROM log
UNION SELECT 'month', month_name, dense_rank() OVER (ORDER BY month(issue_date)) FROM log
UNION SELECT 'date', issue_date::VARCHAR, dense_rank() OVER (ORDER BY issue_date DESC) FROM log
"""

_SELECTED = """
SELECT 'one_city' AS selection, * FROM log WHERE city = 'Vorrowmere'
UNION ALL SELECT 'every_january', * FROM log WHERE month_name = 'January'
UNION ALL SELECT 'city_month', * FROM log WHERE city = 'Vorrowmere' AND year = 2024 AND month_name = 'December'
UNION ALL SELECT 'one_day', * FROM log WHERE issue_date = '2024-12-31'
UNION ALL SELECT 'contradiction', * FROM log WHERE year = 2023 AND issue_date = '2024-12-31'
"""

DASHBOARD_FILTER = f"""
WITH log AS ({DATED_LEDGER})
SELECT selection, id, city, timestamp, {format_each("{0}", PREDICTED_COLUMNS + ACTUAL_COLUMNS)} FROM ({_SELECTED})
"""

_METRIC = "SELECT *, '{0}' AS metric, current_{0} AS present, pred_{0} AS predicted, actual_{0} AS actual FROM log"

LEDGER_BY_METRIC = f"""
WITH log AS ({DATED_LEDGER}) SELECT *, predicted - actual AS error FROM ({format_each(_METRIC, METRICS, " UNION ALL ")})
"""

ACTUAL_VS_PREDICTED = f"""
SELECT id, metric, city, timestamp::TIMESTAMP AS issued_at, predicted, actual FROM ({LEDGER_BY_METRIC})
"""

LEDGER_ACCURACY = f"""
SELECT city, metric, count(*) AS n_predictions, count(error) AS n_pairs,
       {rmse_sql("predicted", "actual")} AS rmse, {r2_sql("predicted", "actual")} AS r2
FROM ({LEDGER_BY_METRIC}) GROUP BY city, metric
"""

DASHBOARD_ACCURACY_CUBE = f"""
SELECT grouping(log.city) = 1 AS all_cities, coalesce(log.city, 'All') AS city,
       coalesce(log.year::VARCHAR, 'All') AS year, coalesce(log.month_name, 'All') AS month_name, metric,
       count(*) AS n_predictions, count(error) AS n_pairs, {rmse_sql("predicted", "actual")} AS rmse
FROM ({LEDGER_BY_METRIC}) AS log GROUP BY metric, CUBE (log.city, log.year, log.month_name)
"""

SKILL_VS_PERSISTENCE = f"""
SELECT city, metric, count(*) AS n_pairs, {rmse_sql("predicted", "actual")} AS model_rmse,
       {rmse_sql("present", "actual")} AS persistence_rmse, 1 - model_rmse / nullif(persistence_rmse, 0) AS skill
FROM ({LEDGER_BY_METRIC}) WHERE present + error NOT NULL GROUP BY city, metric
"""

ROLLING_ACCURACY = f"""
SELECT DISTINCT ON (city, metric, issue_date) city, metric, issue_date,
       count(*) OVER today AS n_day, sqrt(avg(error ** 2) OVER today) AS rmse_day,
       count(*) OVER last_week AS n_week, sqrt(avg(error ** 2) OVER last_week) AS rmse_week
FROM ({LEDGER_BY_METRIC}) WHERE error NOT NULL
WINDOW today AS (PARTITION BY city, metric, issue_date),
       last_week AS (PARTITION BY city, metric ORDER BY issue_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

WORST_MISSES = f"""
SELECT city, metric, (row_number() OVER (PARTITION BY city, metric ORDER BY abs(error) DESC, id))::INT AS miss_rank,
       id, timestamp, predicted, actual, error
FROM ({LEDGER_BY_METRIC}) WHERE error NOT NULL QUALIFY miss_rank <= 5
"""

SERVE_DASHBOARD = f"""
WITH {_SERVICE_LEDGER_CTES}, log AS ({LEDGER_BY_METRIC})
SELECT selection, metric,
       row_number() OVER (PARTITION BY selection, metric ORDER BY timestamp DESC, source = 'live', id) AS point_no,
       source, id AS source_id, city, timestamp::TIMESTAMP AS issued_at, predicted, actual
FROM ({_SELECTED} UNION ALL SELECT 'everything', * FROM log)
"""

REPORT_SERVICE_ACCURACY = f"""
WITH {_SERVICE_LEDGER_CTES}
SELECT overall.*, skill, issue_date AS last_date, rmse_week, abs(error) AS worst_error
FROM ({LEDGER_ACCURACY}) AS overall
LEFT JOIN ({SKILL_VS_PERSISTENCE}) USING (city, metric)
LEFT JOIN (SELECT DISTINCT ON (city, metric) * FROM ({ROLLING_ACCURACY}) ORDER BY issue_date DESC) USING (city, metric)
LEFT JOIN (FROM ({WORST_MISSES}) WHERE miss_rank = 1) USING (city, metric)
"""

BACKTEST_STORED_MODELS = f"""
WITH models AS (
    SELECT * FROM ({WIDE_WEIGHTS})
    SEMI JOIN (FROM ({CHECK_STORED_MODELS}) WHERE version_loadable) USING (version, target)
),
examples AS (
    SELECT *, unnest(['temp', 'rhum', 'pres', 'wspd']) AS target, unnest([{format_each("{0}", ACTUAL_COLUMNS)}]) AS actual
    FROM ({COMPLETE_LEDGER_FEATURES})
),
errors AS (
    SELECT version, target, {prediction_sql("models")} - actual AS error FROM models LEFT JOIN examples USING (target)
)
SELECT version, target, count(error) AS n_pairs, sqrt(avg(error ** 2)) AS rmse, avg(error) AS bias,
       row_number() OVER (PARTITION BY target ORDER BY rmse, version) = 1 AND rmse NOT NULL AS is_best
FROM errors GROUP BY version, target
"""

_LONG_MEASURES = f"unnest({list(MEASURES)}) AS feature, unnest([{format_each('{0}', MEASURES)}]) AS number"

TRAINING_SERVING_DRIFT = f"""
WITH trained AS (
    SELECT feature, count(number) AS n_train, avg(number) AS train_mean, stddev_samp(number) AS train_std,
           min(number) AS low, max(number) AS high
    FROM (SELECT {_LONG_MEASURES} FROM training_rows) GROUP BY feature
)
SELECT feature, n_train, train_mean, train_std, count(number) AS n_serving, avg(number) AS serving_mean,
       stddev_samp(number) AS serving_std, (serving_mean - train_mean) / nullif(train_std, 0) AS mean_shift,
       count(*) FILTER (number < low OR number > high) AS n_out_of_range
FROM trained LEFT JOIN (SELECT {_LONG_MEASURES} FROM ({LEDGER_FEATURES})) USING (feature)
GROUP BY feature, n_train, train_mean, train_std
"""
