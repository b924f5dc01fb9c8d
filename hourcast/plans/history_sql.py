"""DuckDB SQL equivalents of the `hourcast.plans.history` queries."""

from __future__ import annotations

from collections.abc import Iterable

from hourcast.functions import weather
from hourcast.schemas import (
    CALENDAR,
    FEATURES,
    HISTORY,
    MEASURES,
    RAW_MEASURES,
    TARGETS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def calendar_columns_sql(time_expr: str) -> str:
    return (
        f"hour({time_expr})::INT AS hour, day({time_expr})::INT AS day, month({time_expr})::INT AS month, "
        f"(isodow({time_expr}) - 1)::INT AS weekday"
    )


def condition_label_sql(code_expr: str) -> str:
    cases = " ".join(
        f"WHEN {code} THEN '{label}'"
        for code, label in weather.CONDITION_LABELS.items()
    )
    return f"CASE trunc({code_expr}) {cases} ELSE 'Unknown' END"


RAW_HISTORY = f"""
SELECT city, time, {format_each("if(isnan({0}), NULL, {0}) AS {0}", RAW_MEASURES)}, {format_each("{0}", CALENDAR)} FROM hourly_obs
"""

_NUMBER = r"|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_LINES = r"regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')"

VALIDATED_LINES = rf"""
WITH files AS (SELECT *, {_LINES} AS lines FROM city_files),
lines AS (
    SELECT file_id, city, delivered_at, string_split(lines[1], ',') AS header,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
fields AS (
    SELECT *, len(string_split(line, ',')) AS width,
           {format_each("string_split(line, ',')[list_position(header, '{0}')] AS {0}", ["time", *RAW_MEASURES])}
    FROM lines WHERE line_no > 1 AND line <> ''
)
SELECT *, CASE
    WHEN width <> len(header) THEN 'field_count'
    WHEN try_cast(time AS TIMESTAMP) IS NULL
        OR NOT regexp_full_match(time, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'bad_time'
    WHEN {format_each(f"NOT regexp_full_match({{0}}, '{_NUMBER}')", RAW_MEASURES, " OR ")} THEN 'bad_number'
    WHEN {format_each("isinf(try_cast({0} AS DOUBLE))", RAW_MEASURES, " OR ")} THEN 'bad_number'
END AS reason
FROM fields
"""

VALID_LINES = f"""
SELECT file_id, city, time::TIMESTAMP AS time,
       {format_each("nullif(try_cast({0} AS DOUBLE), 'NaN') AS {0}", RAW_MEASURES)},
       {calendar_columns_sql("time::TIMESTAMP")}, delivered_at, line_no
FROM ({VALIDATED_LINES}) WHERE reason IS NULL
"""

LATEST_LINES = f"""
SELECT {format_each("{0}", HISTORY.names)}, file_id FROM ({VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
"""

INGEST_CITY_FILES = f"SELECT * EXCLUDE (delivered_at, line_no) FROM ({VALID_LINES})"

CITY_FILE_REJECTS = f"SELECT file_id, city, line_no, reason, line FROM ({VALIDATED_LINES}) WHERE reason NOT NULL"

CONFORM_FILE_HEADERS = f"""
WITH firsts AS (SELECT *, {_LINES}[1] AS line FROM city_files),
headers AS (SELECT *, if(line = '', [], string_split(line, ',')) AS header FROM firsts),
checked AS (
    SELECT *, [name FOR name IN {list(FEATURES)} IF NOT list_contains(header, name)] AS missing,
           [name FOR name IN header IF NOT list_contains({["time", *FEATURES]}, name)] AS dropped
    FROM headers
)
SELECT file_id, city, len(header)::INT AS n_columns,
       coalesce(array_to_string(missing, ','), '') AS missing_features,
       coalesce(array_to_string(dropped, ','), '') AS dropped_columns,
       len(missing) = 0 AND list_contains(header, 'time') AS conforms
FROM checked
"""

UPSERT_HISTORY = f"""
WITH history AS ({RAW_HISTORY}), revisions AS ({LATEST_LINES})
SELECT *, 'kept' AS action FROM history ANTI JOIN revisions USING (city, time)
UNION ALL SELECT * EXCLUDE (file_id), 'updated' FROM revisions SEMI JOIN history USING (city, time)
UNION ALL SELECT * EXCLUDE (file_id), 'inserted' FROM revisions ANTI JOIN history USING (city, time)
"""

PROFILE_HISTORY = f"""
SELECT city, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time, count(temp) AS n_temp,
       avg(temp) AS temp_mean, stddev_samp(temp) AS temp_std, min(temp) AS temp_min,
       quantile_cont(temp, 0.25) AS temp_q1, median(temp) AS temp_median,
       quantile_cont(temp, 0.75) AS temp_q3, max(temp) AS temp_max
FROM ({RAW_HISTORY}) GROUP BY city
"""

_MISSING = "'{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_missing FROM history"

NULLS_BY_CITY = f"""
WITH history AS ({RAW_HISTORY})
{format_each(f"SELECT city, {_MISSING} GROUP BY city", HISTORY.names[1:], " UNION ALL ")}
"""

NULLS_OVERALL = f"""
WITH history AS ({RAW_HISTORY})
SELECT *, n_missing / nullif(n_rows, 0) AS missing_share
FROM ({format_each(f"SELECT {_MISSING}", HISTORY.names, " UNION ALL ")})
"""

HOURLY_TEMPERATURE_PROFILE = f"""
SELECT city, hour, count(*) AS n_temp, avg(temp) AS mean_temp
FROM ({RAW_HISTORY}) WHERE temp NOT NULL GROUP BY city, hour
"""

_NAMED_NUMBERS = format_each(
    "{{name: '{0}', number: {0}::DOUBLE}}", RAW_MEASURES + CALENDAR
)

CORRELATION_BY_CITY = f"""
WITH listed AS (SELECT city, [{_NAMED_NUMBERS}] AS numbers FROM ({RAW_HISTORY})),
pairs AS (
    SELECT *, a.number NOT NULL AND b.number NOT NULL AS paired
    FROM (SELECT city, a, unnest(numbers) AS b FROM (SELECT *, unnest(numbers) AS a FROM listed))
)
SELECT city, a.name AS x, b.name AS y, count(*) FILTER (paired) AS n_pairs,
       if(count(DISTINCT a.number) FILTER (paired) > 1 AND count(DISTINCT b.number) FILTER (paired) > 1,
          corr(a.number, b.number), NULL) AS r
FROM pairs GROUP BY ALL
"""

TEMPERATURE_TREND = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY time, temp NULLS LAST) AS point_no, time, temp
FROM ({RAW_HISTORY})
"""

HISTORY_GAPS = """
SELECT *, date_diff('hour', last_before, first_after) - 1 AS missing_hours
FROM (
    SELECT city, lag(time) OVER (PARTITION BY city ORDER BY time) AS last_before, time AS first_after
    FROM hourly_obs
)
WHERE first_after > last_before + INTERVAL 1 HOUR
"""

CONDITION_LABELS = f"""
SELECT city, {condition_label_sql("coco")} AS condition, count(*) AS n_rows FROM hourly_obs GROUP BY ALL
"""

_MEDIAN = "SELECT '{0}' AS column_name, count({0}) AS n_values, median({0}::DOUBLE) AS median FROM history"

COLUMN_MEDIANS = f"""
WITH history AS (SELECT * REPLACE (coalesce(wpgt, 0) AS wpgt) FROM ({RAW_HISTORY}))
{format_each(_MEDIAN, FEATURES, " UNION ALL ")}
"""


def _flag_outliers_sql(history_query: str, partition_clause: str = "") -> str:
    impute_template = f"coalesce({{0}}, median({{0}}) OVER ({partition_clause}), median({{0}}) OVER ()) AS {{0}}"
    return f"""
    WITH prepared AS (SELECT * REPLACE (coalesce(wpgt, 0) AS wpgt) FROM ({history_query})),
    filled AS (SELECT DISTINCT city, time, {format_each(impute_template, MEASURES)}, {format_each("{0}", CALENDAR)} FROM prepared),
    quartiles AS (
        SELECT *, quantile_cont(temp, 0.25) OVER ({partition_clause}) AS q1, quantile_cont(temp, 0.75) OVER ({partition_clause}) AS q3
        FROM filled
    )
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           temp < lower_fence - 1e-9 AS cold, temp > upper_fence + 1e-9 AS hot
    FROM quartiles
    """


def _clean_history_sql(history_query: str, partition_clause: str = "") -> str:
    return f"SELECT city, time, {format_each('{0}', FEATURES)} FROM ({_flag_outliers_sql(history_query, partition_clause)}) WHERE NOT (cold OR hot)"


def _attach_labels_sql(cleaned_query: str) -> str:
    return f"""
    SELECT time, {format_each("{0}", FEATURES)}, city, {format_each("lead({0}) OVER series AS target_{0}", TARGETS)},
           lead(time) OVER series AS next_time
    FROM ({cleaned_query}) WINDOW series AS (PARTITION BY city ORDER BY time, {format_each("{0}", MEASURES)})
    """


CLEAN_HISTORY = _clean_history_sql(RAW_HISTORY)

CLEAN_HISTORY_BY_CITY = _clean_history_sql(RAW_HISTORY, "PARTITION BY city")

TEMPERATURE_FENCES = f"""
SELECT count(*) AS n_rows, {format_each("max({0}) AS {0}", ["q1", "q3", "lower_fence", "upper_fence"])},
       count(*) FILTER (cold) AS n_below, count(*) FILTER (hot) AS n_above
FROM ({_flag_outliers_sql(RAW_HISTORY)})
"""

CLEANING_FUNNEL = f"""
WITH raw AS (
    SELECT city, count(*) AS n_raw,
           count(*) FILTER (temp + dwpt + rhum + prcp + wdir + wspd + pres + coco IS NULL) AS n_incomplete
    FROM ({RAW_HISTORY}) GROUP BY city
)
SELECT city, n_raw, n_incomplete, n_raw - count(*) AS n_repeats, count(*) FILTER (cold) AS n_too_cold,
       count(*) FILTER (hot) AS n_too_hot, count(*) FILTER (NOT (cold OR hot)) AS n_clean
FROM raw JOIN ({_flag_outliers_sql(RAW_HISTORY)}) USING (city) GROUP BY city, n_raw, n_incomplete
"""

LABEL_NEXT_ROW = (
    f"SELECT * EXCLUDE (next_time) FROM ({_attach_labels_sql(CLEAN_HISTORY)})"
)

LABEL_STRICT_NEXT_HOUR = f"""
{LABEL_NEXT_ROW} WHERE next_time = time + INTERVAL 1 HOUR AND {format_each("target_{0} NOT NULL", TARGETS, " AND ")}
"""

EXPORT_TRAINING_TABLE = f"SELECT * EXCLUDE (next_time) FROM ({_attach_labels_sql(_clean_history_sql(VALID_LINES))})"

MERGED_TRAINING_TABLE = f"SELECT * EXCLUDE (next_time) FROM ({_attach_labels_sql(_clean_history_sql(UPSERT_HISTORY))})"
