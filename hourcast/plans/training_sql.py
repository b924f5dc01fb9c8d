"""DuckDB SQL equivalents of the SQL-expressible queries in `hourcast.plans.training`."""

from __future__ import annotations

from hourcast.plans.history_sql import LABEL_NEXT_ROW, format_each
from hourcast.schemas import FEATURES, LABELS


def rmse_sql(predicted: str, actual: str) -> str:
    return f"sqrt(avg(({predicted} - {actual}) ** 2))"


def r2_sql(predicted: str, actual: str) -> str:
    non_null_filter = f"FILTER ({predicted} - {actual} NOT NULL)"
    return f"""CASE
        WHEN count(*) {non_null_filter} < 2 THEN NULL
        WHEN count(DISTINCT {actual}) {non_null_filter} = 1 THEN bool_and({predicted} = {actual})::DOUBLE
        ELSE 1 - avg(({predicted} - {actual}) ** 2) / var_pop({actual}) {non_null_filter}
    END"""


LABELLED_ROWS = (
    f"SELECT * FROM training_rows WHERE {format_each('{0} NOT NULL', LABELS, ' AND ')}"
)

ORDERED_SPLIT = f"""
SELECT position, if(position * 5 <= count(*) OVER () * 4, 'train', 'test') AS split, * EXCLUDE (position)
FROM (
    SELECT *, row_number() OVER (ORDER BY city, time, {format_each("{0}", FEATURES + LABELS)}) AS position
    FROM ({LABELLED_ROWS})
)
"""

CITY_HOLDOUT_ACCURACY = f"""
WITH examples AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY time, {format_each("{0}", FEATURES)}) * 5
              <= count(*) OVER (PARTITION BY city) * 4 AS trains
    FROM ({LABEL_NEXT_ROW}) WHERE target_temp NOT NULL
),
fitted AS (
    SELECT {{
        slope: if(min(temp) = max(temp), 0, regr_slope(target_temp, temp)), x: avg(temp), y: avg(target_temp)
    }}
    FROM examples WHERE trains
),
scored AS (
    SELECT *, if(trains, NULL, line.y + line.slope * (temp - line.x)) AS predicted
    FROM (SELECT *, (FROM fitted) AS line FROM examples)
)
SELECT city, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       {rmse_sql("predicted", "target_temp")} AS rmse, {r2_sql("predicted", "target_temp")} AS r2
FROM scored GROUP BY city
"""
