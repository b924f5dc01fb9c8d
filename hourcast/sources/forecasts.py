"""Parse forecast API responses, which contain one array of times and one array per variable."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from hourcast import schemas
from hourcast.functions.json_bodies import parse_json_object
from hourcast.functions.times import parse_date, parse_minute
from hourcast.functions.values import all_not_null, evaluate_once

_RESPONSE_FIELDS = {
    "response_id": schemas.LONG,
    "place_id": schemas.LONG,
    "fetched_at": schemas.TIMESTAMP,
}
REJECTS = schemas.struct(
    **_RESPONSE_FIELDS, reason=schemas.STRING, payload=schemas.STRING
)


@dataclass(frozen=True)
class ForecastKind:
    """Parsing configuration for daily or hourly forecast responses."""

    name: str
    variables: tuple[str, ...]
    parse_time: Callable[[Column], Column]
    time_columns: tuple[str, ...]


DAILY = ForecastKind("daily", schemas.DAILY_VARIABLES, parse_date, ("date",))
HOURLY = ForecastKind(
    "hourly", schemas.HOURLY_VARIABLES, parse_minute, ("datetime", "date")
)
KINDS = {kind.name: kind for kind in (DAILY, HOURLY)}


def parse_responses(payloads: DataFrame, kind: ForecastKind) -> DataFrame:
    """Deduplicate responses of the given kind and parse them into typed arrays, with a `reason` if invalid.

    A response is accepted or rejected as a whole. Padding or truncating an array would misalign values and times.
    """
    array_columns = ["time", *kind.variables]
    forecast_schema = schemas.struct(
        time=ArrayType(schemas.STRING),
        **schemas.columns_of_type(kind.variables, ArrayType(schemas.DOUBLE)),
    )
    body = parse_json_object("payload", schemas.struct(**{kind.name: forecast_schema}))
    same_length = expr(
        " AND ".join(f"size({name}) = size(time)" for name in kind.variables)
    )
    reason = (
        when(isnull("payload"), "no_body")
        .when(isnull("body"), "not_json")
        .when(~all_not_null(array_columns), "missing_list")
        .when(~same_length, "unequal_lists")
        .when(exists("time", isnull), "bad_time")
    )
    return (
        payloads.filter(col("kind") == kind.name)
        .dropDuplicates(["response_id"])
        .select(*_RESPONSE_FIELDS, "payload", body.alias("body"))
        .select("*", f"body.{kind.name}.*")
        .withColumn("time", evaluate_once(transform("time", kind.parse_time)))
        .withColumn("reason", reason)
        .select(
            *_RESPONSE_FIELDS,
            *array_columns,
            "reason",
            when(isnotnull("reason"), col("payload")).alias("payload"),
        )
    )


def flatten(parsed_df: DataFrame, kind: ForecastKind) -> DataFrame:
    """Explode valid responses into one row per forecast time. Times stay in the location's local time."""
    return (
        parsed_df.filter("reason IS NULL")
        .select(*_RESPONSE_FIELDS, inline(arrays_zip("time", *kind.variables)))
        .withColumns({"datetime": col("time"), "date": col("time").cast("date")})
        .select(*_RESPONSE_FIELDS, *kind.time_columns, *kind.variables)
    )


def rejects(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(*REJECTS.names)
