"""Fixed-interval forecast series: a start and exclusive end in epoch seconds, a step, and positional value arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    posexplode,
    size,
    when,
)

from hourcast.functions.values import nan_to_null, all_not_null
from hourcast.schemas import SERIES_VARIABLES

# The largest offset from the Unix epoch, in seconds, that a timestamp can represent.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _rejection_reason() -> Column:
    # Use decimal arithmetic because the bounds of a corrupt series may overflow a long.
    start, end, step = (
        col(c).cast("decimal(20)") for c in ("start_epoch", "end_epoch", "step_seconds")
    )
    length = size(SERIES_VARIABLES[0])
    last_epoch = start + (length - 1) * step
    matches_time_range = when(end <= start, length == 0).otherwise(
        (last_epoch < end) & (last_epoch + step >= end)
    )
    same_length = size(array_distinct(array(*map(size, SERIES_VARIABLES)))) == 1
    return (
        when(step <= 0, "bad_step")
        .when(~all_not_null(SERIES_VARIABLES), "missing_list")
        .when(~(same_length & matches_time_range), "wrong_length")
        .when(
            (length > 0)
            & (greatest(F.abs(start), F.abs(last_epoch)) > _MAX_EPOCH_SECONDS),
            "bad_time",
        )
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Explode each valid series into one row per time step."""
    id_columns = ["series_id", "latitude", "longitude"]
    points = posexplode(arrays_zip(*SERIES_VARIABLES)).alias("index", "values")
    return (
        series.filter(_rejection_reason().isNull())
        .select(*id_columns, "start_epoch", "step_seconds", points)
        .select(
            *id_columns,
            expr("timestamp_seconds(start_epoch + index * step_seconds) AS valid_at"),
            *(nan_to_null(f"values.{name}").alias(name) for name in SERIES_VARIABLES),
        )
    )


def rejects(series: DataFrame) -> DataFrame:
    """Return the full rows of series whose values can't be aligned to timestamps, with the rejection reason."""
    return series.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def get_distinct_locations(series: DataFrame) -> DataFrame:
    """Return each distinct location with its response count and latest fetch time, including invalid series."""
    return series.groupBy(
        "latitude", "longitude", "elevation", "utc_offset_seconds"
    ).agg(count("*").alias("n_responses"), F.max("fetched_at").alias("last_fetched_at"))
