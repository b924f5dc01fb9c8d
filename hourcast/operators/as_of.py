"""As-of join: match each row to the latest preceding event for its key, without a per-key cross product."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
)

from hourcast.operators.ordering import running_max

_BUCKET = timedelta(days=1)
_SALTS_PER_INSTANT = 1024


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    *,
    key: str,
    probe_time: str,
    probe_id: str,
    event_time: str,
    event_id: str,
    within: timedelta | None = None,
) -> DataFrame:
    """Left join each probe row to the latest event with the same join key at or before the probe's timestamp.

    Ties are broken by the highest `event_id`. If `within` is set, the event's age at the probe's timestamp must be
    strictly less than that tolerance.

    To avoid a per-key cross product, both sides are unioned, shuffled once, and scanned with a running maximum
    per day and key. This also mitigates skew: a hot key is split by day, a hot day by time range, and a hot
    timestamp by salt. Rows with a null key or timestamp cannot match and bypass the scan. The remaining output
    is range-partitioned by day.
    """
    event_cols = [
        event_time,
        event_id,
        *(c for c in events_df.columns if c not in (key, event_time, event_id)),
    ]
    probe_cols = [name for name in probes_df.columns if name != key]
    is_joinable = isnotnull(key) & isnotnull(probe_time)
    bucketed_probes_df = probes_df.filter(is_joinable).select(
        key,
        _bucket(col(probe_time)).alias("_bucket"),
        _timeline_sort_key(probe_time, probe_id, first_salt=_SALTS_PER_INSTANT),
        struct(*probe_cols).alias("_probe"),
    )
    bucketed_events_df = events_df.dropna(subset=[key, event_time]).select(
        key,
        _bucket(col(event_time)).alias("_bucket"),
        _timeline_sort_key(event_time, event_id, first_salt=0),
        struct(*event_cols).alias("_event"),
    )
    if within is None or within > _BUCKET:
        # Events carried forward from earlier buckets have a null `_at`, so they sort first in their bucket.
        bucketed_events_df = bucketed_events_df.unionByName(
            _latest_event_before_bucket(bucketed_events_df, bucketed_probes_df, key),
            allowMissingColumns=True,
        )
    else:
        bucketed_events_df = bucketed_events_df.withColumn(
            "_bucket",
            explode(sequence("_bucket", _bucket(col("_at.time") + lit(within)))),
        )

    timeline_df = bucketed_events_df.unionByName(
        bucketed_probes_df, allowMissingColumns=True
    )
    joined_df = running_max(timeline_df, ["_bucket", key], "_at", "_event").filter(
        isnotnull("_probe")
    )
    if within is not None:
        is_within_tolerance = col("_event")[event_time] > col("_at.time") - lit(within)
        joined_df = joined_df.withColumn(
            "_event", when(is_within_tolerance, col("_event"))
        )
    return joined_df.select(key, "_probe.*", "_event.*").unionByName(
        probes_df.filter(~is_joinable), allowMissingColumns=True
    )


def _bucket(time: Column) -> Column:
    return floor(unix_seconds(time) / _BUCKET.total_seconds())


def _timeline_sort_key(time: str, row_id: str, first_salt: int) -> Column:
    """Build the (time, salt) sort key. Events use lower salts so they sort before probes with the same timestamp."""
    salt = pmod(F.hash(row_id), lit(_SALTS_PER_INSTANT)) + first_salt
    return struct(col(time).alias("time"), salt.alias("salt")).alias("_at")


def _latest_event_before_bucket(
    events_df: DataFrame, probes_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest event before each bucket that has probes. The window has at most one row per key and day."""
    buckets_df = (
        events_df.select(key, (col("_bucket") + 1).alias("_bucket"), "_event")
        .unionByName(
            probes_df.select(key, "_bucket", lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .groupBy(key, "_bucket")
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
    )
    cumulative_window = Window.partitionBy(key).orderBy("_bucket")
    return (
        buckets_df.withColumn("_event", F.max("_event").over(cumulative_window))
        .filter("_asked")
        .drop("_asked")
    )
