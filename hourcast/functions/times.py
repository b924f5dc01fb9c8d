"""Date and timestamp expressions.

Two timestamp types are used: absolute instants (TIMESTAMP) and timezone-naive timestamps (TIMESTAMP_NTZ).
Conversions between them use UTC, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    expr,
    hour,
    lit,
    month,
    overlay,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from hourcast.functions.values import as_column

HORIZON = timedelta(hours=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def _parse(text: Column | str, pattern: str, data_type: str) -> Column:
    # A cast alone would accept partial dates, time zone suffixes and surrounding spaces.
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column | str) -> Column:
    """Strictly parse `yyyy-MM-dd` as a date; return null for any other format or an invalid date."""
    return _parse(text, _DATE, "date")


def parse_minute(text: Column | str) -> Column:
    """Strictly parse `yyyy-MM-ddTHH:mm` as TIMESTAMP_NTZ; return null if invalid."""
    return _parse(text, rf"{_DATE}T\d\d:\d\d", "timestamp_ntz")


def parse_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, with a space or `T` separator, as TIMESTAMP_NTZ; return null if invalid."""
    return _parse(text, rf"{_DATE}[ T]\d\d:\d\d:\d\d", "timestamp_ntz")


def ntz_to_epoch_seconds(timestamp_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since 1970-01-01 00:00, ignoring daylight saving time."""
    return (as_column(timestamp_ntz) - expr(_EPOCH)).cast("long")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def utc_date(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def parse_utc_timestamp(iso_text: Column | str) -> Column:
    """Parse an ISO string with no time zone suffix, such as a ledger timestamp, as UTC."""
    return concat(iso_text, lit("Z")).try_cast("timestamp")


def issue_date(iso_text: Column | str = "timestamp") -> Column:
    """Extract the date from a ledger timestamp string, without time zone conversion."""
    return substring(iso_text, 1, 10).try_cast("date")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    """Shift a timestamp forward or back by whole elapsed hours, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * 3_600_000_000)


def due_time(issued_at: Column | str) -> Column:
    """Return a prediction's target time: its issue time plus the forecast horizon."""
    return as_column(issued_at) + lit(HORIZON)


def format_iso_seconds(timestamp_ntz: Column | str) -> Column:
    """Format a TIMESTAMP_NTZ as `yyyy-MM-ddTHH:mm:ss`, truncating fractional seconds."""
    return overlay(
        substring(as_column(timestamp_ntz).cast("string"), 1, 19), lit("T"), 11
    )


def format_hour_minute(timestamp_ntz: Column | str) -> Column:
    """Format a TIMESTAMP_NTZ as `HH:mm`."""
    return substring(as_column(timestamp_ntz).cast("string"), 12, 5)


def month_name(date: Column | str) -> Column:
    """Return the full English month name of a date."""
    return date_format(date, "MMMM")


def calendar_features(timestamp_ntz: Column | str) -> dict[str, Column]:
    """Return the hour, day of month, month and weekday (Monday = 0) of a TIMESTAMP_NTZ, for `withColumns`."""
    return {
        "hour": hour(timestamp_ntz),
        "day": dayofmonth(timestamp_ntz),
        "month": month(timestamp_ntz),
        "weekday": weekday(timestamp_ntz),
    }
