"""Meteorological formulas and condition code lookup tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    expr,
    hypot,
    lit,
    ln,
    radians,
    sin,
    try_divide,
    try_element_at,
    when,
)

from hourcast.functions.values import as_column

# Coefficients of the Magnus approximation for vapour pressure over water; the second is in °C.
MAGNUS_SLOPE = 17.27
MAGNUS_OFFSET = 237.7

# Maps half-open [start, end) ranges of the live provider's weather ids to condition codes.
# All other ids default to code 0.
PROVIDER_ID_RANGES = {
    (200, 300): 95,
    (300, 400): 51,
    (500, 600): 61,
    (600, 700): 71,
    (700, 800): 45,
    (801, 900): 3,
}

# WMO weather interpretation codes and their display labels.
CONDITION_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Freezing drizzle (light)",
    57: "Freezing drizzle (dense)",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Freezing rain (light)",
    67: "Freezing rain (heavy)",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}
UNKNOWN_CONDITION = "Unknown"

# Tolerance for treating a resultant wind vector as zero (no direction) and an angle as due north.
_EPSILON = 1e-6


def dew_point(temp: Column | str, rhum: Column | str) -> Column:
    """Compute the dew point (°C) from temperature (°C) and relative humidity (percent); null if undefined."""
    temp, rhum = as_column(temp), as_column(rhum)
    gamma = try_divide(MAGNUS_SLOPE * temp, MAGNUS_OFFSET + temp) + ln(rhum / 100)
    return try_divide(MAGNUS_OFFSET * gamma, MAGNUS_SLOPE - gamma)


def condition_code(provider_id: Column | str) -> Column:
    """Map a live provider weather id to the numeric condition code used as a model feature."""
    provider_id = as_column(provider_id)
    matches = [
        when((provider_id >= start) & (provider_id < end), float(code))
        for (start, end), code in PROVIDER_ID_RANGES.items()
    ]
    return coalesce(*matches, lit(0.0))


def condition_label(code: Column | str) -> Column:
    """Look up the label for a condition code, truncated to an integer; return `Unknown` if null or unmapped."""
    labels = expr(
        "map({})".format(
            ", ".join(f"{key}, '{label}'" for key, label in CONDITION_LABELS.items())
        )
    )
    return coalesce(
        try_element_at(labels, as_column(code).try_cast("int")), lit(UNKNOWN_CONDITION)
    )


def dominant_direction(speed: Column | str, direction: Column | str) -> Column:
    """Aggregate wind vectors into their resultant direction, in [0, 360); return null if they cancel out."""
    speed = as_column(speed)
    angle = radians(direction)
    east = F.sum(speed * sin(angle))
    north = F.sum(speed * cos(angle))
    degrees = F.degrees(atan2(east, north))
    bearing = (
        when(F.abs(degrees) <= _EPSILON, 0.0)
        .when(degrees < 0, degrees + 360)
        .otherwise(degrees)
    )
    return when(hypot(east, north) >= _EPSILON, bearing)
