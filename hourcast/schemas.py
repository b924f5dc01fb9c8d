"""Column name constants and explicit schemas for all input tables. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Hourly measures as stations report them: temperature, dew point, humidity, precipitation, snow depth, wind
# direction, wind speed, gust, pressure, sunshine minutes and condition code.
RAW_MEASURES = (
    "temp",
    "dwpt",
    "rhum",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "coco",
)
SPARSE_MEASURES = ("snow", "tsun")
MEASURES = tuple(name for name in RAW_MEASURES if name not in SPARSE_MEASURES)
CALENDAR = ("hour", "day", "month", "weekday")

# The served models use every feature plus the city; model comparisons use the core features.
FEATURES = MEASURES + CALENDAR
CORE_FEATURES = ("temp", "rhum", "pres", "wspd", "wpgt") + CALENDAR

TARGETS = ("temp", "rhum", "pres", "wspd")
LABELS = tuple(f"target_{target}" for target in TARGETS)
DISPLAY_NAMES = {
    "temp": "temperature",
    "rhum": "humidity",
    "pres": "pressure",
    "wspd": "wind_speed",
}

# The ledger uses "hum" for humidity and refers to the four targets as metrics.
LEDGER_NAMES = {name: "hum" if name == "rhum" else name for name in MEASURES}
METRICS = tuple(LEDGER_NAMES[target] for target in TARGETS)
CURRENT_COLUMNS = tuple(f"current_{LEDGER_NAMES[name]}" for name in MEASURES)
PREDICTED_COLUMNS = tuple(f"pred_{metric}" for metric in METRICS)
ACTUAL_COLUMNS = tuple(f"actual_{metric}" for metric in METRICS)

# Variables in the forecast provider's daily, hourly and fixed-interval time series responses.
DAILY_VARIABLES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "windspeed_10m_max",
    "winddirection_10m_dominant",
    "cloudcover_mean",
    "uv_index_max",
)
HOURLY_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dewpoint_2m",
    "apparent_temperature",
    "windspeed_10m",
    "winddirection_10m",
    "precipitation",
    "precipitation_probability",
    "pressure_msl",
    "cloudcover",
    "uv_index",
)
SERIES_VARIABLES = ("temperature_2m", "relative_humidity_2m")

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(
    names: Iterable[str], data_type: DataType = DOUBLE
) -> dict[str, DataType]:
    """Map each column name to `data_type`, for unpacking into `struct`."""
    return dict.fromkeys(names, data_type)


def columns_of(schema: StructType) -> dict[str, DataType]:
    """Map a schema's column names to their data types, for unpacking into `struct`."""
    return {field.name: field.dataType for field in schema}


CITY_CSV = struct(time=TIMESTAMP_NTZ, **columns_of_type(RAW_MEASURES))
HISTORY = struct(city=STRING, **columns_of(CITY_CSV), **columns_of_type(CALENDAR, INT))
DELIVERIES = struct(file_id=LONG, city=STRING, delivered_at=TIMESTAMP, content=STRING)
TRAINING = struct(
    time=TIMESTAMP_NTZ,
    **columns_of_type(MEASURES),
    **columns_of_type(CALENDAR, INT),
    city=STRING,
    **columns_of_type(LABELS),
)
WEIGHTS = struct(version=STRING, target=STRING, term=STRING, city=STRING, weight=DOUBLE)
LIVE_PAYLOADS = struct(
    payload_id=LONG,
    city=STRING,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    payload=STRING,
)
LEDGER = struct(
    id=LONG,
    city=STRING,
    **columns_of_type(CURRENT_COLUMNS + PREDICTED_COLUMNS + ACTUAL_COLUMNS),
    timestamp=STRING,
)
ACTUAL_UPDATES = struct(
    update_id=LONG,
    prediction_id=LONG,
    recorded_at=TIMESTAMP,
    **columns_of_type(ACTUAL_COLUMNS),
)
PLACES = struct(
    place_id=LONG, city=STRING, latitude=DOUBLE, longitude=DOUBLE, importance=DOUBLE
)
FORECAST_REQUESTS = struct(
    request_id=LONG, requested_at=TIMESTAMP, city_text=STRING, day_text=STRING
)
FORECAST_PAYLOADS = struct(
    response_id=LONG, place_id=LONG, kind=STRING, fetched_at=TIMESTAMP, payload=STRING
)
SERIES_RESPONSES = struct(
    series_id=LONG,
    fetched_at=TIMESTAMP,
    **columns_of_type(("latitude", "longitude", "elevation")),
    utc_offset_seconds=INT,
    **columns_of_type(("start_epoch", "end_epoch", "step_seconds"), LONG),
    **columns_of_type(SERIES_VARIABLES, ArrayType(DOUBLE)),
)

# Schemas of the tables in a data directory. Each table is stored as <name>.parquet.
TABLES = {
    "hourly_obs": HISTORY,
    "city_files": DELIVERIES,
    "training_rows": TRAINING,
    "model_weights": WEIGHTS,
    "live_payloads": LIVE_PAYLOADS,
    "prediction_log": LEDGER,
    "actual_updates": ACTUAL_UPDATES,
    "places": PLACES,
    "forecast_requests": FORECAST_REQUESTS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "series_responses": SERIES_RESPONSES,
}
