"""Parse current-weather API responses into readings of the nine measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import ArrayType

from hourcast import schemas
from hourcast.functions.json_bodies import parse_json_object
from hourcast.functions.times import utc_date
from hourcast.functions.values import all_not_null
from hourcast.functions.weather import condition_code, dew_point
from hourcast.sources import formats
from hourcast.sources.stored_table import StoredTable

# The subset of response fields to parse.
BODY_SCHEMA = schemas.struct(
    main=schemas.struct(**schemas.columns_of_type(["temp", "humidity", "pressure"])),
    wind=schemas.struct(**schemas.columns_of_type(["speed", "gust", "deg"])),
    rain=schemas.struct(**schemas.columns_of_type(["1h"])),
    weather=ArrayType(schemas.struct(id=schemas.DOUBLE)),
)

# JSON field path for each measure. The provider omits the optional fields when there is no wind or rain.
REQUIRED_FIELDS = {
    "temp": "main.temp",
    "rhum": "main.humidity",
    "pres": "main.pressure",
}
OPTIONAL_FIELDS = {
    "wspd": "wind.speed",
    "wpgt": "wind.gust",
    "wdir": "wind.deg",
    "prcp": "rain.`1h`",
}

_FETCH_FIELDS = {
    "payload_id": schemas.LONG,
    "city": schemas.STRING,
    "fetched_at": schemas.TIMESTAMP,
}
READINGS = schemas.struct(**_FETCH_FIELDS, **schemas.columns_of_type(schemas.MEASURES))
REJECTS = schemas.struct(**_FETCH_FIELDS, reason=schemas.STRING, payload=schemas.STRING)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the measure columns and, for invalid payloads, the first applicable `reason`. Supports streaming.

    Only rejected rows keep the raw payload, which reduces downstream shuffle and storage size.
    """
    reason = (
        when(isnull("payload"), "no_body")
        .when(isnull("_body"), "not_json")
        .when(~all_not_null(REQUIRED_FIELDS), "no_measures")
        .when(isnull("_weather_id"), "no_condition")
    )
    return (
        payloads.select("*", parse_json_object("payload", BODY_SCHEMA).alias("_body"))
        .selectExpr(
            "*",
            *(
                f"_body.{field_path} AS {name}"
                for name, field_path in REQUIRED_FIELDS.items()
            ),
            *(
                f"nvl(_body.{field_path}, 0) AS {name}"
                for name, field_path in OPTIONAL_FIELDS.items()
            ),
            "get(_body.weather, 0).id AS _weather_id",
        )
        .withColumns(
            {
                "reason": reason,
                "dwpt": dew_point("temp", "rhum"),
                "coco": condition_code("_weather_id"),
            }
        )
        .withColumn("payload", when(isnotnull("reason"), col("payload")))
        .drop("_body", "_weather_id")
    )


def parse_and_deduplicate(payloads: DataFrame) -> DataFrame:
    """Parse and deduplicate the payloads of a scan or batch. Redelivered payloads are exact duplicates."""
    return parse_payloads(
        formats.ensure_min_parallelism(payloads.drop("landed_at"))
    ).distinct()


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read, parse and deduplicate the payloads in a Parquet table."""
    return parse_and_deduplicate(formats.read(spark, path, schemas.LIVE_PAYLOADS))


def readings(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").select(*READINGS.names)


def rejects(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(*REJECTS.names)


def rejects_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the quarantine table for an incremental job's rejected payloads."""
    return StoredTable(
        spark, f"{folder}/rejects", REJECTS, ["payload_id"], utc_date("fetched_at")
    )
