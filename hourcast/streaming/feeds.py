"""Streaming jobs that ingest external feeds: history files, live readings and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    zeroifnull,
)

from hourcast import schemas
from hourcast.functions.times import due_time, truncate_to_hour, utc_date
from hourcast.functions.weather import condition_label
from hourcast.operators.city_hours import CityHours
from hourcast.operators.grouping import keep_last_per_key
from hourcast.schemas import (
    BOOLEAN,
    DATE,
    TIMESTAMP,
    LONG,
    MEASURES,
    TARGETS,
    STRING,
    columns_of_type,
    struct,
)
from hourcast.scratch import materialize
from hourcast.session import run_concurrently
from hourcast.sources import forecasts, live
from hourcast.sources.forecasts import DAILY
from hourcast.sources.formats import ensure_min_parallelism
from hourcast.sources.history import bad_lines_table, history_table, merge_files
from hourcast.streaming.base import StreamJob

_FETCH_FIELDS = {"city": STRING, "payload_id": LONG, "fetched_at": TIMESTAMP}
_FETCH_ORDER = ("fetched_at", "payload_id")


class IngestCityFiles(StreamJob):
    """Upsert incoming files into the history table by city and hour; later deliveries overwrite earlier ones."""

    def __init__(self, spark: SparkSession, deliveries: str, output: str):
        super().__init__(spark, output)
        self.deliveries = deliveries
        self.history = history_table(spark, output)
        self.bad_lines = bad_lines_table(spark, output)

    def source(self) -> DataFrame:
        return self.files(self.deliveries, schemas.DELIVERIES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_files(batch_df, self.output)

    def result(self) -> DataFrame:
        return self.history.read().select(*schemas.HISTORY.names, "file_id")


class CurrentConditions(StreamJob):
    """Maintain the latest valid reading and its condition label for each city.

    One row per city is small enough for Spark's state store, so each batch emits only the affected cities.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, payloads: str, output: str):
        super().__init__(spark, output)
        self.payloads = payloads
        self.conditions = self.table(
            "conditions",
            struct(**_FETCH_FIELDS, **columns_of_type(MEASURES), condition=STRING),
            ["city"],
        )

    def source(self) -> DataFrame:
        readings_df = live.readings(
            live.parse_payloads(self.files(self.payloads, schemas.LIVE_PAYLOADS))
        )
        return keep_last_per_key(readings_df, ["city"], _FETCH_ORDER).withColumn(
            "condition", condition_label("coco")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.conditions.put(batch_df)

    def result(self) -> DataFrame:
        return self.conditions.read()


class HourlyReadings(StreamJob):
    """Aggregate the live feed by city and UTC hour, recomputing an hour when a late reading arrives."""

    _READINGS = struct(**_FETCH_FIELDS, **columns_of_type(TARGETS))
    _HOURS = struct(
        city=STRING,
        hour_start=TIMESTAMP,
        n_readings=LONG,
        **columns_of_type(["temp_min", "temp_max", *TARGETS]),
    )

    def __init__(self, spark: SparkSession, payloads: str, output: str):
        super().__init__(spark, output)
        self.payloads = payloads
        self.readings = self.table(
            "readings", self._READINGS, ["payload_id"], utc_date("fetched_at")
        )
        self.hours = self.table(
            "hours", self._HOURS, ["city", "hour_start"], utc_date("hour_start")
        )

    def source(self) -> DataFrame:
        return self.files(self.payloads, schemas.LIVE_PAYLOADS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            live.readings(live.parse_and_deduplicate(batch_df)).select(
                *self._READINGS.names
            )
        )
        affected_hours, _ = run_concurrently(
            self.spark,
            [
                lambda: CityHours(incoming_df, "fetched_at"),
                lambda: self.readings.insert_new(incoming_df),
            ],
        )
        hourly_df = (
            affected_hours.rows_of(self.readings, "fetched_at")
            .groupBy("city", truncate_to_hour("fetched_at").alias("hour_start"))
            .agg(
                count("*").alias("n_readings"),
                F.min("temp").alias("temp_min"),
                F.max("temp").alias("temp_max"),
                max_by(F.struct(*TARGETS), F.struct(*_FETCH_ORDER)).alias("latest"),
            )
        )
        self.hours.put(hourly_df.select("*", "latest.*"))

    def result(self) -> DataFrame:
        return self.hours.read()


class FeedHealth(StreamJob):
    """Count the live feed's rows, distinct payloads, invalid payloads and late arrivals by day.

    A payload is counted in the first batch that contains it. Each daily row stores the last applied batch
    ID, so a replayed batch is not double-counted.
    """

    _COUNTS = ("n_rows", "n_payloads", "n_invalid", "n_late")
    _SEEN = struct(
        payload_id=LONG, fetch_date=DATE, batch_id=LONG, invalid=BOOLEAN, late=BOOLEAN
    )
    _DAYS = struct(fetch_date=DATE, batch_id=LONG, **columns_of_type(_COUNTS, LONG))

    def __init__(self, spark: SparkSession, payloads: str, output: str):
        super().__init__(spark, output)
        self.payloads = payloads
        self.seen = self.table("seen", self._SEEN, ["payload_id"], col("fetch_date"))
        self.days = self.table("days", self._DAYS, ["fetch_date"])

    def source(self) -> DataFrame:
        return self.files(self.payloads, schemas.LIVE_PAYLOADS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long")
        incoming_df = live.parse_payloads(ensure_min_parallelism(batch_df)).select(
            "payload_id",
            utc_date("fetched_at").alias("fetch_date"),
            batch_id_col.alias("batch_id"),
            isnotnull("reason").alias("invalid"),
            (col("landed_at") > due_time("fetched_at")).alias("late"),
        )
        incoming_df = materialize(incoming_df)
        self.seen.insert_new(incoming_df.distinct())

        row_counts_df = incoming_df.groupBy("fetch_date").agg(
            count("*").alias("n_rows")
        )
        new_payloads_df = self.seen.read(self.seen.days_of(incoming_df)).filter(
            col("batch_id") == batch_id_col
        )
        payload_counts_df = new_payloads_df.groupBy("fetch_date").agg(
            count("*").alias("n_payloads"),
            count_if("invalid").alias("n_invalid"),
            count_if("late").alias("n_late"),
        )
        previous_totals_df = self.days.read().join(
            row_counts_df, "fetch_date", "left_semi"
        )
        totals_df = (
            previous_totals_df.unionByName(row_counts_df, allowMissingColumns=True)
            .unionByName(payload_counts_df, allowMissingColumns=True)
            .groupBy("fetch_date")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in self._COUNTS))
        )
        self.days.upsert(totals_df.withColumn("batch_id", batch_id_col), ["batch_id"])

    def result(self) -> DataFrame:
        return self.days.read().drop("batch_id")


class LatestDailyForecast(StreamJob):
    """Maintain the provider's latest forecast for each place and day."""

    _FORECASTS = struct(
        place_id=LONG,
        date=DATE,
        response_id=LONG,
        fetched_at=TIMESTAMP,
        **columns_of_type(DAILY.variables),
    )

    def __init__(self, spark: SparkSession, payloads: str, output: str):
        super().__init__(spark, output)
        self.payloads = payloads
        self.forecasts = self.table(
            "forecasts", self._FORECASTS, ["place_id", "date"], col("date")
        )
        self.rejects = self.table(
            "rejects", forecasts.REJECTS, ["response_id"], utc_date("fetched_at")
        )

    def source(self) -> DataFrame:
        return self.files(self.payloads, schemas.FORECAST_PAYLOADS).filter(
            col("kind") == DAILY.name
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(forecasts.parse_responses(batch_df, DAILY))
        run_concurrently(
            self.spark,
            [
                lambda: self.forecasts.upsert(
                    forecasts.flatten(parsed_df, DAILY), ["fetched_at", "response_id"]
                ),
                lambda: self.rejects.insert_new(forecasts.rejects(parsed_df)),
            ],
        )

    def result(self) -> DataFrame:
        return self.forecasts.read()
