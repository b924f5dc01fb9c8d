"""Feature preparation for scoring observations, live readings and ledger rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from hourcast.functions.times import calendar_features, to_utc_ntz
from hourcast.functions.values import count_nulls, nan_to_null
from hourcast.operators.joins import LookupTable
from hourcast.operators.ordering import add_global_row_number
from hourcast.schemas import CURRENT_COLUMNS, FEATURES, MEASURES

# Serving-time defaults for missing measures: zero, except "mainly clear" for the condition code.
SERVING_DEFAULTS = {**dict.fromkeys(MEASURES, 0.0), "coco": 1.0}


def conform_to_feature_schema(
    df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, the features in order as doubles, and `city`. Missing or NaN values become null."""
    input_columns = set(df.columns)

    def build_cast_expr(name: str, data_type: str) -> str:
        return (
            f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {data_type})"
        )

    feature_exprs = [
        f"nanvl({build_cast_expr(name, 'DOUBLE')}, NULL) AS `{name}`"
        for name in features
    ]
    return df.selectExpr(
        *(f"`{name}`" for name in keep),
        *feature_exprs,
        f"{build_cast_expr('city', 'STRING')} AS city",
    )


def serving_rows(observations: DataFrame) -> DataFrame:
    """Build scoring rows from raw observations. `n_defaulted` counts the measures filled with serving defaults."""
    return (
        observations.withColumns({name: nan_to_null(name) for name in MEASURES})
        .withColumns(
            {"n_defaulted": count_nulls(MEASURES), **calendar_features("time")}
        )
        .fillna(SERVING_DEFAULTS)
        .select("time", *FEATURES, "city", "n_defaulted")
    )


def reading_features(readings: DataFrame) -> DataFrame:
    """Apply serving defaults to parsed live readings and add UTC calendar features from `fetched_at`."""
    return readings.fillna(SERVING_DEFAULTS).withColumns(
        calendar_features(to_utc_ntz("fetched_at"))
    )


def ledger_features(ledger: DataFrame) -> DataFrame:
    """Add the input features of each ledger prediction, using the column names that models expect."""
    measures = {name: col(source) for name, source in zip(MEASURES, CURRENT_COLUMNS)}
    return ledger.withColumns(
        {**measures, **calendar_features(col("timestamp").try_cast("timestamp_ntz"))}
    )


def encode(
    df: DataFrame, training: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the model's input vector: the unscaled features, then a one-hot encoding of the training cities.

    The one-hot encoding is sparse. `city_slot` is the active index, or null for a city not seen in
    training, and `width` is the total vector length. The vocabulary remains a DataFrame, so the number
    of cities is not limited by a single machine's memory.
    """
    vocabulary, vocabulary_size = add_global_row_number(
        training.select("city").distinct(), ["city"]
    )
    city_indices = vocabulary.select(
        "city", (col("position") + (len(features) - 1)).cast("int").alias("city_slot")
    )
    assembled = df.withColumn(
        "numeric_features", array(*features).cast("array<double>")
    )
    encoded = LookupTable(city_indices, ["city"]).attach(assembled)
    return encoded.withColumn("width", lit(len(features) + vocabulary_size))
