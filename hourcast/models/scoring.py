"""Score history, live readings and the ledger, returning results in the service's output schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourcast import schemas
from hourcast.functions.times import due_time
from hourcast.functions.values import count_nulls
from hourcast.functions.weather import condition_label
from hourcast.models.store import ModelSet
from hourcast.operators.features import (
    conform_to_feature_schema,
    ledger_features,
    reading_features,
)
from hourcast.schemas import (
    CURRENT_COLUMNS,
    DISPLAY_NAMES,
    MEASURES,
    PREDICTED_COLUMNS,
    TARGETS,
)

PREDICTIONS_SCHEMA = schemas.struct(
    payload_id=schemas.LONG,
    city=schemas.STRING,
    issued_at=schemas.TIMESTAMP,
    due_at=schemas.TIMESTAMP,
    **schemas.columns_of_type(CURRENT_COLUMNS + PREDICTED_COLUMNS),
)

_PREFIX = "_next_"


def _with_display_names(df: DataFrame, models: ModelSet) -> DataFrame:
    rename_map = {f"{_PREFIX}{target}": name for target, name in DISPLAY_NAMES.items()}
    return models.predict(df, _PREFIX).withColumnsRenamed(rename_map)


def score_history(history_df: DataFrame, models: ModelSet) -> DataFrame:
    """Score every history row without imputation. Rows with missing features get null predictions."""
    features_df = conform_to_feature_schema(
        history_df, models.features, keep=["time"]
    ).withColumn("n_missing", count_nulls(models.features))
    return _with_display_names(features_df, models).select(
        "city", "time", "n_missing", *DISPLAY_NAMES.values()
    )


def score_ledger(ledger_df: DataFrame, models: ModelSet) -> DataFrame:
    """Recompute predictions from the inputs recorded in the ledger."""
    return _with_display_names(ledger_features(ledger_df), models).select(
        "id", *DISPLAY_NAMES.values()
    )


def score_readings(readings_df: DataFrame, models: ModelSet) -> DataFrame:
    """Add the service's response columns to each live reading. `condition` labels the reading and is not a forecast."""
    return _with_display_names(reading_features(readings_df), models).withColumn(
        "condition", condition_label("coco")
    )


def predictions_to_log(
    readings_df: DataFrame, models: ModelSet, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return live inputs and predictions under ledger column names, plus issue time, due time and `passthrough_cols`."""
    rename_map = dict(
        zip(
            [*MEASURES, *(f"{_PREFIX}{t}" for t in TARGETS)],
            CURRENT_COLUMNS + PREDICTED_COLUMNS,
        )
    )
    return (
        models.predict(reading_features(readings_df), _PREFIX)
        .withColumnsRenamed({**rename_map, "fetched_at": "issued_at"})
        .withColumn("due_at", due_time("issued_at"))
        .select(*PREDICTIONS_SCHEMA.names, *passthrough_cols)
    )
