"""Recursive multi-step forecasting: each hour's linear model predictions become the next hour's inputs.

The steps run in NumPy on Arrow batches. Column expressions would generate a method too large for the JVM
to compile, and a query plan that grows with every step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from hourcast import schemas
from hourcast.functions.times import HORIZON, parse_utc_timestamp
from hourcast.functions.values import all_not_null
from hourcast.models.linear import LinearModels
from hourcast.operators.features import ledger_features
from hourcast.schemas import (
    CALENDAR,
    CURRENT_COLUMNS,
    MEASURES,
    PREDICTED_COLUMNS,
    TARGETS,
)

_STEPS_SCHEMA = schemas.struct(
    id=schemas.LONG,
    step=schemas.INT,
    valid_at=schemas.LONG,
    **schemas.columns_of_type(PREDICTED_COLUMNS),
)


def roll_forward(
    ledger_df: DataFrame, models: LinearModels, steps: int = 6
) -> DataFrame:
    """Forecast the next `steps` hours, one row per hour, for each ledger row with all nine measures present.

    Measures that no model predicts are held constant. Runs in a single pass without a shuffle.
    """
    if steps < 1:
        raise ValueError("A forecast needs at least one step.")
    features = list(models.features)
    weights = np.array([models.weights[target] for target in TARGETS])

    def forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for state in batches:
            intercepts = (
                weights[:, 0]
                + state[[f"offset_{target}" for target in TARGETS]].to_numpy()
            )
            for step in range(1, steps + 1):
                date_parts = pd.to_datetime(state["valid_at"], unit="s").dt
                for name in CALENDAR:
                    state[name] = getattr(date_parts, name)
                state[list(TARGETS)] = (
                    intercepts + state[features].to_numpy() @ weights[:, 1:].T
                )
                state["valid_at"], state["step"] = (
                    state["valid_at"] + int(HORIZON.total_seconds()),
                    step,
                )
                yield state[["id", "step", "valid_at", *TARGETS]].set_axis(
                    _STEPS_SCHEMA.names, axis=1
                )

    initial_state_df = models.with_offsets(
        ledger_features(ledger_df.where(all_not_null(CURRENT_COLUMNS)))
    ).select(
        "id",
        unix_seconds(parse_utc_timestamp("timestamp")).alias("valid_at"),
        *MEASURES,
        *(models.offset(target).alias(f"offset_{target}") for target in TARGETS),
    )
    return initial_state_df.mapInPandas(forecast_batches, _STEPS_SCHEMA).withColumn(
        "valid_at", timestamp_seconds("valid_at")
    )
