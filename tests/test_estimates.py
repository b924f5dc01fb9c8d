"""Check that approximate quantiles have a relative rank error of at most 0.001."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hourcast.plans import history, ledger
from hourcast.schemas import MEASURES, METRICS


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_estimates(values: pd.Series, estimates: dict[float, float]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
        assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1


def test_cleaning_statistics(spark, folder):
    observations = pd.read_parquet(f"{folder}/hourly_obs.parquet").fillna({"wpgt": 0.0})
    rows = history.approx_cleaning_statistics(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(MEASURES)
    for row in rows:
        values = observations[row.column_name].dropna()
        assert row.n_values == len(values)
        _assert_estimates(values, {0.25: row.q1, 0.5: row.median, 0.75: row.q3})
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )


def test_temperature_summary(spark, folder):
    temps_by_city = dict(
        list(
            pd.read_parquet(f"{folder}/hourly_obs.parquet")
            .dropna(subset="temp")
            .groupby("city")
            .temp
        )
    )
    rows = history.approx_temperature_summary(spark, folder).collect()
    assert sorted(row.city for row in rows) == sorted(temps_by_city)
    for row in rows:
        values = temps_by_city[row.city]
        assert (row.n_temp, row.temp_min, row.temp_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        _assert_estimates(
            values, {0.25: row.temp_q1, 0.5: row.temp_median, 0.75: row.temp_q3}
        )


def test_error_quantiles(spark, folder):
    log = pd.read_parquet(f"{folder}/prediction_log.parquet")
    months = log.timestamp.str[:7]
    errors = {
        (month, metric): values
        for metric in METRICS
        for month, values in (log[f"pred_{metric}"] - log[f"actual_{metric}"])
        .abs()
        .dropna()
        .groupby(months)
    }
    rows = ledger.approx_error_quantiles(spark, folder).collect()
    assert sorted((row.issue_month, row.metric) for row in rows) == sorted(errors)
    for row in rows:
        assert row.n_pairs == len(errors[row.issue_month, row.metric])
        _assert_estimates(
            errors[row.issue_month, row.metric],
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99},
        )
