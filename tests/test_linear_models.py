"""Check that the linear models match NumPy's minimum-norm least-squares solution on the explicit design matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hourcast.models import linear
from hourcast.plans.serving_sql import PARSE_LIVE_PAYLOADS
from tests.brute_force import LeastSquaresModel, cut, r2, rmse
from tests.support import assert_rows_equal


@pytest.fixture(params=["ordinary", "singular"])
def folder(request) -> str:
    if request.param == "ordinary":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_huge")
    request.getfixturevalue("foreign_time_zone")
    return request.getfixturevalue("awkward_dir")


def test_unseen_city_uses_mean_offset(spark):
    rows = [
        (city, x, 2.0 * x + offset)
        for city, offset in (("A", 1), ("B", 5))
        for x in (0.0, 1.0, 2.0)
    ]
    train_df = spark.createDataFrame(
        rows + rows[:3], "city string, temp double, target_temp double"
    )
    models = linear.fit_with_city_offsets(train_df, ["temp"], ["temp"])
    test_df = spark.createDataFrame(
        [("A", 1.0), ("C", 1.0), ("B", None)], "city string, temp double"
    )
    assert_rows_equal(
        models.predict(test_df), [("A", 1.0, 3.0), ("C", 1.0, 5.0), ("B", None, None)]
    )


def test_constant_feature_has_zero_weight(spark):
    train_df = spark.createDataFrame(
        [(0.1, float(y)) for y in range(7)], "temp double, target_temp double"
    )
    assert linear.fit(train_df, ["temp"], ["temp"]).weights == {"temp": [3.0, 0.0]}


@pytest.mark.parametrize(
    "pressures", [(1013.2, 1013.3, 1013.7), (1013.3, 1013.2, 1013.1)]
)
def test_feature_collinear_with_city_offsets_matches_minimum_norm_solution(
    spark, pressures
):
    rng = np.random.default_rng(5)
    train_pdf = pd.DataFrame(
        {
            "city": list("ABC") * 20_000,
            "pres": pressures * 20_000,
            "temp": rng.normal(size=60_000),
        }
    )
    train_pdf["target_temp"] = (
        train_pdf.temp
        + train_pdf.city.map({"A": 0, "B": 3, "C": 4})
        + rng.normal(size=60_000)
    )
    expected = LeastSquaresModel(
        train_pdf, ["temp", "pres"], ["target_temp"], by_city=True
    )
    models = linear.fit_with_city_offsets(
        spark.createDataFrame(train_pdf).coalesce(1), ["temp", "pres"], ["temp"]
    )
    assert models.weights["temp"][1:] == pytest.approx(
        expected.weights[:2, 0], abs=1e-7
    )


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        linear.fit(
            spark.createDataFrame([], "temp double, target_temp double"),
            ["temp"],
            ["temp"],
        )
