"""Tests for cleaning, labelling, splitting and schema conformance, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from hourcast.operators import cleaning, features, labels, profile
from hourcast.operators.quantiles import approximate_quantiles
from hourcast.plans import history
from hourcast.schemas import MEASURES
from hourcast.sources.formats import load
from tests.support import assert_rows_equal, assert_tables_equal, write_table

SERIES = {
    "A": [(0, 10), (1, 12), (1, 12), (2, None), (3, 90), (4, 14)],
    "B": [(0, 16), (1, 18), (2, 20)],
}


def _make_hourly_observations(spark, input_dir, series):
    rows = [
        {
            **dict.fromkeys(MEASURES, 1.0),
            "city": city,
            "time": datetime(2024, 1, 1, hour),
            "hour": hour,
            "temp": temp,
        }
        for city, points in series.items()
        for hour, temp in points
    ]
    write_table(input_dir, "hourly_obs", rows)
    return load(spark, str(input_dir), "hourly_obs")


def test_duplicates_affect_medians_but_not_outlier_bounds(spark, tmp_path):
    raw_df = _make_hourly_observations(spark, tmp_path, SERIES)
    assert_rows_equal(cleaning.column_medians(raw_df, ["temp"]), [("temp", 8, 15.0)])
    assert_rows_equal(cleaning.fence_report(raw_df), [(8, 13.5, 18.5, 6.0, 26.0, 0, 1)])


def test_labels_and_splits_after_cleaning(spark, tmp_path):
    cleaned_df = cleaning.clean(_make_hourly_observations(spark, tmp_path, SERIES))
    next_hour_labels = [("A", 0, 12.0), ("A", 1, 15.0), ("B", 0, 18.0), ("B", 1, 20.0)]
    strict_df, lenient_df = (
        labels.filter_labelled(labels.attach_labels(cleaned_df, strict))
        for strict in (True, False)
    )
    assert_rows_equal(strict_df.select("city", "hour", "target_temp"), next_hour_labels)
    assert_rows_equal(
        lenient_df.select("city", "hour", "target_temp"),
        [*next_hour_labels, ("A", 2, 14.0)],
    )
    assert_rows_equal(
        labels.ordered_split(lenient_df).filter(labels.TEST).select("city", "hour"),
        [("B", 1)],
    )
    assert_rows_equal(
        labels.split_within_cities(lenient_df)
        .filter(labels.TEST)
        .select("city", "hour"),
        [("A", 2), ("B", 1)],
    )


def test_keeps_temperatures_equal_to_outlier_bounds(spark, tmp_path):
    # The quartiles are 0.1 and 0.3. Floating-point error puts the IQR bounds just inside -0.2 and 0.6.
    raw_df = _make_hourly_observations(
        spark, tmp_path, {"A": list(enumerate([-0.2, 0.1, 0.2, 0.3, 0.6]))}
    )
    assert cleaning.clean(raw_df).count() == 5


@pytest.mark.parametrize(
    "points", [[], [(0, None), (1, float("nan"))]], ids=["no rows", "no temperatures"]
)
def test_outlier_bounds_are_null_without_temperatures(spark, tmp_path, points):
    raw_df = _make_hourly_observations(spark, tmp_path, {"A": points})
    assert_rows_equal(
        cleaning.fence_report(raw_df), [(len(points), None, None, None, None, 0, 0)]
    )
    assert_rows_equal(cleaning.column_medians(raw_df, ["temp"]), [("temp", 0, None)])
    assert cleaning.clean(raw_df, ["city"]).count() == 0
    missing_counts_df = profile.missing_counts(raw_df).filter("column_name = 'temp'")
    assert_rows_equal(
        missing_counts_df, [("temp", len(points), len(points), 1.0 if points else None)]
    )


def test_cleaning_with_approximate_quantiles_keeps_similar_row_count(spark, data_dir):
    raw_df = load(spark, data_dir, "hourly_obs")
    approx_df = cleaning.clean(raw_df, quantiles=approximate_quantiles)
    assert approx_df.count() == pytest.approx(cleaning.clean(raw_df).count(), rel=0.002)


def test_temperature_trend_for_single_city(spark, tmp_path):
    _make_hourly_observations(spark, tmp_path, SERIES)
    trend_df = history.temperature_trend(spark, str(tmp_path), "B")
    assert_rows_equal(
        trend_df.select("point_no", "temp"), [(1, 16.0), (2, 18.0), (3, 20.0)]
    )


def test_correlations_support_time_column(spark, tmp_path):
    matrix_df = profile.correlations(
        _make_hourly_observations(spark, tmp_path, {"B": SERIES["B"]}), ["time", "temp"]
    )
    assert_rows_equal(
        matrix_df.drop("city"),
        [(x, y, 3, 1.0) for x in ("time", "temp") for y in ("time", "temp")],
    )


def test_random_split_assignment_is_stable_when_input_changes(spark, awkward_dir):
    df = load(spark, awkward_dir, "training_rows")
    full_df = labels.random_split(df)
    subset_df = labels.random_split(df.filter("temp > 12").repartition(5))
    assert_tables_equal(subset_df, full_df.filter("temp > 12"))
    assert (
        full_df.select("city", "time", "split").distinct().count()
        == full_df.select("city", "time").distinct().count()
    )
    assert labels.random_split(df, seed=1).exceptAll(full_df).count() > 0


def test_conform_orders_features_and_fills_missing_columns_with_null(spark):
    df = spark.createDataFrame(
        [("x", 50, float("nan"))], "extra string, rhum int, temp double"
    )
    conformed_df = features.conform_to_feature_schema(df, ["temp", "dwpt", "rhum"])
    assert conformed_df.dtypes == [
        ("temp", "double"),
        ("dwpt", "double"),
        ("rhum", "double"),
        ("city", "string"),
    ]
    assert_rows_equal(conformed_df, [(None, None, 50.0, None)])
