"""Test reports against small, hand-computed examples. Inline comments note the rule each input row covers."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest

from hourcast.plans import forecasts, history, ledger, serving
from hourcast.schemas import (
    CURRENT_COLUMNS,
    FEATURES,
    HOURLY_VARIABLES,
    LABELS,
    MEASURES,
    TARGETS,
)
from tests.support import assert_rows_equal, instant, write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return query(spark, str(tmp_path))

    return run_query


def _make_log_row(
    prediction_id: int, time: str = "2024-03-01", city: str = "A", **values
) -> dict:
    return {
        "id": prediction_id,
        "city": city,
        "timestamp": datetime.fromisoformat(time).isoformat(),
        **values,
    }


def _make_log_row_with_error(
    error: float,
    prediction_id: int,
    time: str = "2024-03-01",
    city: str = "A",
    **values,
) -> dict:
    return _make_log_row(
        prediction_id, time, city, pred_temp=10.0 + error, actual_temp=10.0, **values
    )


def _make_inputs(**overrides) -> dict:
    return dict.fromkeys(CURRENT_COLUMNS, 0.0) | overrides


def _make_model_rows(version: str, **targets: dict) -> list[dict]:
    """Build the weight rows for a complete model version, defaulting unspecified weights to 0."""
    return [
        {
            "version": version,
            "target": target,
            "term": term,
            "weight": targets.get(target, {}).get(term, 0.0),
        }
        for target in TARGETS
        for term in ["intercept", *FEATURES]
    ]


def test_rolling_accuracy_spans_seven_calendar_days_and_weights_pairs_equally(run):
    log = [
        _make_log_row_with_error(6, 1, "2024-02-24T23:59:59"),
        _make_log_row_with_error(
            3, 2, "2024-03-01"
        ),  # six days later, across a leap day
        _make_log_row_with_error(-3, 3, "2024-03-01"),  # duplicate request
        _make_log_row_with_error(
            0, 4, "2024-03-02"
        ),  # seven days later: the first row leaves the window
        _make_log_row(5, "2024-03-03", pred_temp=1.0),  # no actual, so no output row
        _make_log_row_with_error(9, 6, "2024-03-02", "a"),  # different city
    ]
    expected = [
        ("A", "temp", date(2024, 2, 24), 1, 6.0, 1, 6.0),
        ("A", "temp", date(2024, 3, 1), 2, 3.0, 3, sqrt(18)),
        ("A", "temp", date(2024, 3, 2), 1, 0.0, 3, sqrt(6)),
        ("a", "temp", date(2024, 3, 2), 1, 9.0, 1, 9.0),
    ]
    assert_rows_equal(run(ledger.rolling_accuracy, prediction_log=log), expected)


def test_cube_aggregates_across_years_counts_pending_rows_and_separates_city_named_all_from_total(
    run,
):
    log = [
        _make_log_row_with_error(1, 1, "2023-01-05"),
        _make_log_row_with_error(7, 2, "2024-01-05"),
        _make_log_row(3, "2024-02-01", "All"),
    ]
    cube_df = (
        run(ledger.dashboard_accuracy_cube, prediction_log=log)
        .filter("metric = 'temp'")
        .drop("metric")
    )
    january_rows = [
        ("2023", "January", 1, 1, 1.0),
        ("2024", "January", 1, 1, 7.0),
        ("All", "January", 2, 2, 5.0),
    ]
    city_a_rows = [
        *january_rows,
        ("2023", "All", 1, 1, 1.0),
        ("2024", "All", 1, 1, 7.0),
        ("All", "All", 2, 2, 5.0),
    ]
    pending_rows = [
        (year, month, 1, 0, None)
        for month in ("February", "All")
        for year in ("2024", "All")
    ]
    total_rows = [
        *january_rows,
        *pending_rows[:2],
        ("2023", "All", 1, 1, 1.0),
        ("2024", "All", 2, 1, 7.0),
        ("All", "All", 3, 2, 5.0),
    ]
    groups = {
        (False, "A"): city_a_rows,
        (False, "All"): pending_rows,
        (True, "All"): total_rows,
    }
    assert_rows_equal(
        cube_df, [(*group, *row) for group, rows in groups.items() for row in rows]
    )


def test_skill_compares_model_and_persistence_errors_on_same_rows(run):
    log = [
        _make_log_row_with_error(1, 1, current_temp=14.0),
        _make_log_row_with_error(
            50, 2
        ),  # no current value: excluded from both error metrics
        _make_log_row(
            3, current_temp=0.0, actual_temp=50.0
        ),  # no prediction: also excluded from both
        _make_log_row_with_error(6, 4, city="worse", current_temp=8.0),
        _make_log_row_with_error(2, 5, city="steady", current_temp=10.0),
        _make_log_row_with_error(2, 6, city="unknown"),
    ]
    expected = [
        ("A", "temp", 1, 1.0, 4.0, 0.75),
        ("worse", "temp", 1, 6.0, 2.0, -2.0),
        ("steady", "temp", 1, 2.0, 0.0, None),
    ]
    assert_rows_equal(run(ledger.skill_vs_persistence, prediction_log=log), expected)


def test_largest_errors_rank_by_magnitude_then_id_and_preserve_sign(run):
    errors = {9: 4, 2: -4, 3: -8, 4: 1, 5: 2, 6: -1, 7: 0.5}
    log = [
        *(
            _make_log_row_with_error(error, prediction_id)
            for prediction_id, error in errors.items()
        ),
        _make_log_row_with_error(0, 1, city="B"),
        _make_log_row(8),
    ]
    largest_errors_df = run(ledger.worst_misses, prediction_log=log).select(
        "city", "miss_rank", "id", "error"
    )
    expected_ranking = [
        (1, 3, -8.0),
        (2, 2, -4.0),
        (3, 9, 4.0),
        (4, 5, 2.0),
        (5, 4, 1.0),
    ]
    assert_rows_equal(
        largest_errors_df,
        [*(("A", *row) for row in expected_ranking), ("B", 1, 1, 0.0)],
    )


def test_overdue_actuals_are_pending_without_updates_and_due_by_latest_issue_time(run):
    log = [
        _make_log_row(1, "2024-03-01T12:00:00", actual_temp=1.0),  # sets the as-of time
        _make_log_row(2, "2024-03-01T11:00:00"),  # due exactly at the as-of time
        _make_log_row(3, "2024-03-01T11:00:01"),  # not yet due
        _make_log_row(4, "2024-03-01T09:30:00"),
        _make_log_row(
            5, "2024-03-01T09:30:00", actual_wspd=0.0
        ),  # has one actual, so it is not pending
        _make_log_row(
            6, "2024-03-01T09:30:00"
        ),  # referenced by a duplicated update with no values
    ]
    overdue_df = run(
        ledger.overdue_actuals,
        prediction_log=log,
        actual_updates=[{"update_id": 1, "prediction_id": 6}] * 2,
    )
    assert_rows_equal(
        overdue_df,
        [
            (2, "A", datetime(2024, 3, 1, 12), 0),
            (4, "A", datetime(2024, 3, 1, 10, 30), 5400),
        ],
    )


def test_backtest_scores_logged_inputs_with_loadable_model_versions(run):
    temp_weights = {"temp": 1.0, "intercept": 1.0}
    weights = [
        *_make_model_rows("b", temp=temp_weights),
        *_make_model_rows("a", temp=temp_weights),
        *_make_model_rows("half")[1:],
        *_make_model_rows("c", temp={"weekday": 1.0}),
    ]
    weights.append(
        {"version": "c", "target": "temp", "term": "city", "city": "A", "weight": 1.0}
    )
    log = [
        _make_log_row(
            1, **_make_inputs(current_temp=10.0), actual_temp=12.0, pred_temp=99.0
        ),  # Friday (weekday 4)
        _make_log_row(2, city="a", **_make_inputs(current_temp=11.0), actual_temp=5.0),
        _make_log_row(
            3, **_make_inputs(current_prcp=None), actual_temp=0.0
        ),  # missing an input feature
    ]
    report_df = run(
        ledger.backtest_stored_models, prediction_log=log, model_weights=weights
    )
    expected = [
        ("a", "temp", 2, 5.0, 3.0, True),
        ("b", "temp", 2, 5.0, 3.0, False),
        ("c", "temp", 2, 5.0, -4.0, False),
    ]
    expected += [(version, "pres", 0, None, None, False) for version in "abc"]
    assert_rows_equal(report_df.filter("target IN ('temp', 'pres')"), expected)


def test_drift_uses_sample_stddev_and_inclusive_training_range(run):
    training_rows = [
        dict.fromkeys(MEASURES, 1.0) | {"temp": value, "rhum": value}
        for value in (8.0, 10.0, 12.0)
    ]
    log = [
        _make_log_row(1, current_temp=12.0, current_hum=7.0, current_pres=2.0),
        _make_log_row(2, current_temp=16.0),
        _make_log_row(3),
    ]
    drift_df = run(
        ledger.training_serving_drift, training_rows=training_rows, prediction_log=log
    )
    expected = [
        ("temp", 3, 10.0, 2.0, 2, 14.0, sqrt(8), 2.0, 1),
        (
            "rhum",
            3,
            10.0,
            2.0,
            1,
            7.0,
            None,
            -1.5,
            1,
        ),  # sample stddev is undefined for a single value
        (
            "pres",
            3,
            1.0,
            0.0,
            1,
            2.0,
            None,
            None,
            1,
        ),  # shift is undefined when the training stddev is 0
        ("coco", 3, 1.0, 0.0, 0, None, None, None, 0),
    ]
    assert_rows_equal(
        drift_df.filter("feature IN ('temp', 'rhum', 'pres', 'coco')"), expected
    )


def test_facets_are_sorted_in_display_order(run):
    log = [
        _make_log_row(1, "2023-12-31", "b"),
        _make_log_row(2, "2024-04-02", "Z"),
        _make_log_row(3, "2024-02-10", "É"),
        _make_log_row(4, "2024-12-01", "b "),
    ]
    values_by_facet = {
        "city": ["Z", "b", "b ", "É"],
        "year": ["2024", "2023"],
        "month": ["February", "April", "December"],
        "date": ["2024-12-01", "2024-04-02", "2024-02-10", "2023-12-31"],
    }
    expected = [
        (facet, value, position)
        for facet, values in values_by_facet.items()
        for position, value in enumerate(values, 1)
    ]
    assert_rows_equal(run(ledger.dashboard_facets, prediction_log=log), expected)


def test_provider_forecasts_are_verified_against_mean_observations_by_calendar_lead_day(
    run,
):
    def make_response(response_id, temperatures, kind="hourly"):
        hourly_values = dict.fromkeys(HOURLY_VARIABLES, [None] * 3) | {
            "temperature_2m": temperatures
        }
        payload = {
            "hourly": {
                "time": ["2024-03-02T00:00", "2024-03-01T23:00", "2024-03-02T01:00"],
                **hourly_values,
            }
        }
        fetch_metadata = {
            "place_id": 1,
            "kind": kind,
            "fetched_at": instant("2024-02-20T00:00"),
        }
        return {
            "response_id": response_id,
            **fetch_metadata,
            "payload": json.dumps(payload),
        }

    responses = [make_response(1, [11, 7, 13])] * 2 + [
        make_response(2, [0, 0]),
        make_response(3, [0, 0, 0], "daily"),
    ]
    readings = [
        ("A", 23, 5.0),
        ("A", 24, 9.0),
        ("A", 24, 9.0),
        ("A", 24, 12.0),
        ("A", 24, nan),
        ("A", 25, 20.0),
        ("a", 23, 0.0),
    ]
    observations = [
        {
            "city": city,
            "time": datetime(2024, 3, 1) + timedelta(hours=hour_offset),
            "temp": temp,
            "rhum": 1.0,
        }
        for city, hour_offset, temp in readings
    ]
    places = [{"place_id": 1, "city": "A"}]
    report_df = run(
        forecasts.verify_provider_forecasts,
        forecast_payloads=responses,
        places=places,
        hourly_obs=observations,
    )
    assert_rows_equal(
        report_df, [("temp", 0, 1, 2.0, 2.0, 2.0), ("temp", 1, 2, -3.0, 4.0, 5.0)]
    )


@pytest.mark.usefixtures("foreign_time_zone")
def test_history_gaps_count_missing_wall_clock_hours_per_city(run):
    def make_timestamp(hour):
        """Return the given hour on the date when the session time zone skips an hour for DST."""
        return datetime(2024, 3, 10, hour)

    rows = [
        {"city": city, "time": make_timestamp(hour)}
        for city, hours in {"A": [5, 0, 1, 1, 7], "a": [3]}.items()
        for hour in hours
    ]
    assert_rows_equal(
        run(history.history_gaps, hourly_obs=rows),
        [
            ("A", make_timestamp(1), make_timestamp(5), 3),
            ("A", make_timestamp(5), make_timestamp(7), 1),
        ],
    )


def test_cleaning_funnel_imputes_then_deduplicates_then_removes_outliers(run):
    def make_observation(city, hour, temp, **overrides):
        calendar_fields = {
            "time": datetime(2024, 1, 1, hour),
            "hour": hour,
            "day": 1,
            "month": 1,
            "weekday": 0,
        }
        return dict.fromkeys(MEASURES, 0.0) | {
            "city": city,
            "temp": temp,
            **calendar_fields,
            **overrides,
        }

    # The median is 11. After deduplication the quartiles are 10 and 12, so the IQR outlier bounds are 7 and 15.
    rows = [
        make_observation("A", hour, temp)
        for hour, temp in enumerate([7.0, 10.0, 10.0, 11.0, 12.0, 12.0, 15.0])
    ]
    rows += [
        make_observation("A", 3, nan),
        make_observation("A", 3, 11.0, wpgt=None),
    ]  # both duplicate hour 3 after imputation; wind gust may be null
    rows += [make_observation("gone", 0, 6.9), make_observation("gone", 1, 15.1)]
    assert_rows_equal(
        run(history.cleaning_funnel, hourly_obs=rows),
        [("A", 9, 1, 2, 0, 0, 7), ("gone", 2, 0, 0, 1, 1, 0)],
    )


def test_header_validation_matches_exact_column_names_in_any_order(run):
    reversed_header = ",".join(reversed(FEATURES))
    contents = [
        f"tsun,{reversed_header},snow,time\r\n1,2",
        reversed_header,
        f"time,Temp,{','.join(FEATURES[2:])}\n",
        "",
    ]
    files = [
        {"file_id": file_id, "city": "A", "content": content}
        for file_id, content in enumerate(contents)
    ]
    expected = [
        (0, 16, "", "tsun,snow", True),
        (1, 13, "", "", False),
        (2, 13, "temp,dwpt", "Temp", False),
    ]
    report_df = run(history.conform_file_headers, city_files=files).drop("city")
    assert_rows_equal(report_df, [*expected, (3, 0, ",".join(FEATURES), "", False)])


def test_one_hot_indices_follow_code_point_order_of_labelled_cities(run):
    training_rows = [
        {"city": city, **dict.fromkeys(LABELS, 1.0)} for city in ("b", "Z", "b")
    ] + [{"city": "A", "target_temp": 1.0}]
    inputs = dict(zip(CURRENT_COLUMNS, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0, 8.0, 9.0]))
    log = [
        _make_log_row(prediction_id, "2024-03-04T17:30:00", city, **inputs)
        for prediction_id, city in enumerate("bZA")
    ]
    numeric_features = (*inputs.values(), 17.0, 4.0, 3.0, 0.0)
    encoded_df = run(
        serving.encode_features, training_rows=training_rows, prediction_log=log
    )
    assert_rows_equal(
        encoded_df,
        [
            (0, numeric_features, 14, 15),
            (1, numeric_features, 13, 15),
            (2, numeric_features, None, 15),
        ],
    )


def test_recursive_forecast_feeds_back_all_four_predictions_simultaneously(run):
    swap_weights = {"temp": {"rhum": 1.0}, "rhum": {"temp": 1.0}}
    weights = _make_model_rows(
        "v2",
        **swap_weights,
        pres={"hour": 1.0, "day": 100.0},
        wspd={"wspd": 1.0, "dwpt": -1.0},
    )
    weights.append(
        {"version": "v2", "target": "wspd", "term": "city", "city": "A", "weight": 0.5}
    )
    log = [
        _make_log_row(
            1,
            "2024-02-29T21:15:00",
            **_make_inputs(current_temp=1.0, current_hum=2.0, current_dwpt=3.0),
        ),
        _make_log_row(2, **_make_inputs(current_coco=None)),
    ]
    expected = [
        (1, 1, datetime(2024, 2, 29, 22, 15), 2.0, 1.0, 2921.0, -2.5),
        (1, 2, datetime(2024, 2, 29, 23, 15), 1.0, 2.0, 2922.0, -5.0),
        (1, 3, datetime(2024, 3, 1, 0, 15), 2.0, 1.0, 2923.0, -7.5),
        (1, 4, datetime(2024, 3, 1, 1, 15), 1.0, 2.0, 100.0, -10.0),
        (1, 5, datetime(2024, 3, 1, 2, 15), 2.0, 1.0, 101.0, -12.5),
        (1, 6, datetime(2024, 3, 1, 3, 15), 1.0, 2.0, 102.0, -15.0),
    ]
    assert_rows_equal(
        run(
            serving.forecast_six_hours_ahead, prediction_log=log, model_weights=weights
        ),
        expected,
    )
