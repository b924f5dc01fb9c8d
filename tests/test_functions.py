from __future__ import annotations

import sys
from datetime import date, datetime

import pytest
from pyspark.sql.types import ArrayType

from hourcast import schemas
from hourcast.functions import metrics, text, times, weather
from hourcast.functions.json_bodies import parse_json_object
from hourcast.sources import live
from tests.support import assert_rows_equal, instant


def _evaluate_expression(spark, expression, schema, *inputs):
    return (
        spark.createDataFrame(inputs, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_dew_point(spark):
    inputs = [
        (20.0, 100.0),
        (20.0, 50.0),
        (-10.0, 80.0),
        (20.0, 0.0),
        (-237.7, 50.0),
        (None, 50.0),
    ]
    actual = _evaluate_expression(
        spark, weather.dew_point("t", "h"), "t double, h double", *inputs
    )
    assert actual == pytest.approx([20.0, 9.254294, -12.783854, None, None, None])


def test_maps_provider_ids_to_condition_codes(spark):
    codes = {
        199: 0,
        200: 95,
        299: 95,
        300: 51,
        400: 0,
        500: 61,
        600: 71,
        700: 45,
        800: 0,
        801: 3,
        899: 3,
        900: 0,
    }
    assert _evaluate_expression(
        spark, weather.condition_code("value"), "int", *codes
    ) == list(codes.values())


def test_condition_label_truncates_fractional_codes(spark):
    labels = {
        1.0: "Mainly clear",
        61.9: "Slight rain",
        -0.9: "Clear sky",
        99.0: "Thunderstorm with heavy hail",
    }
    labels |= dict.fromkeys([4.0, None, float("nan"), 2.0**32], "Unknown")
    assert _evaluate_expression(
        spark, weather.condition_label("value"), "double", *labels
    ) == list(labels.values())


def test_dominant_direction_wraps_around_north(spark):
    directions = {
        "north": [350, 10],
        "west": [260, 280],
        "cancelled": [90, 270],
        "full circle": [360],
        "none": [None],
    }
    df = spark.createDataFrame(
        [(k, 5, d) for k, ds in directions.items() for d in ds],
        "k string, s int, d int",
    )
    expected = [
        ("north", 0.0),
        ("west", 270.0),
        ("cancelled", None),
        ("full circle", 0.0),
        ("none", None),
    ]
    assert_rows_equal(
        df.groupBy("k").agg(weather.dominant_direction("s", "d")), expected
    )


def test_r2_can_be_negative_and_handles_constant_actuals(spark):
    pairs = {
        "poor": [(1.0, 1.0), (2.0, 2.0), (5.0, 3.0), (None, 9.0)],
        "perfect constant": [(0.1, 0.1)] * 3,
        "missed constant": [(1.1, 0.1)] * 3,
        "single": [(1.0, 2.0)],
        "empty": [(1.0, None)],
    }
    df = spark.createDataFrame(
        [(k, *p) for k, ps in pairs.items() for p in ps], "k string, p double, a double"
    )
    expected = [
        ("poor", (4 / 3) ** 0.5, -1.0),
        ("perfect constant", 0.0, 1.0),
        ("missed constant", 1.0, 0.0),
    ]
    expected += [("single", 1.0, None), ("empty", None, None)]
    assert_rows_equal(
        df.groupBy("k").agg(metrics.rmse("p", "a"), metrics.r2("p", "a")), expected
    )


@pytest.mark.usefixtures("foreign_time_zone")
def test_time_expressions_ignore_session_time_zone(spark):
    # 02:30 on this date falls in the session time zone's daylight saving gap.
    df = spark.createDataFrame([(instant("2024-03-10T02:30:59.9"),)], "at timestamp")
    utc_ntz = times.to_utc_ntz("at")
    result_df = df.select(
        times.format_iso_seconds(utc_ntz),
        times.format_hour_minute(utc_ntz),
        times.utc_date("at"),
        times.truncate_to_hour("at"),
        times.due_time(times.parse_utc_timestamp(times.format_iso_seconds(utc_ntz))),
        *times.calendar_features(utc_ntz).values(),
    )
    expected_times = (
        date(2024, 3, 10),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3, 30, 59),
    )
    assert_rows_equal(
        result_df, [("2024-03-10T02:30:59", "02:30", *expected_times, 2, 10, 3, 6)]
    )


def test_whitespace_matches_unicode_definition():
    # Python also treats the four ASCII separator control characters as whitespace.
    python_whitespace = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_name_normalization(spark):
    names = [" Öl  Ven\t", " ", None]
    assert _evaluate_expression(
        spark, text.normalize_name("value"), "string", *names
    ) == ["öl  ven", None, None]
    assert _evaluate_expression(
        spark, text.normalized_words("value"), "string", "L'Île-Zø, é?"
    ) == [["l", "ile", "zo", "e"]]


def test_parse_json_rejects_truncated_bodies_and_extra_content(spark):
    # The malformed bodies are synthetic.
    valid_body = '{"main": {"temp": 1, "humidity": 2, "pressure": 3}, "note": "]}", "weather": [{"id": 800}]}'
    malformed = [valid_body[:length] for length in range(len(valid_body))]
    malformed += [
        valid_body + suffix
        for suffix in ("]}", ",1", ',"x":1', '],"x":[1', "\0", "// note")
    ]
    malformed += [
        valid_body + ',{"hourcast_end_of_body":true}',
        f'1],"items":[{valid_body}',
        f"[{valid_body}]",
        f"{valid_body},{valid_body}",
    ]
    actual = _evaluate_expression(
        spark,
        parse_json_object("value", live.BODY_SCHEMA),
        "string",
        valid_body,
        *malformed,
    )
    assert actual[0]["weather"] == [{"id": 800}] and not any(actual[1:])


def test_parse_json_nulls_only_values_with_type_mismatch(spark):
    schema = schemas.struct(
        a=ArrayType(schemas.DOUBLE),
        b=schemas.struct(c=schemas.DOUBLE),
        d=schemas.DOUBLE,
    )
    bodies = [
        '{"a": [1, "2", true, [3], null, 4e-1], "b": [5], "d": -0.1}',
        '{"d": 1, "d": 2}',
    ]
    actual = _evaluate_expression(
        spark, parse_json_object("value", schema), "string", *bodies
    )
    assert actual[0] == {
        "a": [1, None, None, None, None, 0.4],
        "b": {"c": None},
        "d": -0.1,
    }
    assert actual[1]["d"] == 2


def test_parse_payloads_handles_duplicate_keys_combined_with_type_mismatches(spark):
    base_fields = '"main": {"temp": 1.5, "humidity": 2, "pressure": 3e2, "x": 0, "x": 0}, "weather": [{"id": 800}]'
    mistyped_fields = [
        '"wind": {"speed": "calm", "deg": 90}',
        '"wind": "{\\"speed\\": 4}"',
        '"wind": [{"speed": 4}], "rain": 1',
    ]
    bodies = [
        f'{{"name": "a\\\\", "name": "b", {field}, {base_fields}}}'
        for field in mistyped_fields
    ]
    bodies.append(bodies[0].replace("1.5", '"1.5"'))
    payloads_df = spark.createDataFrame(
        enumerate(bodies), "payload_id long, payload string"
    )
    parsed_df = live.parse_payloads(payloads_df).select(
        "payload_id", "reason", "temp", "pres", "wspd", "wdir"
    )
    valid_rows = [
        (0, None, 1.5, 300.0, 0.0, 90.0),
        (1, None, 1.5, 300.0, 0.0, 0.0),
        (2, None, 1.5, 300.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        parsed_df, [*valid_rows, (3, "no_measures", None, 300.0, 0.0, 90.0)]
    )
