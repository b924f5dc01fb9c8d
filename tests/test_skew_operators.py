"""Check generic operators against brute-force results on skewed data with a hot key and many duplicate rows."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from hourcast.operators import as_of, ordering, skew
from hourcast.operators.as_of import as_of_join
from hourcast.operators.joins import LookupTable
from hourcast.operators.quantiles import exact_quantiles
from hourcast.session import setting
from tests.support import assert_rows_equal, instant


@pytest.fixture(params=["small", "huge"])
def either_plan(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def _make_skewed_rows() -> list[tuple[str, float]]:
    rng = random.Random(1)
    rows = [("hot", 5.0)] * 100 + [
        (rng.choice(["hot", "a", "b"]), rng.uniform(0, 10)) for _ in range(200)
    ]
    return [*rng.sample(rows, len(rows)), ("single", 1.0)]


def _group_by_key(rows):
    return [
        (key, [value for _, value in group])
        for key, group in groupby(sorted(rows), lambda row: row[0])
    ]


def _largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("either_plan")
def test_row_numbers_and_lead_columns(spark):
    rows = _make_skewed_rows()
    df = spark.createDataFrame(rows, "key string, value double")

    numbered_df, row_count = ordering.add_global_row_number(df, ["key", "value"])
    assert row_count == len(rows)
    assert_rows_equal(
        numbered_df, [(*row, position) for position, row in enumerate(sorted(rows), 1)]
    )

    expected_by_group = [
        (key, v, position, len(vs))
        for key, vs in _group_by_key(rows)
        for position, v in enumerate(vs, 1)
    ]
    assert_rows_equal(
        ordering.add_group_row_number(df, ["key"], ["value"]), expected_by_group
    )

    expected_leads = [
        (key, *pair)
        for key, vs in _group_by_key(rows)
        for pair in zip(vs, [*vs[1:], None])
    ]
    assert_rows_equal(
        ordering.with_lead_columns(df, ["key"], ["value"], {"next": "value"}),
        expected_leads,
    )


def test_global_row_number_handles_empty_input(spark):
    numbered_df, row_count = ordering.add_global_row_number(spark.range(0), ["id"])
    assert (numbered_df.count(), row_count) == (0, 0)


@pytest.mark.usefixtures("as_if_huge")
def test_global_row_number_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 6000, 1, 12).select(lit("same").alias("key"))
    assert (
        _largest_partition_fraction(
            ordering.add_global_row_number(duplicates_df, ["key"])[0]
        )
        <= 0.5
    )


@pytest.mark.usefixtures("either_plan")
def test_exact_quantiles_interpolate(spark):
    rows = _make_skewed_rows()
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    df = spark.createDataFrame(
        [*rows, ("a", None), ("void", None)], "key string, value double"
    )

    def summarize(values):
        return len(values), *np.quantile(values, list(probabilities.values()))

    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", probabilities),
        [(k, *summarize(vs)) for k, vs in _group_by_key(rows)],
    )
    assert_rows_equal(
        exact_quantiles(df, [], "value", probabilities),
        [summarize([value for _, value in rows])],
    )
    assert_rows_equal(
        exact_quantiles(df.filter("key = 'void'"), [], "value", probabilities), []
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join(spark, how):
    rows = [*_make_skewed_rows(), (None, 0.0)]
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, extra int",
    )
    extras_by_key = {"hot": [1], "a": [2, 3]}
    expected = [
        (*row, extra)
        for row in rows
        for extra in extras_by_key.get(row[0], [None] if how == "left" else [])
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    assert_rows_equal(LookupTable(lookup_df, ["key"]).attach(df, how), expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("key", ["hot", None])
def test_non_broadcast_lookup_distributes_duplicates_across_partitions(spark, key):
    lookup = LookupTable(
        spark.createDataFrame([("hot", 1)], "key string, extra int"), ["key"]
    )
    duplicates_df = spark.range(0, 6400, 1, 64).select(
        lit(key).cast("string").alias("key")
    )
    with setting(spark, "spark.sql.shuffle.partitions", 8):
        assert _largest_partition_fraction(lookup.attach(duplicates_df)) <= 0.25


@pytest.mark.usefixtures("as_if_huge")
@mock.patch.object(skew, "HOT_KEY_ROWS", 100)
def test_repartitions_only_scattered_keys_and_keeps_hot_key_distributed(spark):
    ids_df = spark.range(0, 6400, 1, 16)
    clustered_df = ids_df.selectExpr("id DIV 100 AS key")
    assert skew.repartition_if_scattered(clustered_df, ["key"], 50) is clustered_df

    scattered_df = ids_df.selectExpr("if(id % 3 = 0, -1, id % 200) AS key")
    repartitioned_df = skew.repartition_if_scattered(
        scattered_df, ["key"], 50
    ).withColumn("task", spark_partition_id())
    assert_rows_equal(
        repartitioned_df.distinct().groupBy("key").count().filter("count > 1"),
        [(-1, 3)],
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "within", [None, timedelta(minutes=20), timedelta(hours=1), timedelta(hours=5)]
)
def test_as_of_join_finds_latest_event(spark, within):
    rng = random.Random(2)

    def make_rows(size, offset):
        # Timestamps span the Unix epoch, fall on hour boundaries, and leave many hours empty.
        minutes = [
            rng.choice([-600, -60, 0, 60, 2000]) + 10 * rng.randrange(7)
            for _ in range(size)
        ]
        keys = [
            rng.choice(["hot", "hot", "hot", "cold", f"only {offset}", None])
            for _ in minutes
        ]
        times = [
            instant("1970-01-01T00:00") + timedelta(minutes=minute)
            for minute in minutes
        ]
        return list(zip(keys, times, range(offset, offset + size)))

    def find_latest_event_id(key, time):
        prior_events = [
            (ts, event_id)
            for k, ts, event_id in events
            if key is not None and k == key and ts <= time
        ]
        in_window = [
            event
            for event in prior_events
            if within is None or event[0] > time - within
        ]
        return max(in_window)[1] if in_window else None

    probes = make_rows(200, 0)
    events = make_rows(40, 1000)
    joined_df = as_of_join(
        spark.createDataFrame(probes, "key string, asked timestamp, probe long"),
        spark.createDataFrame(events * 2, "key string, seen timestamp, event long"),
        key="key",
        probe_time="asked",
        probe_id="probe",
        event_time="seen",
        event_id="event",
        within=within,
    )
    assert_rows_equal(
        joined_df.select("probe", "event"),
        [(probe_id, find_latest_event_id(key, time)) for key, time, probe_id in probes],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_as_of_running_max_distributes_skewed_hour_and_skips_null_keys(spark):
    probes_df = spark.range(6000).selectExpr(
        "if(id % 5 = 0, NULL, 'hot') AS key", "timestamp_millis(id) AS at", "id"
    )
    running_max_dfs = []

    def spy_running_max(*args):
        running_max_dfs.append(ordering.running_max(*args))
        return running_max_dfs[-1]

    with mock.patch.object(as_of, "running_max", spy_running_max):
        events_df = probes_df.filter("id % 2500 = 1").toDF("key", "seen", "event")
        joined_df = as_of_join(
            probes_df,
            events_df,
            key="key",
            probe_time="at",
            probe_id="id",
            event_time="seen",
            event_id="event",
        )
    assert (
        _largest_partition_fraction(running_max_dfs[0]) <= 0.7
        and running_max_dfs[0].filter("key IS NULL").isEmpty()
    )
    assert_rows_equal(
        joined_df.select("id", "event"),
        [(n, n // 2500 * 2500 + 1 if n % 5 else None) for n in range(6000)],
    )
