"""Tests for stored tables, published outputs, the model store and the scratch directory."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from hourcast import schemas, scratch
from hourcast.jobs.upkeep import list_superseded
from hourcast.models import store
from hourcast.models.linear import LinearModels, ModelError
from hourcast.models.store import ModelSet
from hourcast.session import run_concurrently
from hourcast.sources import stored_table
from hourcast.sources.commits import list_active_commits
from hourcast.sources.files import Location
from hourcast.sources.formats import load, table_path
from hourcast.sources.published import (
    get_current_release,
    resolve_table_path,
    new_release,
    publish,
)
from hourcast.sources.stored_table import StoredTable
from tests.support import assert_rows_equal, assert_tables_equal, inject_write_failure

SCHEMA = schemas.struct(key=schemas.INT, day=schemas.DATE, revision=schemas.INT)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"], col("day"))


def _make_row(key: int, revision: int) -> tuple:
    return key, date(2024, 1 + key % 2, 1 + key % 3), revision


def _make_dataframe(spark, *entries: tuple[int, int]):
    return spark.createDataFrame([_make_row(*entry) for entry in entries], SCHEMA)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().schema == SCHEMA and table.read().count() == 0


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(_make_dataframe(spark, (1, 0), (2, 0)))
    assert_rows_equal(
        table.insert_new(_make_dataframe(spark, (2, 9), (3, 0))), [_make_row(3, 0)]
    )
    assert_rows_equal(table.insert_new(_make_dataframe(spark)), [])
    assert_rows_equal(table.read(), [_make_row(1, 0), _make_row(2, 0), _make_row(3, 0)])
    assert_rows_equal(table.read([_make_row(3, 0)[1]]), [_make_row(3, 0)])


def test_upsert_replaces_all_initial_rows_for_matching_key_only(spark, table):
    table.create(_make_dataframe(spark, (1, 0), (1, 1), (2, 0), (2, 0)))
    table.create(_make_dataframe(spark, (7, 7)))
    snapshot_df = table.read()
    table.upsert(_make_dataframe(spark, (1, 5), (1, 4)), ["revision"])
    assert_rows_equal(table.upsert(_make_dataframe(spark, (1, 5)), ["revision"]), [])
    assert_rows_equal(table.read(), [_make_row(1, 5), _make_row(2, 0), _make_row(2, 0)])
    assert snapshot_df.count() == 4


def test_compaction_limits_active_commits_and_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLD_EVERY", 2)
    rng, expected = random.Random(3), {}
    for step in range(8):
        batch = {rng.randrange(10): rng.randrange(100) for _ in range(4)}
        if step % 3 == 1:
            table.insert_new(_make_dataframe(spark, *batch.items()))
            expected = batch | expected
        else:
            table.put(_make_dataframe(spark, *batch.items()))
            expected |= batch
    # Expect the initial load, compactions of four and two writes, then one write. Compactions also use commit numbers.
    assert [(c.first, c.number) for c in list_active_commits(spark, table.path)] == [
        (0, 0),
        (1, 7),
        (8, 10),
        (11, 11),
    ]
    assert_rows_equal(table.read(), [_make_row(*entry) for entry in expected.items()])

    table.compact()
    (compacted_commit,) = list_active_commits(spark, table.path)
    assert_rows_equal(table.read(), [_make_row(*entry) for entry in expected.items()])
    superseded_dirs = {
        row.folder for row in list_superseded(spark, table.path).collect()
    }
    assert superseded_dirs == {str(path) for path in Path(table.path).iterdir()} - {
        compacted_commit.folder
    }


def test_greatest_serial_does_not_scan_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], col("day"), serial="key")
    assert table.greatest_serial() is None
    for entries in ([(7, 0), (3, 0)], [], [(5, 0)]):
        table.append(_make_dataframe(spark, *entries))
    with mock.patch.object(StoredTable, "_scan", side_effect=AssertionError("scanned")):
        assert table.greatest_serial() == 7


def test_interrupted_write_leaves_table_unchanged(spark, table):
    table.create(_make_dataframe(spark, (1, 0)))
    with inject_write_failure(0), pytest.raises(InterruptedError):
        table.put(_make_dataframe(spark, (1, 1), (2, 1)))
    assert_rows_equal(table.read(), [_make_row(1, 0)])
    table.put(_make_dataframe(spark, (1, 2)))
    assert_rows_equal(table.read(), [_make_row(1, 2)])


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="at the same time"), new_release(
        spark, str(tmp_path)
    ):
        publish(str(tmp_path), {"a": spark.range(2)})
    assert (
        spark.read.parquet(resolve_table_path(spark, str(tmp_path), "a")).count() == 2
    )


def test_release_replaces_tables_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    publish(output_dir, {"a": spark.range(1), "b": spark.range(1)})
    publish(output_dir, {"a": spark.range(2), "b": spark.range(2)})
    with inject_write_failure(0), pytest.raises(InterruptedError):
        publish(output_dir, {"a": spark.range(3), "b": spark.range(3)})
    assert [
        spark.read.parquet(resolve_table_path(spark, output_dir, name)).count()
        for name in "ab"
    ] == [2, 2]


def test_interrupted_save_keeps_previous_models_active(spark, tmp_path):
    def make_model_set(intercept):
        return ModelSet(LinearModels(["rhum", "temp"], {"temp": [intercept, 0.5, 2.0]}))

    store.save(spark, make_model_set(1.0), str(tmp_path), "v1")
    with inject_write_failure(1), pytest.raises(InterruptedError):
        store.save(spark, make_model_set(9.0), str(tmp_path), "v1")
    df = spark.createDataFrame(
        [(10.0, 50.0, "A")], "temp double, rhum double, city string"
    )
    assert_rows_equal(
        store.load(spark, str(tmp_path), "v1").predict(df).select("pred_temp"),
        [(46.0,)],
    )

    schema = json.loads(
        Path(
            get_current_release(spark, f"{tmp_path}/version-v1"), "schema.json"
        ).read_text()
    )
    assert schema["features"] == ["rhum", "temp"]
    assert schema["targets"] == {"temp": {"label": "target_temp", "model": "linear"}}


def test_only_complete_model_versions_load(spark, awkward_dir, tmp_path):
    weights_path = table_path(awkward_dir, "model_weights")
    model_dir = str(tmp_path / "models")
    store.import_weights(load(spark, awkward_dir, "model_weights"), model_dir)
    df = load(spark, awkward_dir, "training_rows")
    imported = store.load(spark, model_dir, "copy of/v2")
    original = store.load(spark, weights_path, "v2")
    assert_tables_equal(imported.predict(df), original.predict(df))

    error_cases = [
        (model_dir, "v3", "temp lacks intercept, temp, dwpt;"),
        (model_dir, "v9", "no such version"),
        (weights_path, "v9", "lacks intercept"),
        (str(tmp_path / "absent"), "v2", "no such version"),
        (str(tmp_path / "absent.parquet"), "v2", "no models at"),
    ]
    for source, version, message in error_cases:
        with pytest.raises(ModelError, match=message):
            store.load(spark, source, version)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_only_intermediates_created_in_scope(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.discarding_intermediates():
        (files,) = run_concurrently(
            spark, [lambda: scratch.materialize(existing_df).inputFiles()]
        )
    assert files and not any(Location(spark, file).exists() for file in files)
    assert existing_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
