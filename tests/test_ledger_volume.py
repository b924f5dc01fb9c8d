"""Check that ledger rows are written once and not shuffled unnecessarily. All observations are synthetic."""

from __future__ import annotations

import time
from pathlib import Path
from unittest import mock

from hourcast.jobs import ledger
from hourcast.scratch import get_shared_folder
from hourcast.sources import formats
from hourcast.sources.commits import list_active_commits
from hourcast.sources.formats import table_path
from hourcast.streaming.predictions import KeepLedger
from tests.awkward_tables import make_live_response_body
from tests.support import assert_rows_equal, instant, write_table


def _make_ledger_service(
    spark, awkward_dir, folder, initial_log_path=None
) -> KeepLedger:
    payload_rows = [
        {
            "payload_id": payload_id,
            "city": "Ys",
            "fetched_at": instant(fetched_at),
            "payload": make_live_response_body(),
        }
        for payload_id, fetched_at in enumerate(
            ["2024-03-01T23:10", "2024-03-01T23:50", "2024-03-02T00:50"], 1
        )
    ]
    payloads_path = write_table(folder, "live_payloads", payload_rows)
    weights_path = table_path(awkward_dir, "model_weights")
    service = KeepLedger(
        spark,
        payloads_path,
        weights_path,
        str(folder / "ledger"),
        "v2",
        initial_log_path,
    )
    service.catch_up()
    return service


def test_prediction_is_written_once_when_actuals_arrive_in_same_batch(
    spark, awkward_dir, tmp_path
):
    (commit,) = list_active_commits(
        spark, _make_ledger_service(spark, awkward_dir, tmp_path).ledger.table.path
    )
    written_df = spark.read.parquet(commit.folder).select(
        "id", "predicted_from", "payload_id"
    )
    assert_rows_equal(written_df, [(1, 1, 2), (2, 2, 3), (3, 3, None)])


def test_rows_appended_after_last_update_are_read_without_a_join(
    spark, awkward_dir, tmp_path, capsys
):
    log_path = write_table(
        tmp_path,
        "prediction_log",
        [{"id": 7, "city": "Ys", "timestamp": "2024-03-01T22:30:00"}],
    )
    ledger_df = _make_ledger_service(
        spark, awkward_dir, tmp_path, log_path
    ).ledger.read()
    assert_rows_equal(
        ledger_df.select("id", "payload_id"), [(7, 1), (8, 2), (9, 3), (10, None)]
    )
    ledger_df.explain()
    plan = capsys.readouterr().out
    # The initial log is anti-joined with the updated keys; the updates and live rows are only scanned.
    assert (plan.count("LeftAnti"), plan.count("FileScan")) == (1, 4)


def _list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def _poll_remaining_shuffle_files(spark, baseline_files: set[Path]) -> set[Path]:
    """Wait up to five seconds for Spark's asynchronous cleanup, then return any new shuffle files that remain."""
    deadline = time.monotonic() + 5
    while (
        remaining := _list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def test_updating_and_serving_ledger_leave_no_shuffle_files(
    spark, awkward_dir, tmp_path
):
    log_path = write_table(
        tmp_path,
        "prediction_log",
        [{"id": 7, "city": "Ys", "timestamp": "2024-03-01T22:30:00"}],
    )
    payload_row = {
        "payload_id": 1,
        "city": "Ys",
        "fetched_at": instant("2024-03-01T23:10"),
        "payload": make_live_response_body(),
    }
    payloads_path = write_table(tmp_path, "live_payloads", [payload_row])
    ledger_path = str(tmp_path / "ledger")
    service = KeepLedger(
        spark,
        payloads_path,
        table_path(awkward_dir, "model_weights"),
        ledger_path,
        "v2",
    )
    baseline_files = _list_shuffle_files(spark)
    original_conf = spark.conf.getAll

    service.ledger.start_from(log_path)
    assert not _poll_remaining_shuffle_files(spark, baseline_files)
    service.catch_up()
    assert not _poll_remaining_shuffle_files(spark, baseline_files)
    series_df = ledger.serve_dashboard(spark, ledger_path, str(tmp_path / "out"))
    assert not _poll_remaining_shuffle_files(spark, baseline_files)
    assert series_df.count() == 8 and spark.conf.getAll == original_conf


def test_sorted_scratch_data_is_deleted_before_writing_dashboard_series(
    spark, tmp_path
):
    log_rows = [
        {
            "id": 7,
            "city": "Ys",
            "timestamp": "2024-03-01T22:30:00",
            "pred_temp": 1 / 3,
            "pred_hum": float("inf"),
        }
    ]
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    original_write = formats.write
    scratch_by_output = {}
    baseline_paths = set(scratch_dir.glob("rows-*"))

    def record_scratch_and_write(df, path, file_format):
        scratch_by_output[path.rpartition("=")[2]] = (
            set(scratch_dir.glob("rows-*")) - baseline_paths
        )
        return original_write(df, path, file_format)

    with mock.patch.object(formats, "write", record_scratch_and_write):
        series_df = ledger.serve_dashboard(
            spark,
            write_table(tmp_path, "prediction_log", log_rows),
            str(tmp_path / "out"),
        )
    assert scratch_by_output["records"] and not scratch_by_output["series"]
    predicted = dict(series_df.select("metric", "predicted").collect())
    assert predicted == {"temp": 1 / 3, "hum": float("inf"), "pres": None, "wspd": None}
