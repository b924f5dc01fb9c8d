"""Tests for the dashboard, accuracy reports and model refresh, using tables written by the service."""

from __future__ import annotations

import gzip
import json
from hourcast.jobs import ledger, serving
from hourcast.operators import labels
from hourcast.plans import ledger_sql
from hourcast.plans.ledger import SAVED_SELECTIONS
from hourcast.sources.commits import list_active_commits
from hourcast.sources.formats import table_path
from hourcast.sources.published import resolve_table_path
from tests.brute_force import rmse
from tests.support import assert_tables_equal, run_sql, write_table


def test_batch_ledger_reports_match_streaming_reports(spark, awkward_dir, tmp_path):
    payloads_path, weights_path, log_path = (
        table_path(awkward_dir, name)
        for name in ("live_payloads", "model_weights", "prediction_log")
    )
    ledger_dir = str(tmp_path / "ledger")
    reports_dir = str(tmp_path / "reports")
    serving.predict_and_log(
        spark, payloads_path, weights_path, ledger_dir, "v2", log_path
    )
    ledger.backfill_actuals(spark, payloads_path, ledger_dir)
    commits = list_active_commits(spark, f"{ledger_dir}/predictions")

    series_df = ledger.serve_selections(
        spark,
        ledger_dir,
        str(tmp_path / "dashboard"),
        SAVED_SELECTIONS | ledger.FULL_LEDGER_SELECTION,
    )
    assert_tables_equal(series_df, run_sql(ledger_sql.SERVE_DASHBOARD, awkward_dir))
    assert_tables_equal(
        ledger.report_accuracy(spark, ledger_dir, reports_dir),
        run_sql(ledger_sql.REPORT_SERVICE_ACCURACY, awkward_dir),
    )
    assert all(
        spark.read.parquet(resolve_table_path(spark, reports_dir, name)).head()
        for name in ("accuracy", "skill", "rolling", "worst_misses")
    )
    assert list_active_commits(spark, f"{ledger_dir}/predictions") == commits


def test_dashboard_json_keeps_null_fields_and_is_compressed(spark, tmp_path):
    log_rows = [
        {"id": n, "city": "Ys", "timestamp": "2024-03-01T10:00:00", "pred_temp": n / 7}
        for n in range(500)
    ]
    ledger.serve_dashboard(
        spark, write_table(tmp_path, "prediction_log", log_rows), str(tmp_path / "out")
    )
    for table, null_field, row_count in (
        ("records", "actual_temp", 500),
        ("series", "actual", 2000),
    ):
        compressed = b"".join(
            file.read_bytes()
            for file in (tmp_path / "out").rglob(f"table={table}/part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert [json.loads(line)[null_field] for line in decompressed.splitlines()] == [
            None
        ] * row_count
        assert len(compressed) < len(decompressed) / 5
