"""Check that streaming results match batch results regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Iterator
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourcast.models.linear import ModelError
from hourcast.plans import history_sql, serving_sql, streams_sql
from hourcast.sources.formats import table_path
from hourcast.streaming import feeds, predictions
from tests.support import assert_tables_equal, run_sql, inject_write_failure

# Stream name -> (job class, streaming inputs, static inputs). Inputs map constructor parameters to table names.
STREAMS = {
    "ingest_city_files": (feeds.IngestCityFiles, {"deliveries": "city_files"}, {}),
    "current_conditions": (feeds.CurrentConditions, {"payloads": "live_payloads"}, {}),
    "hourly_readings": (feeds.HourlyReadings, {"payloads": "live_payloads"}, {}),
    "feed_health": (feeds.FeedHealth, {"payloads": "live_payloads"}, {}),
    "latest_daily_forecast": (
        feeds.LatestDailyForecast,
        {"payloads": "forecast_payloads"},
        {},
    ),
    "predict_and_log": (
        predictions.PredictAndLog,
        {"payloads": "live_payloads"},
        {"models": "model_weights"},
    ),
    "daily_accuracy": (
        predictions.DailyAccuracy,
        {"payloads": "live_payloads"},
        {"models": "model_weights"},
    ),
    "keep_ledger": (
        predictions.KeepLedger,
        {"payloads": "live_payloads"},
        {"models": "model_weights", "earlier_log": "prediction_log"},
    ),
    "record_actuals": (
        predictions.RecordActuals,
        {"predictions": "prediction_log", "payloads": "live_payloads"},
        {},
    ),
    "apply_actual_updates": (
        predictions.ApplyActualUpdates,
        {"updates": "actual_updates"},
        {"earlier_log": "prediction_log"},
    ),
}
QUARANTINES = {
    "ingest_city_files": ("bad_lines", history_sql.CITY_FILE_REJECTS),
    "predict_and_log": ("rejects", serving_sql.LIVE_PAYLOAD_REJECTS),
}


def _deliver_micro_batches(
    source_dir: str, landing_dir, tables, parts: int
) -> Iterator[None]:
    """Write a random slice of each table per step, backdating each file's mtime a month before the previous one."""
    for part in range(parts):
        for name in tables:
            table = pq.read_table(table_path(source_dir, name))
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            (landing_dir / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled_indices[part::parts]),
                landing_dir / name / f"{part}.parquet",
            )
            os.utime(
                landing_dir / name / f"{part}.parquet",
                (0, time.time() - part * 30 * 86400),
            )
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    job_class, streaming_inputs, static_inputs = STREAMS[name]
    job_kwargs = {
        parameter: str(tmp_path / table)
        for parameter, table in streaming_inputs.items()
    }
    job_kwargs |= {
        parameter: table_path(awkward_dir, table)
        for parameter, table in static_inputs.items()
    }
    job_kwargs |= {
        "ledger" if "earlier_log" in static_inputs else "output": str(tmp_path / "out")
    }
    job_kwargs |= {"version": "v2"} if "models" in static_inputs else {}
    micro_batches = _deliver_micro_batches(
        awkward_dir, tmp_path, streaming_inputs.values(), parts=3
    )

    # The first run writes its whole batch but fails before Spark commits it to the checkpoint, forcing a replay.
    next(micro_batches)
    job = job_class(spark, **job_kwargs)
    original_process = job.process
    write_counter = count()

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise InterruptedError("stopped for the test")

    job.process = process_then_fail
    with inject_write_failure(-1, write_counter), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        job.catch_up()

    # The second run replays that batch, then fails during the next batch's last write.
    next(micro_batches)
    job = job_class(spark, **job_kwargs)
    with inject_write_failure(2 * next(write_counter) - 1), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        job.catch_up()

    next(micro_batches)
    job = job_class(spark, **job_kwargs)
    assert_tables_equal(
        job.catch_up(),
        run_sql(getattr(streams_sql, f"STREAM_{name.upper()}"), awkward_dir),
    )
    if name in QUARANTINES:
        table, sql = QUARANTINES[name]
        assert_tables_equal(getattr(job, table).read(), run_sql(sql, awkward_dir))


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    micro_batches = _deliver_micro_batches(
        awkward_dir, tmp_path, ["live_payloads"], parts=2
    )
    next(micro_batches)
    next(micro_batches)
    (tmp_path / "inbox").mkdir()
    job = feeds.CurrentConditions(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    query = job.start(every="100 milliseconds")
    try:
        for file in (tmp_path / "live_payloads").iterdir():
            (tmp_path / "inbox" / file.name).hardlink_to(file)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.result(), run_sql(streams_sql.STREAM_CURRENT_CONDITIONS, awkward_dir)
    )


def test_stream_rejects_incomplete_models_at_startup(spark, awkward_dir, tmp_path):
    payloads_path, weights_path = (
        table_path(awkward_dir, name) for name in ("live_payloads", "model_weights")
    )
    with pytest.raises(ModelError, match="'v3'.*temp lacks intercept"):
        predictions.PredictAndLog(
            spark, payloads_path, weights_path, str(tmp_path), "v3"
        )
