"""Tests for city file re-ingestion, revisions and real-world CSV edge cases. All files are synthetic."""

from __future__ import annotations

import os
from unittest import mock

import pytest

from hourcast.jobs import history, upkeep
from hourcast.plans import history as history_queries
from hourcast.plans import streams
from hourcast.session import setting
from hourcast.sources import city_files
from hourcast.sources.history import HistoryKindError, read_bad_lines, read_history
from tests.support import assert_rows_equal, instant, write_table

NOON = "2024-01-01 12:00:00"


def _write_city_file(folder, content: str) -> str:
    delivery = {
        "file_id": 1,
        "city": "Ys",
        "delivered_at": instant("2030-01-01T00:00"),
        "content": content,
    }
    return write_table(folder, "city_files", [delivery])


def test_reingestion_is_idempotent_across_read_modes_unless_content_changes(
    spark, tmp_path
):
    csv_path = tmp_path / "ys 100%+1.csv"
    output_dir = str(tmp_path / "out")
    content = "\N{BYTE ORDER MARK}time,temp\r\n" + f"{NOON},1\r\n\n" * 20 + "broken"
    csv_path.write_bytes(content.encode())

    def ingest() -> int:
        return history.ingest_city_files(
            spark, {"Ys": str(csv_path)}, output_dir
        ).count()

    assert ingest() == 20
    os.utime(csv_path, (0, 86400))
    assert ingest() == 20
    with (
        mock.patch.object(city_files, "WHOLE_FILE_BYTES", 0),
        setting(spark, "spark.sql.files.maxPartitionBytes", 100),
    ):
        assert ingest() == 20
    assert_rows_equal(
        read_bad_lines(spark, output_dir).select("line_no", "line"), [(42, "broken")]
    )
    csv_path.write_bytes(content.replace(",1", ",2").encode())
    assert ingest() == 40


def test_rejects_mixing_ingested_and_merged_history_to_preserve_revisions(
    spark, tmp_path
):
    ingested_dir = str(tmp_path / "ingested")
    merged_dir = str(tmp_path / "merged")

    def ingest(temp: int, output_dir: str):
        (tmp_path / f"{temp}.csv").write_text(f"time,temp\n{NOON},{temp}")
        return history.ingest_city_files(
            spark, {"Ys": str(tmp_path / f"{temp}.csv")}, output_dir
        )

    ingest(1, ingested_dir)
    revision_path = _write_city_file(tmp_path, f"time,temp\n{NOON},2")
    with pytest.raises(HistoryKindError, match="holds ingested files"):
        history.merge_deliveries(spark, revision_path, ingested_dir)
    history.merge_deliveries(
        spark, revision_path, merged_dir, earlier_history=ingested_dir
    )
    with pytest.raises(HistoryKindError, match="holds a merged history"):
        ingest(3, merged_dir)
    ingest(3, ingested_dir)

    for folder, temperatures in {
        ingested_dir: [(1.0,), (3.0,)],
        merged_dir: [(2.0,)],
    }.items():
        upkeep.compact_history(spark, folder)
        assert_rows_equal(read_history(spark, folder).select("temp"), temperatures)


def test_all_readers_skip_bom_and_parse_finite_scientific_notation(spark, tmp_path):
    numbers = [
        "1.5E+001",
        "1e-100",
        "-2e0000000000000000000001",
        "1e999",
        "-1e309",
        "1e",
    ]
    lines = [
        f"2024-01-01 0{hour}:00:00,{number}" for hour, number in enumerate(numbers)
    ]
    _write_city_file(tmp_path, "\n".join(["\N{BYTE ORDER MARK}time,temp", *lines]))
    write_table(tmp_path, "hourly_obs", [])
    for query in (
        history_queries.ingest_city_files,
        history_queries.upsert_history,
        streams.stream_ingest_city_files,
    ):
        assert sorted(row.temp for row in query(spark, str(tmp_path)).collect()) == [
            -20,
            1e-100,
            15,
        ]
    rejects_df = history_queries.city_file_rejects(spark, str(tmp_path)).select(
        "line_no", "reason"
    )
    assert_rows_equal(
        rejects_df, [(5, "bad_number"), (6, "bad_number"), (7, "bad_number")]
    )


def test_small_files_land_in_one_folder_and_are_packed_into_few_partitions(
    spark, tmp_path
):
    columns = "id AS file_id", "'Ys' AS city", "timestamp_seconds(id) AS delivered_at"
    deliveries_df = spark.range(200).selectExpr(
        *columns, f"concat('time,temp\\n{NOON},', id) AS content"
    )
    city_files.land_deliveries(deliveries_df, str(tmp_path))
    assert [path.suffix for path in (tmp_path / "files").iterdir()] == [".csv"] * 200
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "8m"),
        city_files.parsed_files(spark, str(tmp_path)) as parsed_df,
    ):
        assert (
            parsed_df.rdd.getNumPartitions()
            <= spark.sparkContext.defaultParallelism + 1
        )
        assert_rows_equal(
            parsed_df.select("file_id", "temp"), [(n, float(n)) for n in range(200)]
        )
