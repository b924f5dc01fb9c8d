"""Check physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re
from datetime import date

import pytest

from hourcast.operators.dashboard import Selection
from hourcast.plans import forecasts, history, ledger, serving
from hourcast.session import setting
from hourcast.sources import city_files, live
from hourcast.sources.formats import table_path
from hourcast.sources.ledger import Ledger, read_ledger


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
            df.explain()
        return capsys.readouterr().out

    return explain


def _count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def _count_body_parses(plan_text: str) -> int:
    """Count typed parses of the payload body, excluding the string fallback used only for irregular bodies."""
    return len(
        re.findall(
            r"from_json\(StructField\(items_\w+,ArrayType\(StructType\(StructField\((?!end_)",
            plan_text,
        )
    )


@pytest.fixture(scope="module")
def stored_ledger(spark, data_dir, tmp_path_factory) -> str:
    ledger_dir = str(tmp_path_factory.mktemp("ledger"))
    Ledger(spark, ledger_dir).start_from(table_path(data_dir, "prediction_log"))
    return ledger_dir


@pytest.mark.parametrize(
    "query",
    [
        serving.score_history,
        ledger.actual_vs_predicted,
        serving.build_serving_rows,
        history.city_file_rejects,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, tiny_dir, plan, query):
    plan_text = plan(query(spark, tiny_dir))
    assert not re.search(
        "hashpartitioning|rangepartitioning|SinglePartition|Python|Pandas|NestedLoop|Cartesian",
        plan_text,
    )


def test_payload_body_is_parsed_once(spark, tiny_dir, plan):
    readings_df = live.readings(
        live.read_payloads(spark, table_path(tiny_dir, "live_payloads"))
    )
    assert _count_body_parses(plan(readings_df)) == 1
    summary_plan = plan(forecasts.daily_summary_from_hourly(spark, tiny_dir))
    assert (_count_body_parses(summary_plan), _count_shuffles(summary_plan)) == (1, 1)
    assert "EqualTo(kind,hourly)" in summary_plan


def test_scans_prune_unused_columns(spark, tiny_dir, plan):
    assert "struct<city:string,temp:double,hour:int>" in plan(
        history.hourly_temperature_profile(spark, tiny_dir)
    )
    assert "current_" not in plan(ledger.ledger_accuracy(spark, tiny_dir))


def test_dashboard_filters_are_pushed_down(spark, tiny_dir, plan):
    plan_text = plan(
        ledger.dashboard_filter(
            spark, tiny_dir, {"mine": Selection(city="Ys", date="2024-12-31")}
        )
    )
    assert (
        "EqualTo(city,Ys)" in plan_text
        and "StringStartsWith(timestamp,2024-12-31T)" in plan_text
    )


def test_stored_table_day_filter_prunes_partitions_and_row_groups(
    spark, tiny_dir, tmp_path, plan
):
    table = (
        Ledger(spark, str(tmp_path))
        .start_from(table_path(tiny_dir, "prediction_log"))
        .table
    )
    plan_text = plan(table.read([date(2024, 3, 10)]))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*2024-03-01", plan_text)
        and "EqualTo(stored_day,2024-03-10)" in plan_text
    )


@pytest.mark.parametrize(
    ("selection", "month"),
    [(Selection(year=2023), "2023-12"), (Selection(date="2024-03-10"), "2024-03")],
)
def test_year_or_date_filter_prunes_ledger_partitions(
    spark, stored_ledger, plan, selection, month
):
    assert re.search(
        rf"PartitionFilters: \[[^\]]*({month}-01|INSET)",
        plan(read_ledger(spark, stored_ledger, selection.days())),
    )


def test_old_and_unknown_update_ids_do_not_cause_full_ledger_scan(
    spark, stored_ledger, plan
):
    prediction_ledger = Ledger(spark, stored_ledger)
    max_id = prediction_ledger.table.greatest_serial()
    ids = [5, *range(max_id - 99, max_id + 1), 5_000_000_000, -(2**63)]
    candidates_df = prediction_ledger.read_around(
        spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThanOrEqual\(id,5\)", plan(candidates_df)
    )
    assert {row.id for row in candidates_df.collect()} <= set(ids)


def test_city_files_are_parsed_in_one_scan_without_shuffle(spark, tmp_path, plan):
    (tmp_path / "ys.csv").write_text("time,temp\n2024-01-01 00:00:00,1")
    with city_files.parsed_files(spark, {"Ys": str(tmp_path / "ys.csv")}) as parsed_df:
        plan_text = plan(parsed_df)
    assert (plan_text.count("FileScan binaryFile"), _count_shuffles(plan_text)) == (
        1,
        0,
    )


def test_largest_errors_are_limited_before_shuffle(spark, tiny_dir, plan):
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial",
        plan(ledger.worst_misses(spark, tiny_dir)),
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "query",
    [history.nulls_by_city, ledger.ledger_accuracy, ledger.skill_vs_persistence],
)
def test_reports_use_one_scan_and_one_shuffle(spark, tiny_dir, plan, query):
    plan_text = plan(query(spark, tiny_dir))
    assert (plan_text.count("FileScan"), _count_shuffles(plan_text)) == (1, 1)
