"""Jobs that backfill actuals into the prediction ledger and publish its data and reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from hourcast import schemas
from hourcast.functions.times import utc_date
from hourcast.functions.values import all_null
from hourcast.operators import accuracy, actuals, dashboard
from hourcast.operators.city_hours import CityHours
from hourcast.operators.dashboard import ALL, Selection
from hourcast.operators.grouping import collect_distinct_days
from hourcast.schemas import ACTUAL_COLUMNS
from hourcast.scratch import discarding_intermediates, materialize
from hourcast.session import shuffle_cleanup, run_concurrently
from hourcast.sources import formats, live
from hourcast.sources.ledger import (
    Ledger,
    get_backfill_candidates,
    read_ledger,
    read_with_sources,
)
from hourcast.sources.published import new_release, publish

FULL_LEDGER_SELECTION = {"everything": Selection()}


@discarding_intermediates()
def backfill_actuals(
    spark: SparkSession, payloads: str, ledger: str, earlier_log: str | None = None
) -> DataFrame:
    """Backfill actuals for pending predictions from the live reading as of their due time.

    Returns every ledger row with a `status`: `filled` from the reading identified by `payload_id`, still
    `pending`, or `kept` with its existing actuals.
    """
    prediction_ledger = Ledger(spark, ledger).start_from(earlier_log)
    payloads_df = formats.read(spark, payloads, schemas.LIVE_PAYLOADS)
    payload_dates = collect_distinct_days(payloads_df, utc_date("fetched_at"))
    pending_df = get_backfill_candidates(
        prediction_ledger.table.read(
            {
                day - timedelta(days=days_back)
                for day in payload_dates
                for days_back in (0, 1)
            }
        )
    )

    # Parsing is the expensive step, so first filter to payloads fetched near a due time.
    candidate_payloads_df = CityHours(pending_df, "due_at", context=(-1,)).select(
        formats.ensure_min_parallelism(payloads_df), "fetched_at"
    )
    prediction_ledger.fill_actuals(
        pending_df,
        materialize(
            actuals.as_observations(
                live.readings(live.parse_payloads(candidate_payloads_df))
            )
        ),
    )

    status = (
        when(isnotnull("payload_id"), "filled")
        .when(all_null(ACTUAL_COLUMNS), "pending")
        .otherwise("kept")
    )
    return prediction_ledger.read().select(
        "id", "city", "timestamp", status.alias("status"), "payload_id", *ACTUAL_COLUMNS
    )


@discarding_intermediates()
def apply_actual_updates(
    spark: SparkSession, updates: str, ledger: str, earlier_log: str | None = None
) -> DataFrame:
    """Merge fetched actuals into the ledger, keeping the latest update per id, and return the ledger."""
    prediction_ledger = Ledger(spark, ledger).start_from(earlier_log)
    prediction_ledger.apply_updates(
        formats.read(spark, updates, schemas.ACTUAL_UPDATES)
    )
    return prediction_ledger.read().select(*schemas.LEDGER.names)


@discarding_intermediates()
def build_dashboard(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Publish ledger rows (newest first) and filter options as JSON records. A missing ledger yields empty tables."""
    ledger_df = read_ledger(spark, ledger)
    records_df, filters_df = run_concurrently(
        spark,
        [
            lambda: dashboard.rank_by_recency(ledger_df),
            lambda: dashboard.build_facets(ledger_df),
        ],
    )
    tables = {"records": records_df, "filters": filters_df}
    return publish(output, tables, dict.fromkeys(tables, "json"))["records"]


def serve_dashboard(
    spark: SparkSession,
    ledger: str,
    output: str,
    city: str = ALL,
    year: str = ALL,
    month: str = ALL,
    date: str = ALL,
) -> DataFrame:
    """Publish the ledger rows matching all four filters, and their chart series, as JSON records.

    `month` is an English month name and `date` is `yyyy-MM-dd`. A year or date filter prunes the ledger scan.
    """
    return serve_selections(
        spark, ledger, output, {"selected": Selection(city, year, month, date)}
    )


def serve_selections(
    spark: SparkSession,
    ledger: str,
    output: str,
    selections: Mapping[str, Selection] = FULL_LEDGER_SELECTION,
) -> DataFrame:
    """Publish the `records` and chart `series` of several named selections from one scan, and return the series.

    Points are numbered newest first and are not downsampled. A missing ledger yields empty tables. The JSON files
    are gzipped because they repeat every column name across five lines per row and selection. The series are built
    from the written records, so the sorted intermediate data is freed before the series need the space.
    """
    ledger_df = read_with_sources(
        spark, ledger, dashboard.get_required_dates(selections.values())
    )
    with shuffle_cleanup(spark), new_release(spark, output) as release_dir:
        with discarding_intermediates():
            numbered_df = dashboard.with_point_numbers(
                dashboard.select(ledger_df, selections)
            )
            records_df = formats.write(
                numbered_df, f"{release_dir}/table=records", "json.gz"
            )
        point_columns = ["point_no", "source", "source_id"]
        series_df = dashboard.chart_series(records_df, ["selection", *point_columns])
        series_df = series_df.select(
            "selection",
            "metric",
            *point_columns,
            "city",
            "issued_at",
            "predicted",
            "actual",
        )
        return formats.write(series_df, f"{release_dir}/table=series", "json.gz")


@discarding_intermediates()
def report_accuracy(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Publish accuracy reports from a single ledger snapshot, and return one scorecard row per city and metric."""
    ledger_df = read_ledger(spark, ledger)
    reports = {
        "accuracy": accuracy.accuracy_by_city(ledger_df),
        "skill": accuracy.skill_against_persistence(ledger_df),
        "rolling": accuracy.rolling_errors(ledger_df),
        "worst_misses": accuracy.worst_misses(ledger_df),
    }
    tables = run_concurrently(
        spark, [partial(materialize, report) for report in reports.values()]
    )
    return publish(
        output,
        {**dict(zip(reports, tables)), "scorecard": accuracy.build_scorecard(*tables)},
    )["scorecard"]


def export_responses(spark: SparkSession, ledger: str, output: str) -> DataFrame:
    """Publish each logged prediction's response as a JSON line, and a table of its display values."""
    responses_df = dashboard.format_responses(
        formats.ensure_min_parallelism(read_ledger(spark, ledger))
    )
    return publish(
        output,
        {"display": responses_df, "responses": responses_df.select("response")},
        {"responses": "text"},
    )["display"]
