"""Jobs that load, profile, clean and label hourly history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hourcast import schemas
from hourcast.functions.times import calendar_features
from hourcast.operators import cleaning, labels, profile
from hourcast.operators.quantiles import approximate_quantiles, exact_quantiles
from hourcast.scratch import discarding_intermediates, materialize
from hourcast.session import run_concurrently
from hourcast.sources import city_csv, city_files, formats
from hourcast.sources.city_files import CityFiles
from hourcast.sources.history import (
    STORED_HISTORY,
    history_table,
    lines_table,
    merge_files,
    read_history,
)
from hourcast.sources.published import publish

log = logging.getLogger(__name__)


@discarding_intermediates()
def ingest_city_files(spark: SparkSession, files: CityFiles, output: str) -> DataFrame:
    """Ingest per-city CSV files into a single history table and quarantine invalid lines.

    `files` maps each city to one or more files, or is the path of a city directory. All valid lines are kept, even
    where files overlap. Previously ingested files are not inserted again unless their lines have changed.
    """
    table = lines_table(spark, output)
    with city_files.parsed_files(spark, files) as parsed_df:
        table.insert_new(parsed_df.withColumns(calendar_features("time")))
    return (
        table.read().filter("reason IS NULL").select("file_id", *schemas.HISTORY.names)
    )


@discarding_intermediates()
def merge_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    earlier_history: str | None = None,
) -> DataFrame:
    """Upsert delivered files into the history table, keeping the latest revision of each hour.

    If the table doesn't exist yet, it is initialized from `earlier_history`. `action` is `kept` for rows unchanged
    from that initial load, and `updated` or `inserted` for upserted rows.
    """
    table = history_table(spark, output)
    if earlier_history is not None:
        table.create(
            profile.replace_nan_with_null(read_history(spark, earlier_history)).to(
                STORED_HISTORY
            )
        )
    merge_files(formats.read(spark, deliveries, schemas.DELIVERIES), output)
    return (
        table.read().fillna({"action": "kept"}).select(*schemas.HISTORY.names, "action")
    )


@discarding_intermediates()
def profile_history(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Publish data profiling reports for raw history and return the per-city temperature summary."""
    history_df = read_history(spark, history)
    missing_counts_df, summary_df, correlations_df = run_concurrently(
        spark,
        [
            lambda: materialize(profile.missing_counts(history_df, ["city"])),
            lambda: profile.temperature_summary(history_df),
            lambda: profile.correlations(formats.ensure_min_parallelism(history_df)),
        ],
    )
    reports = {
        "missing_by_city": missing_counts_df.filter("column_name != 'city'"),
        "missing_overall": profile.sum_missing_counts(missing_counts_df),
        "temperature_summary": summary_df,
        "hourly_profile": profile.hourly_profile(history_df),
        "correlations": correlations_df,
    }
    return publish(output, reports)["temperature_summary"]


@discarding_intermediates()
def clean_history(
    spark: SparkSession,
    history: str,
    output: str,
    by_city: bool = False,
    approximate: bool = False,
) -> DataFrame:
    """Publish the cleaned history and log its row and column counts.

    `by_city` computes medians and outlier bounds per city; `approximate` uses approximate quantiles for them.
    """
    quantile_func = approximate_quantiles if approximate else exact_quantiles
    cleaned_df = cleaning.clean(
        read_history(spark, history), ["city"] if by_city else [], quantile_func
    )
    published_df = publish(output, {"cleaned": cleaned_df})["cleaned"]
    log.info(
        "The cleaned history has %d rows and %d columns.",
        published_df.count(),
        len(published_df.columns),
    )
    return published_df


@discarding_intermediates()
def export_training_table(
    spark: SparkSession, files: CityFiles, output: str, strict: bool = False
) -> DataFrame:
    """Load, clean and label per-city CSV files, then publish the training table (as CSV) and the invalid lines.

    With `strict`, labels that would span a gap in the time series are left null.
    """
    with city_files.parsed_files(spark, files) as lines_df:
        parsed_df = materialize(lines_df)
    history_df = city_csv.get_valid_lines(parsed_df).select(*schemas.HISTORY.names)
    tables = {
        "training": labels.attach_labels(cleaning.clean(history_df), strict),
        "bad_lines": city_csv.bad_lines(parsed_df),
    }
    return publish(output, tables, {"training": "csv"})["training"]
