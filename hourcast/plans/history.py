"""Queries that load, profile, clean and label the hourly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.jobs import history as jobs
from hourcast.operators import cleaning, labels, profile
from hourcast.scratch import new_scratch_path
from hourcast.sources import city_csv, city_files
from hourcast.sources.formats import load, table_path, ensure_min_parallelism


def _prepare_city_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "city-files")
    city_files.land_deliveries(
        ensure_min_parallelism(load(spark, data_dir, "city_files")), landing_dir
    )
    return landing_dir


def ingest_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from the delivered CSV files as typed history rows, tagged with file and city."""
    return jobs.ingest_city_files(
        spark, _prepare_city_folder(spark, data_dir), new_scratch_path(spark, "history")
    )


def city_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines from the delivered files, with line number and rejection reason."""
    lines = city_files.explode_delivery_lines(
        ensure_min_parallelism(load(spark, data_dir, "city_files"))
    )
    return city_csv.bad_lines(city_csv.parse_lines(lines))


def conform_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing model features and the columns that would be dropped."""
    return city_csv.check_headers(load(spark, data_dir, "city_files"))


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into the history, replacing existing rows for revised hours."""
    deliveries_path = table_path(data_dir, "city_files")
    history_path = table_path(data_dir, "hourly_obs")
    return jobs.merge_deliveries(
        spark, deliveries_path, new_scratch_path(spark, "history"), history_path
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports and return the temperature summary per city."""
    return jobs.profile_history(
        spark, table_path(data_dir, "hourly_obs"), new_scratch_path(spark, "profile")
    )


def nulls_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per city and column."""
    counts = profile.missing_counts(load(spark, data_dir, "hourly_obs"), ["city"])
    return counts.filter("column_name != 'city'").drop("missing_share")


def nulls_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate per column, to identify columns too sparse to keep."""
    return profile.missing_counts(load(spark, data_dir, "hourly_obs"))


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature per city and hour of day."""
    return profile.hourly_profile(load(spark, data_dir, "hourly_obs"))


def correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's correlation matrix over all numeric columns."""
    return profile.correlations(
        ensure_min_parallelism(load(spark, data_dir, "hourly_obs"))
    )


def temperature_trend(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return the temperature series for one or all cities, with rows numbered in time order."""
    return profile.temperature_trend(load(spark, data_dir, "hourly_obs"), city)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly history, where a next-row label would be more than one hour ahead."""
    return profile.find_gaps(load(spark, data_dir, "hourly_obs"))


def condition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per city and weather condition label."""
    return profile.condition_counts(load(spark, data_dir, "hourly_obs"))


def approx_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature range and approximate quartiles in a single pass."""
    return profile.approximate_temperature_summary(load(spark, data_dir, "hourly_obs"))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns, impute missing values, deduplicate rows and remove temperature outliers."""
    return jobs.clean_history(
        spark, table_path(data_dir, "hourly_obs"), new_scratch_path(spark, "cleaned")
    )


def clean_history_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history using per-city medians and IQR outlier bounds."""
    return cleaning.clean(load(spark, data_dir, "hourly_obs"), by=["city"])


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median used to impute each column."""
    return cleaning.column_medians(load(spark, data_dir, "hourly_obs"))


def temperature_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact quartiles and IQR bounds used in cleaning, with outlier counts."""
    return cleaning.fence_report(load(spark, data_dir, "hourly_obs"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed, duplicate, outlier and remaining rows per city."""
    return cleaning.funnel(load(spark, data_dir, "hourly_obs"))


def approx_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians, quartiles and IQR outlier bounds for all measures in a single pass."""
    return cleaning.approximate_statistics(load(spark, data_dir, "hourly_obs"))


def label_next_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from stored history, labelling each cleaned row from its city's next row."""
    return labels.attach_labels(cleaning.clean(load(spark, data_dir, "hourly_obs")))


def label_strict_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows whose labels are exactly one hour ahead."""
    return labels.filter_labelled(
        labels.attach_labels(
            cleaning.clean(load(spark, data_dir, "hourly_obs")), strict=True
        )
    )


def export_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label the delivered CSV files, export the training CSV and read it back."""
    return jobs.export_training_table(
        spark, _prepare_city_folder(spark, data_dir), new_scratch_path(spark, "export")
    )
