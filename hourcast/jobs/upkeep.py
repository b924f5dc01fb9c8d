"""Maintenance for tables written by batch and streaming jobs. Run only when there are no concurrent writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.sources.commits import list_superseded_folders
from hourcast.sources.history import stored_history
from hourcast.sources.ledger import Ledger


def compact_ledger(spark: SparkSession, ledger: str) -> None:
    """Rewrite the ledger with all updates applied, so reads no longer need to merge them."""
    Ledger(spark, ledger).table.compact()


def compact_history(spark: SparkSession, history: str) -> None:
    """Rewrite the history table with all revisions applied, so reads no longer need to merge them."""
    stored_history(spark, history).compact()


def list_superseded(spark: SparkSession, path: str) -> DataFrame:
    """List the directories of a table or job output that are no longer read. Jobs never delete them."""
    return spark.createDataFrame(
        [(folder,) for folder in list_superseded_folders(spark, path)], "folder string"
    )
