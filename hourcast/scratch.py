"""Helpers for writing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hourcast.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_block_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_block", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on interpreter exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or _get_temporary_folder())
    return f"{(root or sc.getCheckpointDir()).rstrip('/')}/hourcast-{sc.applicationId}"


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="hourcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame that reads the stored result.

    The result is written as Parquet, so downstream queries benefit from column pruning and the planner has
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    if (locations := _block_scratch_locations.get()) is not None:
        locations.append(Location(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete only the tables that `materialize` wrote within the block or decorated function.

    Every job and micro-batch would otherwise leave intermediate files behind. DataFrames that read these
    tables must not be used after the block exits.
    """
    locations: list[Location] = []
    token = _block_scratch_locations.set(locations)
    try:
        yield
    finally:
        _block_scratch_locations.reset(token)
        for location in locations:
            location.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
