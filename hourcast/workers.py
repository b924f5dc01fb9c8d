"""Set up the executors' Python workers to run this library, whether or not it is installed there."""

from __future__ import annotations

import gc
import io
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

import hourcast
from hourcast.scratch import new_scratch_path
from hourcast.sources.files import Location


def ship_library() -> None:
    """Distribute the library's sources to the executors, once per application. Call before running its code in tasks."""
    _ship_to_executors(SparkSession.active().sparkContext.applicationId)


@cache
def _ship_to_executors(application_id: str) -> None:
    package_dir = Path(hourcast.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive passed to spark-submit, so the executors already have it.
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'library')}.zip"
    Location(spark, path).write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(Location(spark, path).uri())


@cache
def freeze_loaded_objects() -> None:
    """Exclude already loaded objects from garbage collection, once per worker. Call from tasks in stages with many short tasks.

    A worker runs garbage collection after each task, and scanning the imported modules takes longer than a short task.
    """
    gc.collect()
    gc.freeze()
