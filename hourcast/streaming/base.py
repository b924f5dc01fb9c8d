"""Base class for streaming jobs.

Readings can arrive days late and must still be processed, so no job uses a watermark. State that would otherwise
grow unbounded is kept in stored tables, and each micro-batch reads only the affected days. Spark replays the last
batch on restart; every step of `process` is idempotent, which makes the jobs effectively exactly-once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hourcast.scratch import discarding_intermediates
from hourcast.session import shuffle_cleanup
from hourcast.sources.files import Location
from hourcast.sources.stored_table import StoredTable

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that reads Parquet files and incrementally updates the tables under `output`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._files_per_batch = FILES_PER_BATCH

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming source DataFrame, built with `files`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from `source` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return a snapshot of the main output table."""

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        day: Column | None = None,
    ) -> StoredTable:
        """Return the table `name` under `output`."""
        return StoredTable(self.spark, f"{self.output}/{name}", schema, key, day)

    def files(self, path: str, schema: StructType) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        location = Location(self.spark, path)
        if location.exists() and not location.is_folder():
            # The file source requires a directory or a glob, so convert a single file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        options = {
            "maxFilesPerTrigger": self._files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def start(
        self, every: str | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start or resume the query. It stops once it has caught up, unless `every` sets a trigger interval."""
        self._files_per_batch = files_per_batch
        job_name = type(self).__name__
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/_checkpoints/{job_name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._process_and_tidy)
            .start()
        )

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process all available input and return the result."""
        with shuffle_cleanup(self.spark):
            self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates():
            self.process(batch_df, batch_id)
