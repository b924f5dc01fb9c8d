"""Read and write tables with explicit schemas and options that round-trip values unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.schemas import TABLES

_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GZIP = {"compression": "gzip"}

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {**_CSV, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
    "text": {},
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # CSV schemas are applied by position. Validating the header prevents reordered columns from swapping silently.
    # With a null sentinel that never occurs, an empty field is still null but a quoted empty string is not.
    "csv": {**_CSV, "enforceSchema": False, "mode": "FAILFAST", "nullValue": "\0"},
    "text": {},
}


def read(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read a table. Without a schema, CSV columns are named from the header and read as strings.

    `multi_line` allows line breaks in CSV values, but makes the file non-splittable.
    """
    options = _READ_OPTIONS[file_format] | (
        {"multiLine": multi_line} if file_format == "csv" else {}
    )
    return spark.read.load(path, file_format, schema, **options)


def write(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write rows to a new folder, one file per task, and return a DataFrame that reads them back.

    A format ending in `.gz` enables gzip compression.
    """
    base_format = file_format.removesuffix(".gz")
    rows.write.save(
        path,
        base_format,
        **_WRITE_OPTIONS[base_format],
        **({} if base_format == file_format else _GZIP),
    )
    return read(rows.sparkSession, path, rows.schema, base_format, multi_line=True)


def is_parquet(path: str) -> bool:
    """Return whether the path's extension indicates a plain Parquet file or folder."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from `data_dir` with its declared schema."""
    return read(spark, table_path(data_dir, name), TABLES[name])


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with far fewer partitions than cores, ahead of expensive per-row work.

    A large input already has enough partitions and is returned unchanged, with no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism // 2
        else df
    )
