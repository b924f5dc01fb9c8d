"""Read city CSV files from a folder, a list of paths, or a table of deliveries.

A city folder contains the data files under `files/` and the manifest `cities.csv`, with the columns `city` and
`file` (a name directly under `files/`). The manifest may also have the columns `file_id` and `delivered_at`.

Unless the manifest provides an id, a file is identified by its city, its name and a digest of its lines, so
copying it again does not change its id. The modification time is only used as the default delivery time.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from hourcast import schemas
from hourcast.operators.joins import LookupTable
from hourcast.session import run_concurrently, setting
from hourcast.sources import formats
from hourcast.sources.city_csv import (
    FILE_COLUMNS,
    header_layout,
    parse_header,
    parse_lines,
    strip_byte_order_mark,
    strip_carriage_return,
)
from hourcast.sources.files import Location

log = logging.getLogger(__name__)

CityFiles = str | Mapping[str, str | Sequence[str]]

FILE_LIST = schemas.struct(
    city=schemas.STRING,
    file=schemas.STRING,
    file_id=schemas.LONG,
    delivered_at=schemas.TIMESTAMP,
)

# Files up to this size (decades of hourly rows) are read by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Spark's default open cost of 4 MB per file would create a task for every few small files.
_FILE_COST_BYTES = 32 * 1024

_FILE_COST = "spark.sql.files.openCostInBytes"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode files delivered as table rows into numbered lines. Supports batch and streaming DataFrames."""
    return _explode_numbered_lines(deliveries.select(*FILE_COLUMNS, "content"))


def land_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write deliveries to a new city folder, one CSV file per delivery."""
    spark = deliveries.sparkSession
    if (root := Location(spark, f"{folder}/files").qualified()).startswith("file:"):
        formats.write(
            _write_to_mounted_folder(deliveries, Path(root.removeprefix("file:"))),
            f"{folder}/cities.csv",
            "csv",
        )
        return
    writer = deliveries.select("file_id", "content").write.partitionBy("file_id")
    manifest = deliveries.withColumn("file", concat(lit("file_id="), "file_id")).select(
        *FILE_LIST.names
    )
    run_concurrently(
        spark,
        [
            lambda: writer.text(f"{folder}/files"),
            lambda: formats.write(manifest, f"{folder}/cities.csv", "csv"),
        ],
    )


def _write_to_mounted_folder(deliveries: DataFrame, root: Path) -> DataFrame:
    """Return a `FILE_LIST` manifest that, when evaluated, writes the files to a folder mounted on every node.

    On a mounted folder, Spark's writer spawns several `chmod` processes per file and then moves each file on the
    driver. Each task attempt uses unique file names, so files from failed attempts never appear in the manifest.
    """
    root.mkdir(parents=True)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [
                f"{file_id}-{uuid.uuid4().hex}.csv"
                for file_id in batch["file_id"].to_pylist()
            ]
            for name, content in zip(names, batch["content"]):
                (root / name).write_bytes((content.as_py() or b"") + b"\n")
            yield batch.drop_columns("content").append_column(
                "file", pa.array(names, pa.string())
            )

    files_df = deliveries.select(*FILE_COLUMNS, col("content").cast("binary"))
    output_schema = files_df.select(*FILE_COLUMNS, lit("").alias("file")).schema
    return files_df.mapInArrow(write_files, output_schema).select(*FILE_LIST.names)


@contextmanager
def parsed_files(spark: SparkSession, files: CityFiles) -> Iterator[DataFrame]:
    """Yield the parsed lines of a city folder, or of the files in a mapping from city to one or more paths.

    Lines are parsed during the scan, so the raw text is neither copied nor shuffled. Use the DataFrame inside the
    `with` block: line numbers rely on every scan splitting large files identically, even if the cluster is resized.
    """
    roots, manifest, file_key = (
        _resolve_folder_source(spark, files)
        if isinstance(files, str)
        else _resolve_mapping_source(spark, files)
    )
    parallelism = spark.sparkContext.defaultParallelism
    with (
        setting(spark, _LISTING_TASKS, parallelism),
        setting(spark, _SCAN_TASKS, parallelism),
        setting(spark, _FILE_COST, _FILE_COST_BYTES),
    ):
        files_df = _list_files(spark, roots, files)
        if skipped_count := manifest.join(
            files_df.filter("length > 0").select(file_key), "file", "left_anti"
        ).count():
            log.warning("%d of the listed files are missing or empty.", skipped_count)
        parsed_df = parse_lines(_read_file_lines(files_df)).select("*", file_key)
        defaults = {
            "file_id": xxhash64("city", "file", "digest"),
            "delivered_at": col("modified_at"),
        }
        joined_df = LookupTable(manifest.distinct(), ["file"]).attach(
            parsed_df, how="inner"
        )
        filled_df = joined_df.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )
        yield filled_df.drop("path", "file", "digest", "modified_at")


def _resolve_folder_source(
    spark: SparkSession, folder: str
) -> tuple[list[str], DataFrame, Column]:
    """Return the input paths, the `FILE_LIST` manifest, and an expression deriving the `file` join key from `path`."""
    raw_df = formats.read(spark, f"{folder}/cities.csv", None, "csv", multi_line=True)
    manifest = raw_df.withColumns(
        {
            f.name: col(f.name).cast(f.dataType)
            for f in FILE_LIST
            if f.name in raw_df.columns
        }
    )
    root = Location(spark, f"{folder}/files").qualified()
    file_name = substring_index(substr("path", lit(len(root) + 2)), "/", 1)
    return [root], manifest.to(FILE_LIST), file_name.alias("file")


def _resolve_mapping_source(
    spark: SparkSession, files: Mapping[str, str | Sequence[str]]
) -> tuple[list[str], DataFrame, Column]:
    qualify_path = cache(lambda folder: Location(spark, folder or ".").qualified())
    entries = [
        (
            city,
            posixpath.join(
                qualify_path(posixpath.dirname(path)), posixpath.basename(path)
            ),
        )
        for city, path in _iter_city_paths(files)
    ]
    manifest = formats.create_small_dataframe(spark, entries, FILE_LIST)
    return sorted({path for _, path in entries}), manifest, col("path").alias("file")


def _iter_city_paths(files: CityFiles) -> Iterator[tuple[str, str]]:
    for city, paths in {} if isinstance(files, str) else files.items():
        yield from (
            (city, path) for path in ([paths] if isinstance(paths, str) else paths)
        )


def _list_files(spark: SparkSession, roots: list[str], files: CityFiles) -> DataFrame:
    """Return one row per file. Spark parallelizes large listings and only opens a file if `content` is read."""
    try:
        return spark.read.load(roots, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        for city, path in _iter_city_paths(files):
            if (
                posixpath.basename(path) in str(error)
                and not Location(spark, path).exists()
            ):
                raise FileNotFoundError(
                    f"The file of {city} does not exist: {path}"
                ) from None
        raise


def _read_file_lines(files_df: DataFrame) -> DataFrame:
    """Read files as numbered lines, each with its file's `path`, `modified_at` and `digest`."""
    is_small = col("length") <= WHOLE_FILE_BYTES
    content = col("content").cast("string")
    digest = aggregate(
        split(content, "\n"),
        lit(0).cast("long"),
        lambda acc, line: acc + _line_hash(line),
    )
    small_files_df = files_df.filter(is_small).select(
        "path",
        col("modificationTime").alias("modified_at"),
        digest.alias("digest"),
        content.alias("content"),
    )
    lines_df = _explode_numbered_lines(small_files_df)
    large_paths = [
        path for (path,) in files_df.filter(~is_small).select("path").collect()
    ]
    return (
        lines_df.unionByName(_read_lines_by_block(files_df.sparkSession, large_paths))
        if large_paths
        else lines_df
    )


def _line_hash(line: Column) -> Column:
    return when(line != "", F.hash(strip_byte_order_mark(line))).otherwise(0)


def _explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per `line`, with its `line_no` and the header's `layout`."""
    return (
        files_df.withColumn("layout", header_layout(parse_header("content")))
        .select("*", posexplode_outer(split("content", "\n")).alias("index", "line"))
        .withColumns(
            {"line_no": col("index") + 1, "line": strip_carriage_return("line")}
        )
        .drop("content", "index")
    )


def _read_lines_by_block(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read large files by block, using a lightweight first pass to find each block's header and line offset."""
    lines_df = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("modified_at"),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    block_stats_df = lines_df.groupBy("uri", "block").agg(
        count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        min_by("value", "serial").alias("first_line"),
        F.sum(_line_hash(col("value"))).alias("digest"),
    )
    running_window = Window.partitionBy("uri").orderBy("block")
    blocks_df = block_stats_df.select(
        "uri",
        "block",
        url_decode(replace("uri", lit("+"), lit("%2B"))).alias("path"),
        F.sum("digest").over(Window.partitionBy("uri")).alias("digest"),
        first("first_line").over(running_window).alias("header"),
        (
            F.sum("n_lines").over(running_window)
            - col("n_lines")
            + 1
            - col("first_serial")
        ).alias("shift"),
    )
    joined_df = LookupTable(
        blocks_df.withColumn("layout", header_layout(parse_header("header"))),
        ["uri", "block"],
    ).attach(lines_df)
    line_no = (col("serial") + col("shift")).cast("int").alias("line_no")
    return joined_df.select(
        "path",
        "modified_at",
        "digest",
        "layout",
        strip_carriage_return("value").alias("line"),
        line_no,
    )
