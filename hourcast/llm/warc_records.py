"""Read and write WARC 1.1 records as rows, using `.warc.gz` archives on any file system that Spark supports."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.llm.batches import SLICE_BYTES
from hourcast.sources.files import Location
from hourcast.workers import ship_library

SUFFIX = ".warc.gz"
RECORDS_PER_ARCHIVE = 100_000
COMPRESSION_LEVEL = 1

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")


def format_headers(fields: dict[str, Column]) -> Column:
    """Format non-null fields as header lines. Line breaks in values become spaces to prevent header injection."""
    lines = [
        concat(
            lit(f"{name}: "),
            regexp_replace(value.cast("string"), r"[\r\n]", " "),
            lit(LINE_END),
        )
        for name, value in fields.items()
    ]
    return concat_ws("", *lines)


def serialize_record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize header fields and a content block into a binary WARC record."""
    headers = format_headers({**fields, "Content-Length": octet_length(block)})
    head = concat(lit(f"WARC/1.1{LINE_END}"), headers, lit(LINE_END))
    return concat(head.cast("binary"), block.cast("binary"), lit(BLANK_LINE))


def write_records(df: DataFrame, record_col: Column | str, output_dir: str) -> None:
    """Write one record per row to archives in a new directory, compressing each as a separate gzip member.

    Uses Spark's text writer, so failed or retried tasks leave no partial output. That writer appends a separator to
    every row. A gzip member's trailing length field ends in a zero byte, so that byte doubles as the separator.
    """
    ship_library()
    members = df.select(
        arrow_udf(_gzip_without_last_byte, "binary")(record_col).cast("string")
    )
    members.write.options(maxRecordsPerFile=RECORDS_PER_ARCHIVE).text(
        output_dir, compression="none", lineSep="\0"
    )
    Location(df.sparkSession, output_dir).change_suffixes(".txt", SUFFIX)


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    members = (
        gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        for content in records.to_pylist()
    )
    # Above 16 MiB, the length field doesn't end in a zero byte. Append an empty member, which does; readers skip it.
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records as rows of `archive`, `headers` (lowercase names), `http_head`, `payload` and `error`.

    `http_head` is null unless the record contains an HTTP message, and `payload` is the remaining content, as stored.
    A record with a malformed header or length produces a row with `error` set. Parsing resumes at the next record,
    even if the incorrect length overlaps it.

    Each archive is streamed by one task, which buffers little more than one record's declared length, so archives can
    be any size.
    """
    ship_library()
    chunks = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{SUFFIX}"
    )
    chunks_with_path = chunks.select("_metadata.file_path", col("value").cast("binary"))
    return chunks_with_path.mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["value"].to_pylist())
    )
    buffer, buffered_bytes = [], 0
    for archive, archive_rows in groupby(rows, lambda row: row[0]):
        for record in _parse_records(chunk for _, chunk in archive_rows):
            buffer.append({"archive": archive, **record})
            buffered_bytes += len(archive) + len(record.get("payload", b""))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse records from chunks split on blank lines. Content may span chunks, so `Content-Length` marks its end."""
    chunks, pushback, resyncing = iter(chunks), [], False

    def next_chunk() -> bytes | None:
        return pushback.pop() if pushback else next(chunks, None)

    for chunk in iter(next_chunk, None):
        if not chunk.strip():
            continue
        headers = _parse_headers(chunk.lstrip())
        if not _LENGTH.fullmatch(headers.get("content-length", "")):
            if headers or not resyncing:
                yield {"headers": headers, "error": "bad_header"}
            resyncing = True
            continue
        parts = []
        remaining_bytes = int(headers["content-length"]) + len(BLANK_LINE)
        while remaining_bytes > len(LINE_END) and (part := next_chunk()) is not None:
            parts.append(part)
            remaining_bytes -= len(part) + len(BLANK_LINE)
        if resyncing := remaining_bytes not in (0, len(LINE_END)):
            yield {"headers": headers, "error": "bad_length"}
            pushback.extend(reversed(parts))
            continue
        # Content ending in a line break is split early, leaving the rest of the record terminator in the next chunk.
        parts[-1] += BLANK_LINE[:remaining_bytes]
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        http_head = parts.pop(0).decode(errors="replace") if is_http else None
        yield {
            "headers": headers,
            "http_head": http_head,
            "payload": BLANK_LINE.join(parts),
        }


def _parse_headers(chunk: bytes) -> dict[str, str]:
    """Parse WARC header fields, joining repeated ones with spaces. Return an empty dict for a non-header chunk."""
    fields: dict[str, str] = {}
    if chunk.startswith(b"WARC/"):
        for line in _HEADER_CONTINUATION.sub(" ", chunk.decode(errors="replace")).split(
            LINE_END
        )[1:]:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]} {value}" if name in fields else value
    return fields
