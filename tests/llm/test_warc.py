"""Tests for reading and writing WARC archives. All pages and archives, including malformed records, are synthetic."""

from __future__ import annotations

import gzip
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from hourcast.llm import warc
from hourcast.llm.warc_records import read_records
from tests.llm.support import make_dataframe, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
EDGE_CASE_PAYLOADS = [
    "\r\n",
    "\r\n\r\n",
    "a\r\n\r\n\r\n",
    "\r\n\r\nb\r",
    "\r\nc\r\n\r",
    "\0é😀",
    "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
]


def _round_trip(spark, folder, pages):
    warc.write_pages(make_dataframe(spark, pages, PAGE_SCHEMA), str(folder), NOON)
    return warc.resolve_revisits(
        warc.assemble_captures(read_records(spark, str(folder)))
    )


def _extract_page_id(metadata):
    return warc.metadata_field(metadata, "Page-ID").cast("long")


def _make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    content: bytes = b"",
    length: int | None = None,
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id:\r\n <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ] + [f"Content-Length: {length or len(content)}"]
    return "\r\n".join([*lines, "", ""]).encode() + content + b"\r\n\r\n"


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    pages = [
        (n, f"https://site.example/{n}?q#top", html)
        for n, html in enumerate([*EDGE_CASE_PAYLOADS, "", None, "long " * 3_500_000])
    ]
    pages += [
        (None, None, "no id"),
        (50, "http://a.example/\r\nWARC-Type: evil", "line break"),
    ]
    captures_df = _round_trip(spark, tmp_path / "out", [*pages, pages[0]])
    rows = captures_df.select(
        _extract_page_id("metadata").alias("page_id"), "response", "requests"
    ).collect()
    assert len(rows) == len(pages)
    assert {row.page_id: bytes(row.response.payload) for row in rows} == {
        n: (html or "").encode() for n, _, html in pages
    }
    assert {
        (row.response.type, row.response.status, len(row.requests)) for row in rows
    } == {("response", 200, 1)}
    first_page = next(row for row in rows if row.page_id == 0)
    assert first_page.requests[0].http_head == "GET /0?q HTTP/1.1\r\nHost: site.example"
    assert (
        first_page.response.target_uri,
        first_page.response.date.astimezone(UTC),
    ) == (pages[0][1], NOON)


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_100_byte_payloads_become_revisits_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    pages = [
        (n, "http://a.example", "é" * 50) for n in (7, 3, None, *range(20, 40))
    ] + [(n, None, "x" * 99) for n in (1, 2)]
    captures_df = _round_trip(spark, tmp_path / "out", pages)
    size_columns = ["response.payload_bytes", "original.payload_bytes"]
    actual = captures_df.select(
        _extract_page_id("metadata"),
        "response.type",
        _extract_page_id("original.metadata"),
        *size_columns,
    ).collect()
    responses = [
        (1, "response", None, 99, None),
        (2, "response", None, 99, None),
        (3, "response", None, 100, None),
    ]
    assert sort_rows(actual) == sort_rows(
        responses + [(n, "revisit", 3, 0, 100) for n in (7, None, *range(20, 40))]
    )

    members = []
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(pages)
    for member in members:
        header, content = member.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(content) - 4


def test_groups_records_into_captures_regardless_of_link_direction_order_or_archive(
    spark, tmp_path
):
    first_records = [
        _make_warc_record("warcinfo", "info", content=b"software: none\r\n"),
        _make_warc_record("request", "q1"),
        _make_warc_record(
            "metadata", "m1", "q1", content=b"outlink: a\r\noutlink: http://b\r\n"
        ),
        _make_warc_record("metadata", "m2", "r2", "q2"),
        _make_warc_record("request", "orphan", "missing"),
    ]
    second_records = [
        _make_warc_record("response", "r1", "q1", content=b"body"),
        _make_warc_record("revisit", "r2"),
        _make_warc_record("request", "q2", "r2"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(first_records)))
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [*second_records, *second_records, _make_warc_record("response", "r3")],
            )
        )
    )
    captures_df = warc.assemble_captures(
        read_records(spark, str(tmp_path)).withColumn("id", lit("extra"))
    )
    assert sort_rows(
        captures_df.select(
            "capture_id", "response.type", "requests.id", "metadata.id"
        ).collect()
    ) == [
        ("<orphan>", None, ["<orphan>"], []),
        ("<r1>", "response", ["<q1>"], ["<m1>"]),
        ("<r2>", "revisit", ["<q2>"], ["<m2>"]),
        ("<r3>", "response", [], []),
    ]
    fields = captures_df.filter("capture_id = '<r1>'").first().metadata[0].fields
    assert [tuple(field) for field in fields] == [
        ("outlink", "a"),
        ("outlink", "http://b"),
    ]


def test_reader_reports_malformed_records_and_continues(spark, tmp_path):
    records = [
        b"noise\r\n\r\nmore\r\n\r\n",
        _make_warc_record("response", "short", content=b"0123456789", length=3),
    ]
    records += [
        _make_warc_record("response", "good", content=b"fine"),
        _make_warc_record("response", "cut", content=b"0123", length=99),
    ]
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    records_df = read_records(spark, str(tmp_path))
    assert [row.error for row in records_df.collect()] == [
        "bad_header",
        "bad_length",
        None,
        "bad_length",
    ]
    assert [row.capture_id for row in warc.assemble_captures(records_df).collect()] == [
        "<good>"
    ]


def test_oversized_content_length_does_not_consume_subsequent_records(spark, tmp_path):
    lengths = [400, None, None, 10**12, None, 300, *[None] * 6]
    records = [
        _make_warc_record("response", f"r{n}", content=b"a\r\n\r\nb", length=length)
        for n, length in enumerate(lengths)
    ]
    (tmp_path / "overlong.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = read_records(spark, str(tmp_path)).collect()
    assert [(row.headers["warc-record-id"], row.error) for row in rows] == [
        (f"<r{n}>", "bad_length" if length else None)
        for n, length in enumerate(lengths)
    ]
    assert {bytes(row.payload) for row in rows if not row.error} == {b"a\r\n\r\nb"}


def test_empty_input(spark, tmp_path):
    assert _round_trip(spark, tmp_path / "out", []).isEmpty()
