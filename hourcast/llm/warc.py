"""Write web pages to WARC archives and assemble WARC records into one row per capture.

A single fetch produces several records: a request, a response (or a revisit in its place), and metadata. These may
appear in any order and in different archives, and are linked only by their `WARC-Concurrent-To` headers.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    trim,
    when,
)

from hourcast.llm.shards import checkpoint_and_free_shuffle
from hourcast.llm.warc_records import (
    LINE_END,
    format_headers,
    serialize_record,
    write_records,
)
from hourcast.operators.joins import LookupTable

# Below this size, a payload takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a request, a response and a metadata record for each (`page_id`, `url`, `html`) row to a new directory.

    The payload is the full HTML, encoded as UTF-8. Payloads of at least `min_revisit_bytes` are deduplicated: the page
    with the lowest id is written as the response, and the others as revisits that reference it. The metadata record
    contains the `page-id`.

    A null `html` becomes an empty payload, a null `url` omits the target URI, and a null id sorts last. Record ids are
    derived from the row, so duplicate rows produce identical records, which assemble into one capture. Empty input
    writes no records.
    """
    page_id = col("page_id").cast("long")
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(page_id, col("url").cast("string"), payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    df = df.withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))

    sort_key = struct(isnull("page_id"), "page_id", "capture", "url")
    by_digest = df.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    ).filter("n > 1")
    originals = duplicates.selectExpr(
        "digest", "first.capture AS original", "first.url AS original_url"
    )
    captures = LookupTable(originals, ["digest"]).attach(df)
    write_records(
        captures.select(explode(_build_capture_records(captured_at)).alias("record")),
        "record",
        output_dir,
    )


def _build_capture_records(captured_at: datetime) -> Column:
    url = col("url")
    is_revisit = coalesce(col("original") != col("capture"), lit(False))

    def base_headers(
        role: str, record_type: Column, content_type: str
    ) -> dict[str, Column]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", role),
            "WARC-Date": lit(
                captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
            ),
            "WARC-Target-URI": url,
            "Content-Type": lit(content_type),
        }

    def format_http_head(start_line: Column, headers: dict[str, Column]) -> Column:
        return concat(
            start_line, lit(LINE_END), format_headers(headers), lit(LINE_END)
        ).cast("binary")

    revisit_headers = {
        "WARC-Profile": lit(_IDENTICAL_PAYLOAD),
        "WARC-Refers-To": _record_id("original", "response"),
        "WARC-Refers-To-Target-URI": col("original_url"),
    }
    response_headers = {
        **base_headers(
            "response",
            when(is_revisit, "revisit").otherwise("response"),
            "application/http;msgtype=response",
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
    }
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    response = concat(
        format_http_head(lit("HTTP/1.1 200 OK"), http_headers),
        when(is_revisit, b"").otherwise(col("payload")),
    )

    host, path = (
        regexp_extract(url, r"^(?:[^/?#]*//([^/?#]*))?/?([^#\s]*)", group)
        for group in (1, 2)
    )
    request = format_http_head(
        concat_ws("", lit("GET /"), path, lit(" HTTP/1.1")), {"Host": host}
    )
    concurrent_to = {"WARC-Concurrent-To": _record_id("capture", "response")}
    metadata = format_headers({"page-id": col("page_id")})
    return array(
        serialize_record(
            base_headers("request", lit("request"), "application/http;msgtype=request")
            | concurrent_to,
            request,
        ),
        serialize_record(response_headers, response),
        serialize_record(
            base_headers("metadata", lit("metadata"), "application/warc-fields")
            | concurrent_to,
            metadata,
        ),
    )


def _record_id(capture_col: str, role: str) -> Column:
    """Build a deterministic, name-based UUID for one record of a capture."""
    digest = md5(concat(capture_col, lit(role)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """Group `read_records` output into one row per capture: `capture_id`, `response`, `requests` and `metadata`.

    A capture takes the id of its response or revisit record. A request or metadata record belongs to the capture if
    either record references the other in `WARC-Concurrent-To`, or if it references such a directly linked record. A
    record that matches several captures is assigned to the one with the lowest id. An unmatched record becomes its own
    capture, with a null response.

    `response` contains `type`, `target_uri`, `date`, `status`, `http_head`, `refers_to` and `archive`, plus the
    record's own `payload_bytes`, `payload_sha256` and (unless `payloads` is false) `payload`. Requests and metadata
    are arrays sorted by id. Records with the same id are counted once. Records of other types, without an id or with
    an error are dropped. Empty input returns an empty DataFrame.
    """
    parsed = checkpoint_and_free_shuffle(_split_content_by_type(records, payloads))
    is_response = col("response").isNotNull()
    non_responses = parsed.filter(~is_response).join(
        _map_records_to_captures(
            parsed.select("id", "links", is_response.alias("is_main"))
        ),
        "id",
        "left",
    )
    capture_records = parsed.filter(is_response).unionByName(
        non_responses, allowMissingColumns=True
    )
    return capture_records.groupBy(coalesce("owner", "id").alias("capture_id")).agg(
        F.min("response").alias("response"),
        sort_array(collect_set("request")).alias("requests"),
        sort_array(collect_set("metadata")).alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`: the `payload_bytes`, `payload_sha256` and `metadata` of the capture that a revisit references.

    The column is null for non-revisits, and for revisits whose original is not in `captures`.
    """
    captures = checkpoint_and_free_shuffle(captures.drop("original"))
    original = struct(
        "response.payload_bytes", "response.payload_sha256", "metadata"
    ).alias("original")
    originals = captures.select(col("capture_id").alias("original_id"), original)
    refers_to = col("response.refers_to")
    revisits = captures.filter(refers_to.isNotNull()).join(
        originals, refers_to == originals["original_id"], "left"
    )
    non_revisits = captures.filter(refers_to.isNull())
    return revisits.drop(originals["original_id"]).unionByName(
        non_revisits, allowMissingColumns=True
    )


def metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null if it is absent."""
    fields = flatten(transform(metadata, lambda record: record["fields"]))
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def _split_content_by_type(records: DataFrame, payloads: bool) -> DataFrame:
    """Parse each valid record into `id`, `links` and, depending on its type, `response`, `request` or `metadata`."""
    headers = col("headers")
    record_type = lower(headers["warc-type"])
    record_id = headers["warc-record-id"].alias("id")
    response = struct(
        record_type.alias("type"),
        headers["warc-target-uri"].alias("target_uri"),
        headers["warc-date"].try_cast("timestamp").alias("date"),
        regexp_extract("http_head", r"^\S+ ([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        "http_head",
        headers["warc-refers-to"].alias("refers_to"),
        "archive",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
        *(["payload"] if payloads else []),
    )

    def parse_field(line: Column) -> Column:
        name, value = (
            trim(regexp_extract(line, "(?s)^([^:]*):(.*)", group)) for group in (1, 2)
        )
        return struct(name.alias("name"), value.alias("value"))

    lines = regexp_extract_all(
        make_valid_utf8(col("payload").cast("string")), lit(r"[^\r\n]+"), 0
    )
    fields = transform(F.filter(lines, lambda line: line.contains(":")), parse_field)
    request = struct(
        record_id,
        substring_index("http_head", " ", 1).alias("method"),
        "http_head",
        "payload",
    )
    is_valid = (
        isnull("error")
        & record_id.isNotNull()
        & record_type.isin("response", "revisit", "request", "metadata")
    )
    return records.filter(is_valid).select(
        record_id,
        regexp_extract_all(headers["warc-concurrent-to"], lit(r"\S+"), 0).alias(
            "links"
        ),
        when(record_type.isin("response", "revisit"), response).alias("response"),
        when(record_type == "request", request).alias("request"),
        when(
            record_type == "metadata", struct(record_id, fields.alias("fields"))
        ).alias("metadata"),
    )


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each record `id` to its `owner`, the response or revisit linked to it through `WARC-Concurrent-To`."""
    links = records.select("id", "is_main", explode("links").alias("target"))
    referenced_by_response = links.filter("is_main").selectExpr(
        "target AS id", "id AS owner"
    )
    responses = records.filter("is_main").selectExpr("id", "id AS owner")

    def propagate_owners(owners: DataFrame) -> DataFrame:
        return (
            links.filter("NOT is_main")
            .join(owners.withColumnRenamed("id", "target"), "target")
            .select("id", "owner")
        )

    def keep_min_owner(owners: DataFrame) -> DataFrame:
        return checkpoint_and_free_shuffle(
            owners.groupBy("id").agg(F.min("owner").alias("owner"))
        )

    direct_owners = keep_min_owner(
        propagate_owners(responses).union(referenced_by_response)
    )
    return keep_min_owner(propagate_owners(direct_owners).union(direct_owners))
