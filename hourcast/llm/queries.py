"""Predefined reports on the corpus in a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text) and `pages`
(page_id, url, html), each stored as `<name>.parquet`. Long outputs are reported as SHA-256 digests to make runs easy to
compare.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    get,
    octet_length,
    sha2,
    transform,
)

from hourcast.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    pii,
    pii_patterns,
    substring_dedup,
    warc,
)
from hourcast.llm.columns import word_count
from hourcast.llm.pii_examples import generate_synthetic_examples
from hourcast.llm.syncmers import Syncmers
from hourcast.llm.warc_records import read_records
from hourcast.scratch import materialize, new_scratch_path
from hourcast.sources.formats import table_path, ensure_min_parallelism

MIX_WEIGHTS = (3, 1, 2)
MIX_EPOCHS = 1.5
MIX_MAX_EPOCHS = 2

# One of this many folds is held out from training to evaluate the language identification model.
LANGUAGE_FOLDS = 5

# The license names for which the license report gives separate match counts and positions.
MAIN_LICENSE_NAMES = ("mit license", "apache license", "general public license")


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and report each capture's payload size, digest and, for revisits, original page."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(
        ensure_min_parallelism(load(spark, data_dir, "pages")),
        archive_dir,
        datetime.now(UTC),
    )
    captures = warc.resolve_revisits(
        warc.assemble_captures(read_records(spark, archive_dir), payloads=False)
    )
    return captures.select(
        warc.metadata_field("metadata", "page-id").cast("long").alias("page_id"),
        coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.payload_sha256", "response.payload_sha256").alias(
            "payload_digest"
        ),
        col("response.type").alias("record_type"),
        warc.metadata_field("original.metadata", "page-id")
        .cast("long")
        .alias("refers_to"),
        col("response.target_uri").alias("url"),
        get("requests", 0)["method"].alias("method"),
        "response.status",
    )


def plan_mix(docs: DataFrame) -> tuple[mixing.Mixture, DataFrame]:
    """Return the default mixture for `docs`, and its input DataFrame of `doc_id`, `source` and `size` (in words)."""
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weighted_sources = mixing.assign_round_robin_weights(
        mixing.source_sizes(doc_sizes), MIX_WEIGHTS
    )
    return (
        mixing.Mixture(
            doc_sizes,
            mixing.allocate_source_targets(
                weighted_sources, MIX_EPOCHS, MIX_MAX_EPOCHS
            ),
        ),
        doc_sizes,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mixture, with its source's size and target."""
    mixture, doc_sizes = plan_mix(load(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture.with_copies(doc_sizes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "probability",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not marked `held_out`."""
    is_held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = ensure_min_parallelism(
        load(spark, data_dir).select(
            "doc_id", "text", "lang", is_held_out.alias("held_out")
        )
    )
    predictions = language_id.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.code AS lang_pred",
        "language.score",
        "language.ambiguous",
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages each document shares with an earlier one, located in both by syncmer anchors."""
    return Syncmers().shared_passages(ensure_min_parallelism(load(spark, data_dir)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and digest of the matching item IDs."""
    docs = ensure_min_parallelism(load(spark, data_dir).select("doc_id", "text"))
    return decontamination.with_overlap(
        docs, load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        _length("overlap.item_ids").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.longest_match",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_join.near_duplicate_groups(load(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, and all spans as kind:start:end."""
    docs = ensure_min_parallelism(load(spark, data_dir).select("doc_id", "text"))
    annotated_docs = pii.fit(generate_synthetic_examples(spark)).with_personal_data(
        docs
    )
    pattern_matches = F.filter("personal_data", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return _length(
            F.filter(pattern_matches, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(pattern_matches), 256).alias("base_sha256")
    return annotated_docs.select(
        "doc_id",
        *map(count_matches, pii_patterns.KINDS),
        digest,
        format_spans("personal_data").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes substring deduplication removes from each document, with a digest of the remainder."""
    return substring_dedup.remove_repeated_passages(load(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _length("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license labels and terms per document. The `base` columns and positions cover `MAIN_LICENSE_NAMES`."""
    annotated_docs = licenses.with_licenses(
        ensure_min_parallelism(load(spark, data_dir).select("doc_id", "text"))
    )
    main_findings = F.filter(
        "licenses.findings", lambda finding: finding["phrase"].isin(*MAIN_LICENSE_NAMES)
    )
    return annotated_docs.select(
        "doc_id",
        "licenses.n_words",
        _length(main_findings).alias("n_base"),
        array_min(main_findings["word"]).alias("first_word"),
        array_max(main_findings["word"]).alias("last_word"),
        array_join(
            array_sort(array_distinct(flatten(main_findings["labels"]))), ","
        ).alias("base_labels"),
        array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
        "licenses.terms",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and report each document's cleaned text and removed line count."""
    docs = load(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def _length(array: Column | str) -> Column:
    return array_size(array).cast("long")
