"""Check the corpus reports on a full dataset against SQL or brute-force reference implementations."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from hourcast.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import assert_rows_equal, assert_tables_equal


@pytest.fixture(scope="module")
def documents(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "benchmark_overlap",
        "near_duplicate_groups",
        "boilerplate_lines",
    ],
)
def test_reports_match_reference_sql(spark, data_dir, name):
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_tables_equal(getattr(queries, name)(spark, data_dir), expected)


def test_source_mix_allocates_one_and_a_half_epochs_and_meets_targets(
    spark, data_dir, documents
):
    mix = (
        queries.source_mix(spark, data_dir)
        .toPandas()
        .merge(documents[["doc_id", "text"]], how="right")
    )
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    source_totals = mix.groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum")
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (source_totals.target <= 2 * source_totals["size"]).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.1
    )


def test_language_detection_is_accurate_on_held_out_documents(
    spark, data_dir, documents
):
    predictions = (
        queries.document_languages(spark, data_dir)
        .toPandas()
        .merge(documents, how="right")
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.15 < len(held_out) / len(predictions) < 0.25
        and (held_out.lang_pred == held_out.lang).mean() >= 0.99
    )


def test_pii_report_includes_all_pattern_matches_and_ignores_plain_prose(
    spark, data_dir, documents
):
    report = (
        queries.personal_data(spark, data_dir).toPandas().merge(documents, how="right")
    )
    assert (report[["n_email", "n_ip", "n_card", "n_phone"]].sum() > 0).all()
    for row in report.itertuples():
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_pattern_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert set(report.spans[~report.text.str.contains(r"\d")]) == {""}


def test_repeated_passages_match_brute_force(spark, tiny_dir):
    documents = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = [
        (
            doc_id,
            len(deduplicated)
            + (removed_bytes := sum(end - start for start, end in spans)),
            removed_bytes,
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in brute_force.remove_duplicate_substrings(
            list(zip(documents.doc_id, documents.text))
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, tiny_dir), expected)


def test_license_report_locates_common_license_names(spark, data_dir, documents):
    licenses = {
        (b"mit", b"license"): "mit",
        (b"apache", b"license"): "apache",
        (b"general", b"public", b"license"): "gpl",
    }
    expected = []
    for doc_id, words in zip(documents.doc_id, map(brute_force.words, documents.text)):
        matches = {
            start: licenses[ngram]
            for start in range(len(words))
            for n in (2, 3)
            if (ngram := tuple(words[start : start + n])) in licenses
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert_rows_equal(
        queries.license_report(spark, data_dir).drop("labels", "score", "terms"),
        expected,
    )


def test_shared_passages_include_exact_duplicates_of_earlier_documents(
    spark, data_dir, documents
):
    texts = documents.sort_values("doc_id").set_index("doc_id").text
    duplicates = texts[texts.duplicated() & (texts.str.split().map(set).map(len) > 50)]
    assert len(duplicates) and set(duplicates.index) <= {
        row.doc_id for row in queries.shared_passages(spark, data_dir).collect()
    }
