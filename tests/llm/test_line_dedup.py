from __future__ import annotations

from unittest import mock

from hourcast.llm import line_dedup
from hourcast.session import setting
from tests.llm.support import (
    make_dataframe,
    sort_rows,
    preserves_extra_columns,
    uses_python_udf,
)

SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"

DOCS = [
    (1, "a", "Accept cookies\nfirst\nour motto"),
    (2, "b", "second\r\n  Accept cookies\r\n\nAccept cookies"),
    (3, "c", "Accept cookies\n \n"),
    (4, "a", "our motto\nour motto\ntwo sites"),
    (5, "a", "our motto\n"),
    (6, "b", "two sites\naccept cookies"),
    (7, None, "two sites\nAccept cookies"),
    (8, "c", None),
    (9, "c", ""),
    (1, "a", "Accept cookies\nfirst\nour motto"),
    (1, "a", "same id\nAccept cookies"),
    (None, "a", "no id\nAccept cookies"),
]


def test_boilerplate_is_determined_by_distinct_site_count(spark):
    cleaned_df = line_dedup.remove_boilerplate(
        make_dataframe(spark, DOCS, SOURCE_TEXT_SCHEMA), min_sites=3
    )
    assert sort_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    ) == [
        (1, "first\nour motto", 3, 1),
        (1, "first\nour motto", 3, 1),
        (1, "same id", 2, 1),
        (2, "second\r\n", 4, 2),
        (3, " \n", 3, 1),
        (4, "our motto\nour motto\ntwo sites", 3, 0),
        (5, "our motto\n", 2, 0),
        (6, "two sites\naccept cookies", 2, 0),
        (7, "two sites", 2, 1),
        (8, None, 0, 0),
        (9, "", 1, 0),
        (None, "no id", 2, 1),
    ]
    assert preserves_extra_columns(cleaned_df) and not uses_python_udf(cleaned_df)


def test_strip_boilerplate_preserves_boilerplate_only_documents(spark):
    docs = make_dataframe(spark, DOCS, SOURCE_TEXT_SCHEMA)
    stripped_df = line_dedup.strip_boilerplate(docs, min_sites=3)
    assert stripped_df.columns == docs.columns and stripped_df.count() == len(DOCS)
    texts = dict(stripped_df.select("doc_id", "text").collect())
    assert [texts[doc_id] for doc_id in (3, 7, 8, 9)] == [
        "Accept cookies\n \n",
        "two sites",
        None,
        "",
    ]


def test_uses_exact_counts_for_lines_near_threshold(spark):
    site_counts = [20, *range(290, 311), 1500]
    docs = [
        (
            site,
            f"site{site}",
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
        )
        for site in range(1500)
    ]
    with mock.patch.object(line_dedup, "SKETCH_BITS", 7):
        rows = line_dedup.find_boilerplate_lines(
            make_dataframe(spark, docs, SOURCE_TEXT_SCHEMA), min_sites=300
        ).collect()
    assert sorted(row.n_sites for row in rows if row.exact) == list(range(300, 311))
    assert [1000 < row.n_sites < 2000 for row in rows if not row.exact] == [True]


def test_frequent_line_near_threshold_is_partially_aggregated_before_shuffle(spark):
    docs = [
        (n, "big" if n > 1 else f"small{n}", f"footer\nline {n}") for n in range(300)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        boilerplate_df = line_dedup.find_boilerplate_lines(
            make_dataframe(spark, docs, SOURCE_TEXT_SCHEMA), min_sites=3
        )
        plan = boilerplate_df._jdf.queryExecution().executedPlan().toString()
        assert [(row.n_sites, row.exact) for row in boilerplate_df.collect()] == [
            (3, True)
        ]
    between_join_and_scan = plan.partition("LeftSemi")[2].partition("FileScan")[0]
    assert "HashAggregate" in between_join_and_scan.rpartition("Exchange")[2]


def test_cleans_long_document_without_truncation(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = [(1, "a", "\nfooter\n".join(unique_lines)), (2, "b", "footer")]
    cleaned_df = line_dedup.remove_boilerplate(
        make_dataframe(spark, docs, SOURCE_TEXT_SCHEMA), min_sites=2
    )
    assert cleaned_df.filter("doc_id = 1").first().text == "\n".join(unique_lines)


def test_handles_empty_input(spark):
    assert line_dedup.remove_boilerplate(
        make_dataframe(spark, [], SOURCE_TEXT_SCHEMA)
    ).isEmpty()
