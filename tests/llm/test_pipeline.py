"""End-to-end pipeline tests on a synthetic corpus that gives every stage something to remove."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    make_dataframe,
    preserves_extra_columns,
    generate_text,
)

OTHER_LANGUAGE_SYLLABLES = ("zy", "qua", "px", "wj", "hu", "gé")
FOOTER = "kalo misu venka"
QUESTION = generate_text("question", 25)


def _write_data_folder(spark, folder, rows) -> str:
    make_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_dataframe(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {
        n: (
            generate_text(n, 80)
            if n % 2
            else generate_text(n, 80, OTHER_LANGUAGE_SYLLABLES)
        )
        for n in range(48)
    } | {49: generate_text("long", 30_000)}
    rows = [
        (n, f"{text}\n{FOOTER}", "ka" if n % 2 else "zy", f"site{n % 12}", 0)
        for n, text in clean_texts.items()
    ]
    unknown_language = [
        (60, None, "ka", "site1", None),
        (61, "", "ka", None, 0),
        (62, "12345 !!", None, "site1", 8),
    ]
    clean_texts[100] = generate_text("syndicated", 80)
    original, *syndicated = [
        (100 + n, clean_texts[100], "ka", f"site{n}", 0) for n in range(12)
    ]
    duplicates = [
        (80, clean_texts[1], None, None, None),
        (81, replace_random_words(clean_texts[3], 1, 1), "ka", "site2", 0),
        rows[5],
    ]
    contaminated = [(90, f"{generate_text(90, 40)} {QUESTION}", "ka", "site3", 0)]
    folder = _write_data_folder(
        spark,
        tmp_path,
        [*rows, original, *unknown_language, *syndicated, *duplicates, *contaminated],
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected_removed in zip(
        corpus_pipeline.STAGES,
        [unknown_language, [], syndicated + duplicates, contaminated],
    ):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        removed_ids = (
            input_df.select("doc_id").exceptAll(docs_df.select("doc_id")).collect()
        )
        assert Counter(doc_id for (doc_id,) in removed_ids) == Counter(
            row[0] for row in expected_removed
        )
        assert docs_df.schema == input_df.schema
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        n: (t, len(t)) for n, t in clean_texts.items()
    }

    mix_df = corpus_pipeline.run(spark, folder)
    sample_counts = Counter(row.doc_id for row in mix_df.collect())
    assert (
        set(sample_counts) == set(clean_texts)
        and max(sample_counts.values()) == 2
        and preserves_extra_columns(mix_df)
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_data_folder(spark, tmp_path, [])).isEmpty()
