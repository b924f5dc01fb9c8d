"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and `benchmark.parquet`.
Stages process the full text of each document and preserve all columns of `docs`, including extra ones; the last
stage adds or replaces `copy`. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hourcast.llm import decontamination, jaccard_join, language_id, line_dedup
from hourcast.llm.columns import word_count
from hourcast.llm.queries import load, plan_mix
from hourcast.scratch import discarding_intermediates, new_scratch_path
from hourcast.session import build_session
from hourcast.sources import formats


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, relabel all documents, and drop unidentified ones.

    Texts that are null, empty or contain no letters are dropped. A null `lang` is filled in. If no document is
    labelled, every text containing a letter is kept.
    """
    return language_id.fit(docs).keep_identified(formats.ensure_min_parallelism(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, unless they make up the entire document, and recompute `n_chars`.

    No rows are dropped. A null text stays null, and a null source does not count towards a line's source count.
    """
    return line_dedup.strip_boilerplate(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Rows with the same id are deduplicated. Rows with a null id or no words are not clustered and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Only each row's own text is checked; null texts are kept."""
    return decontamination.decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. `copy` numbers a document's rows.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are sampled together.
    """
    mixture, _ = plan_mix(docs)
    return mixture.repeat(docs, word_count("text"))


STAGES = [
    ("identify_language", identify_language),
    ("remove_boilerplate", remove_boilerplate),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to shared storage for the next."""
    docs = load(spark, sf_dir)
    for name, stage in STAGES:
        with discarding_intermediates():
            docs = formats.write(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
