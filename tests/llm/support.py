"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hourcast.sources.formats import create_small_dataframe

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = tuple(
    "row key shard digest place line site document removed found label hash position stratum uniform ranking "
    "component leader payload capture original id".split()
)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column per internal column name, to expose name collisions."""
    df = create_small_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def preserves_extra_columns(df: DataFrame) -> bool:
    return sort_rows(df.select(*INTERNAL_COLUMN_NAMES).distinct().collect()) == [
        ("extra",) * len(INTERNAL_COLUMN_NAMES)
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def generate_text(
    seed: object,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tré", "su", "ven", "o", "d"),
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
