from __future__ import annotations

import struct

import pytest
import xxhash
from pyspark.sql.functions import col

from hourcast.llm.syncmers import Syncmers, fingerprint_to_hex, jaccard_similarity
from tests.llm.support import (
    replace_random_words,
    make_dataframe,
    generate_text,
    uses_python_udf,
)


def _spark_hash(*values: bytes) -> int:
    """Reproduce Spark's `xxhash64`, which uses each value's hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - 2**64 * (state >= 2**63)


def _brute_force_syncmers(text: str, k: int, s: int) -> list[tuple[int, int]]:
    word_hashes = [
        struct.pack("<q", _spark_hash(word.encode())) for word in text.lower().split()
    ]
    syncmers = []
    for position in range(len(word_hashes) - k + 1):
        kmer = word_hashes[position : position + k]
        smer_hashes = [
            _spark_hash(*kmer[start : start + s]) for start in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            syncmers.append((position, _spark_hash(*kmer)))
    return syncmers or [(0, _spark_hash(*word_hashes))]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (9, 3), (2, 1)])
def test_anchors_match_brute_force_closed_syncmers(spark, k, s):
    texts = [generate_text(length, length) for length in [*range(12), 300, 50_000]] + [
        None,
        " \n",
        "a " * 20,
        "Ka\tLO\nmi su o d",
    ]
    anchors_df = make_dataframe(spark, enumerate(texts)).select(
        "doc_id", Syncmers(k, s).anchors("text")
    )
    assert not uses_python_udf(anchors_df)
    for doc_id, anchors in anchors_df.collect():
        assert [tuple(anchor) for anchor in anchors] == _brute_force_syncmers(
            texts[doc_id] or "", k, s
        )


def test_jaccard_similarity_decreases_with_edit_rate(spark):
    text = generate_text("text", 600)
    cjk_text = "".join(chr(0x4E00 + i * 37 % 9000) for i in range(300))
    pairs = [
        (text, text.upper()),
        (text, replace_random_words(text, 1, 6)),
        (text, replace_random_words(text, 1, 60)),
        (text, generate_text("other", 600)),
    ]
    pairs += [(None, ""), (None, "word"), (cjk_text, cjk_text[5:])]
    pairs_df = make_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n long, one string, other string",
    )
    left = Syncmers().fingerprint("one")
    right = Syncmers().fingerprint("other")
    actual = (
        pairs_df.sort("n")
        .select(
            jaccard_similarity(left, right),
            fingerprint_to_hex(left) == fingerprint_to_hex(right),
        )
        .collect()
    )
    assert [similarity for similarity, _ in actual] == pytest.approx(
        [1, 0.9, 0.42, 0, 1, 0, 0.98], abs=0.06
    )
    assert [is_equal for _, is_equal in actual] == [
        True,
        False,
        False,
        False,
        True,
        False,
        False,
    ]


def test_shared_passage_reports_offsets_in_both_documents(spark):
    passage = generate_text("passage", 80)
    docs = [
        (1, f"{generate_text(1, 30)} {passage}"),
        (2, f"{generate_text(2, 100)} {passage} {generate_text(3, 9)}"),
        (3, generate_text(4, 200)),
    ]
    (row,) = (
        Syncmers()
        .shared_passages(
            make_dataframe(spark, [*docs, docs[1], (None, passage), (4, None)])
        )
        .collect()
    )
    assert (row.doc_id, row.origin_id, row.start - row.origin_start) == (2, 1, 70)
    assert 100 <= row.start <= 102 and 178 <= row.end <= 180


def test_empty_input(spark):
    assert Syncmers().shared_passages(make_dataframe(spark, [])).isEmpty()
    assert (
        make_dataframe(spark, []).select(Syncmers().fingerprint(col("text"))).isEmpty()
    )


def test_shared_passage_spans_small_edits_but_splits_at_unrelated_text(spark):
    def add_header_and_footer(text: str) -> str:
        return f"{generate_text('head', 80)} {text} {generate_text('foot', 80)}"

    body = generate_text("body", 300)
    docs = [
        (1, add_header_and_footer(body)),
        (2, add_header_and_footer(generate_text("other body", 300))),
        (3, add_header_and_footer(replace_random_words(body, 1, 5))),
    ]
    header, footer, full_match = (
        Syncmers()
        .shared_passages(make_dataframe(spark, docs + docs))
        .sort("doc_id", "start")
        .collect()
    )
    assert (header.doc_id, footer.doc_id, full_match.doc_id) == (2, 2, 3)
    assert (
        header.start < 5
        and 75 < header.end <= 80
        and 380 <= footer.start < 385
        and footer.end > 455
    )
    assert (full_match.start, full_match.end) == (header.start, footer.end)
