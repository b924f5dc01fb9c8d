"""Detect benchmark contamination in a training corpus using per-shard suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. The corpus is never shuffled. The benchmark is split by size and broadcast in
blocks of about `BLOCK_BYTES`, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_sort,
    col,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from hourcast.llm import batches
from hourcast.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedBatch,
    to_list_array,
    merge_spans,
    segment_indices,
    concat_ranges,
    to_struct_array,
)
from hourcast.llm.columns import unpack_row, pack_row
from hourcast.llm.suffixes import Matches, SuffixArray
from hourcast.scratch import materialize
from hourcast.workers import ship_library

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024 * 1024

_OVERLAP = "n_words long, longest_match long, hits array<struct<start: long, end: long>>, item_ids array<string>"
_LONGEST = "item_id string, item_word long, n_words long, doc_id long, doc_word long"


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add an `overlap` struct column describing each document's overlap with the benchmark items' `text`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. The fields are `n_words`,
    `n_hit` (number of words covered by a matching window), `hits` (zero-based, end-exclusive ranges of those words),
    `item_ids` (sorted string ids of the items with a matching window) and `longest_match` (length in words of the
    longest exact match containing a window, or 0 if there is none).

    Each row is evaluated on its full text alone, so null or duplicate ids have no effect. A null text has no words.
    Items without words match nothing, items with a null id produce hits but aren't listed, and duplicate item ids are
    listed once. An empty benchmark produces no hits, and an empty corpus returns no rows.
    """
    return unpack_row(_find_overlaps(docs, benchmark, window), "overlap")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark window (see `with_overlap`) and return the rest unchanged."""
    return unpack_row(
        _find_overlaps(docs, benchmark, window).filter("overlap.n_hit = 0")
    )


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the longest exact match starting at each word of each item, with its first location in the corpus.

    The columns are `item_id` (as a string), `item_word`, `n_words`, `doc_id` and `doc_word`; word positions are
    zero-based. Words absent from the corpus produce no row. Documents with a null id can't be referenced and are
    skipped.
    """
    ship_library()
    docs_with_id = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )

    def search_block(block: Broadcast) -> DataFrame:
        return materialize(
            docs_with_id.mapInArrow(
                lambda iterator: block.value.longest_matches(iterator), _LONGEST
            )
        )

    task_matches = reduce(
        DataFrame.union, map(search_block, _broadcast_blocks(benchmark, WINDOW_WORDS))
    )
    best = F.min(struct(-col("n_words"), "doc_id", "doc_word", "n_words")).alias("best")
    best_matches = task_matches.groupBy("item_id", "item_word").agg(best)
    return best_matches.select(
        "item_id", "item_word", "best.n_words", "best.doc_id", "best.doc_word"
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return each input row as a `row` struct alongside its `overlap`."""
    if window < 1:
        raise ValueError("window must be at least 1.")

    def compute_overlap(block: Broadcast) -> Column:
        return batches.map_texts(
            lambda texts: block.value.overlap(texts), "row.text", _OVERLAP
        )

    blocks = _broadcast_blocks(benchmark, window)
    rows = docs.select(pack_row()).withColumn(
        "found", array(compute_overlap(next(blocks)))
    )
    for block in blocks:
        rows = materialize(rows).withColumn(
            "found", concat("found", array(compute_overlap(block)))
        )

    hits = array_sort(flatten("found.hits"))
    overlap = struct(
        array_max("found.n_words").alias("n_words"),
        _count_covered_words(hits).alias("n_hit"),
        hits.alias("hits"),
        array_sort(array_distinct(flatten("found.item_ids"))).alias("item_ids"),
        array_max("found.longest_match").alias("longest_match"),
    )
    return rows.select("row", overlap.alias("overlap"))


def _count_covered_words(hits: Column) -> Column:
    """Count the words in the union of the sorted ranges. Ranges from different blocks may overlap."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = greatest(acc["reach"], hit["end"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], hit["start"]), max_end
        )

    return aggregate(hits, make_state(lit(0), lit(0)), merge_hit)["total"]


def _broadcast_blocks(benchmark: DataFrame, window: int) -> Iterator[Broadcast]:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = total_bytes // BLOCK_BYTES + 1
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block.toArrow(), window)
        )


class _BenchmarkBlock:
    """A block of benchmark items encoded as one sequence of token ids, with a separator after each item."""

    def __init__(self, items: pa.Table, window: int):
        tokens = TokenizedBatch(items["text"], NOT_ALPHANUMERIC)
        encoded = tokens.lowered.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.pattern, self.bounds = tokens.spaced(encoded.indices.to_numpy() + 1, 1)
        self.windows = tokens.counts.clip(max=window)

    def _index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Build a shard's suffix array and document offsets. Out-of-vocabulary words are encoded as separators."""
        tokens = TokenizedBatch(texts, NOT_ALPHANUMERIC)
        token_ids, offsets = tokens.spaced(
            pc.index_in(tokens.lowered, self.vocabulary).fill_null(-1).to_numpy() + 1, 1
        )
        return SuffixArray(token_ids), offsets

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        index, offsets = self._index(texts)
        match_lengths = np.zeros(offsets[-1], np.int64)
        pairs = [np.empty((0, 2), np.int64)]
        for matches in index.search(self.pattern):
            items = segment_indices(self.bounds, matches.queries)
            if (covers_window := matches.length >= self.windows[items]).any():
                match_keys, positions = _find_occurrences(index, matches, covers_window)
                match_lengths[positions] = matches.length
                if (is_window := matches.length == self.windows[items]).any():
                    pairs.append(
                        _join_docs_to_items(
                            match_keys,
                            segment_indices(offsets, positions),
                            matches.low[is_window],
                            items[is_window],
                        )
                    )

        positions = np.flatnonzero(match_lengths)
        starts, ends = merge_spans(positions, positions + match_lengths[positions])
        doc_starts = offsets[segment_indices(offsets, starts)]
        docs, items = np.unique(np.concatenate(pairs), axis=0).T
        item_ids = self.item_ids.take(items)
        has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
        return to_struct_array(
            n_words=np.diff(offsets) - 1,
            longest_match=np.maximum.reduceat(match_lengths, offsets[:-1]),
            hits=to_list_array(
                np.searchsorted(starts, offsets),
                to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            ),
            item_ids=to_list_array(
                np.searchsorted(docs[has_id], np.arange(len(offsets))),
                item_ids.drop_null(),
            ),
        )

    def longest_matches(
        self, iterator: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the longest match for each suffix of the pattern across all shards in a partition."""
        best_length, doc_id, doc_word = np.zeros((3, len(self.pattern)), np.int64)
        for shard in (
            batch[part].sort_by("doc_id")
            for batch in iterator
            for part in batches.split_batch(batch["text"])
        ):
            index, offsets = self._index(shard["text"])
            for matches in index.search(self.pattern):
                is_candidate = matches.length >= best_length[matches.queries]
                match_keys, positions = _find_occurrences(index, matches, is_candidate)
                first_pos = positions[np.lexsort((positions, match_keys))][
                    np.searchsorted(match_keys, matches.low[is_candidate])
                ]
                doc_idx = segment_indices(offsets, first_pos)
                queries = matches.queries[is_candidate]
                ids = shard["doc_id"].to_numpy()[doc_idx]
                is_better = (matches.length > best_length[queries]) | (
                    ids < doc_id[queries]
                )
                improved = queries[is_better]
                best_length[improved], doc_id[improved], doc_word[improved] = (
                    matches.length,
                    ids[is_better],
                    (first_pos - offsets[doc_idx])[is_better],
                )
        queries = np.flatnonzero(best_length)
        items = segment_indices(self.bounds, queries)
        match_columns = {
            "n_words": best_length[queries],
            "doc_id": doc_id[queries],
            "doc_word": doc_word[queries],
        }
        yield pa.record_batch(
            {
                "item_id": self.item_ids.take(items),
                "item_word": queries - self.bounds[items],
                **match_columns,
            }
        )


def _find_occurrences(
    index: SuffixArray, matches: Matches, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match key and position of every occurrence of the matches selected by `mask`.

    A match key identifies the matched string by the start of its suffix array range.
    """
    low, first_idx = np.unique(matches.low[mask], return_index=True)
    counts = matches.high[mask][first_idx] - low
    return np.repeat(low, counts), index.starts[concat_ranges(low, counts)]


def _join_docs_to_items(
    doc_keys: np.ndarray, docs: np.ndarray, item_keys: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Inner-join documents and items on their match keys, returning (document, item) index pairs."""
    doc_keys, docs = np.unique([doc_keys, docs], axis=1)
    item_keys, items = np.unique([item_keys, items], axis=1)
    starts = np.searchsorted(item_keys, doc_keys)
    counts = np.searchsorted(item_keys, doc_keys, side="right") - starts
    return np.column_stack(
        [np.repeat(docs, counts), items[concat_ranges(starts, counts)]]
    )
