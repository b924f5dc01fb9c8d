"""Exact substring deduplication against earlier documents, using longest previous factor (LPF) arrays.

A single task cannot sort all suffixes of a corpus, so they are partitioned such that identical windows are co-located:

1. Select a content-defined anchor (a minimizer) in each window of `min_bytes`. Adjacent windows usually share an
   anchor, and a run of such windows forms a *segment* (the `piece` column).
2. Count anchors across the corpus. A segment whose anchor occurs only once cannot be a duplicate and is skipped.
3. Shuffle the remaining segments by anchor. To limit skew, segments with a frequent anchor are first split into single
   windows, which are shuffled by content hash. Identical segments within a shard are deduplicated before the shuffle.
4. Sort the suffixes of the segments in each task. The nearest preceding and following suffixes with a smaller `doc_id`
   give the longest previous factor. Factors of at least `min_bytes` are shuffled back to their shard for removal.

Segment hashes are used only for partitioning. Matches are found by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, sha2, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hourcast.llm.batches import (
    TextBatch,
    sizes_to_offsets,
    to_list_array,
    merge_spans,
    segment_indices,
    pack_lists,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from hourcast.llm.shards import (
    GOLDEN_RATIO,
    COUNTS_SCHEMA,
    Shards,
    combine_hashes,
    checkpoint_and_free_shuffle,
)
from hourcast.llm.suffixes import (
    longest_previous_factors,
    to_uint64_windows,
    sort_byte_suffixes,
)

MIN_BYTES = 50

# Anchors that occur more often than this are hot keys, whose windows are spread across tasks to avoid skew.
FREQUENT_ANCHOR = 2000

_PIECES_AT_ONCE = 100_000

# `route` is the partition key, and `starts` lists the byte offsets at which the segment occurs in its shard. For a
# confirmed duplicate, `piece` is null and the row marks `length` bytes for removal at `offset` from each start.
_PIECES = pa.schema(
    {
        "route": pa.int64(),
        "doc_id": pa.int64(),
        "piece": pa.binary(),
        "shard": pa.int32(),
        "starts": pa.list_(pa.int32()),
        "offset": pa.int32(),
        "length": pa.int32(),
    }
)
_CUTS = pa.schema(
    _PIECES.field(name) for name in ("shard", "starts", "offset", "length")
)
_RESULT = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (maximal spans as UTF-8 byte offsets, end
    exclusive), `kept` (the remaining bytes) and `text` (`kept` decoded, with U+FFFD for partially removed characters).

    Matches are computed on the original input and never cross document boundaries. Duplicates within a document, or
    between rows with the same ID, are retained. Null text is treated as empty. Rows with a null ID are excluded from
    matching and keep all their text. Long texts are not truncated. Empty input produces empty output.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16.")
    shards = Shards.sized_for(docs)
    stages = _DedupStages(shards, min_bytes, FREQUENT_ANCHOR)

    def assign_shards() -> DataFrame:
        return shards.assign(docs).withColumn("row", xxhash64("text", "doc_id"))

    def apply_per_shard(
        stage: Callable[[_Shard, pa.Table], pa.Table],
        side_input: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `stage` to each shard cogrouped with `side_input`. Spark reuses one text shuffle in all three calls."""
        cogrouped = (
            assign_shards().groupBy("shard").cogroup(side_input.groupBy("shard"))
        )
        return cogrouped.applyInArrow(
            lambda doc_rows, side_rows: stage(_Shard(doc_rows), side_rows), schema
        )

    exact_duplicates = _find_exact_duplicates(assign_shards())
    anchor_counts = apply_per_shard(
        stages.count_anchors, exact_duplicates, COUNTS_SCHEMA
    )
    counts_and_duplicates = shards.repeated(anchor_counts).unionByName(
        exact_duplicates, allowMissingColumns=True
    )
    segments = apply_per_shard(
        stages.send_pieces, counts_and_duplicates, from_arrow_schema(_PIECES)
    )
    sorted_segments = segments.repartition("route").sortWithinPartitions(
        "route", "doc_id"
    )
    removals = sorted_segments.mapInArrow(stages.find_factors, from_arrow_schema(_CUTS))
    return apply_per_shard(_remove_spans, removals, _RESULT).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find rows with the same text as a smaller `doc_id`. Each is a single previous factor and needs no suffix sort."""
    digests = checkpoint_and_free_shuffle(
        docs.select("shard", "row", "doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = digests.join(
        checkpoint_and_free_shuffle(id_ranges.where("first < last")), "digest"
    ).where("doc_id > first")
    return checkpoint_and_free_shuffle(duplicates.select("shard", "row"))


class _Shard:
    """A shard's texts, sorted by ID so that every task reads them in the same order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.texts = TextBatch.of(self.rows["text"])
        self.sizes = np.diff(self.texts.bounds)
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()

    def among(self, copies: pa.Table) -> np.ndarray:
        return np.isin(
            self.rows["row"].to_numpy(), copies["row"].drop_null().to_numpy()
        )

    def pieces(
        self, window_bytes: int, copies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, window count and anchor hash, skipping the exact duplicates in `copies`."""
        is_eligible = self.rows["doc_id"].is_valid().to_numpy() & ~self.among(copies)
        window_starts = concat_ranges(
            self.texts.bounds[:-1],
            (self.sizes - window_bytes + 1).clip(min=0) * is_eligible,
        )
        anchor_bytes = window_bytes // 16 * 8
        blocks = to_uint64_windows(self.texts.data)
        anchor_starts = _sliding_argmin(
            blocks * GOLDEN_RATIO, window_bytes - anchor_bytes + 1
        )[window_starts]
        run_starts = np.flatnonzero(run_start_mask(anchor_starts))
        anchor_hashes = combine_hashes(
            [
                blocks[anchor_starts[run_starts] + offset]
                for offset in range(0, anchor_bytes, 8)
            ]
        )
        return (
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
            anchor_hashes,
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` values, comparing only the high 32 bits."""
    minima = values & np.uint64(2**64 - 2**32) | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


@dataclass(frozen=True)
class _DedupStages:
    """The executor-side deduplication stages and their shared configuration."""

    shards: Shards
    window: int
    frequent: int

    def count_anchors(self, shard: _Shard, copies: pa.Table) -> pa.Table:
        return self.shards.tally(shard.number, shard.pieces(self.window, copies)[2])

    def send_pieces(self, shard: _Shard, counts_and_duplicates: pa.Table) -> pa.Table:
        starts, lengths, partition_keys = self._repeatable_pieces(
            shard, counts_and_duplicates
        )
        is_duplicate = shard.among(counts_and_duplicates) & (shard.sizes >= self.window)
        tables = [
            _build_removal_rows(
                shard, shard.texts.bounds[:-1][is_duplicate], shard.sizes[is_duplicate]
            )
        ]
        for batch_start in range(0, len(starts), _PIECES_AT_ONCE):
            batch = slice(batch_start, batch_start + _PIECES_AT_ONCE)
            tables += _deduplicate_segments(
                shard, starts[batch], lengths[batch], partition_keys[batch]
            )
        return pa.concat_tables(tables)

    def _repeatable_pieces(
        self, shard: _Shard, counts_and_duplicates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, n_windows, anchor_hashes = shard.pieces(
            self.window, counts_and_duplicates
        )
        anchor_counts = self.shards.occurrences(anchor_hashes, counts_and_duplicates)
        n_splits = np.where(anchor_counts > self.frequent, n_windows, anchor_counts > 1)
        is_hot_key = np.repeat(anchor_counts > self.frequent, n_splits)
        starts, partition_keys = concat_ranges(starts, n_splits), np.repeat(
            anchor_hashes, n_splits
        )
        blocks = to_uint64_windows(shard.texts.data)
        offsets = [*range(0, self.window - 8, 8), self.window - 8]
        partition_keys[is_hot_key] = combine_hashes(
            [blocks[starts[is_hot_key] + offset] for offset in offsets]
        )
        return (
            starts,
            np.where(is_hot_key, 1, np.repeat(n_windows, n_splits)) + self.window - 1,
            partition_keys,
        )

    def find_factors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove, given segments sorted by `route` and `doc_id`.

        When a partition key spans batches, only its distinct segments are carried over to the next batch.
        """
        carryover = _PIECES.empty_table()
        for batch in batches:
            table = pa.table(batch).cast(_PIECES)
            yield from table.filter(table["piece"].is_null()).select(
                _CUTS.names
            ).to_batches()
            table = pa.concat_tables(
                [carryover, table.filter(table["piece"].is_valid())]
            )
            if table.num_rows > carryover.num_rows:
                yield from self._previous_factors(
                    table, carryover.num_rows
                ).to_batches()
                last_key_rows = table.filter(
                    pc.equal(table["route"], table["route"][-1])
                )
                carryover = last_key_rows.take(
                    pc.index_in(
                        last_key_rows["piece"].unique(),
                        last_key_rows["piece"].combine_chunks(),
                    )
                )

    def _previous_factors(self, table: pa.Table, first_new_row: int) -> pa.Table:
        segments = TextBatch.of(table["piece"])
        n_windows = np.diff(segments.bounds) - self.window + 1
        starts = concat_ranges(segments.bounds[:-1], n_windows)
        segment_idx = np.repeat(np.arange(table.num_rows), n_windows)
        order, lcp = sort_byte_suffixes(
            segments.data, starts, segments.bounds[segment_idx + 1] - starts
        )
        lpf = np.empty_like(lcp)
        lpf[order] = longest_previous_factors(
            table["doc_id"].to_numpy()[segment_idx[order]], lcp, self.window
        )
        is_new_match = (lpf > 0) & (segment_idx >= first_new_row)
        segment_idx, offsets, ends = _merge_spans_per_text(
            segments.bounds, starts[is_new_match], lpf[is_new_match]
        )
        locations = table.select(["shard", "starts"]).take(segment_idx)
        return pa.table(
            [*locations.columns, offsets, ends - offsets], _CUTS.names
        ).cast(_CUTS)


def _deduplicate_segments(
    shard: _Shard, starts: np.ndarray, lengths: np.ndarray, partition_keys: np.ndarray
) -> list[pa.Table]:
    """Return one row per distinct segment with its offsets in the earliest document, and removal rows for the rest."""
    content = pack_lists(
        sizes_to_offsets(lengths),
        np.frombuffer(shard.texts.data, np.uint8)[concat_ranges(starts, lengths)],
    )
    encoded = content.dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_idx = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
    doc_ids = shard.doc_ids[segment_indices(shard.texts.bounds, starts)]
    is_duplicate = doc_ids > doc_ids[first_idx][codes]
    start_lists = to_list_array(
        sizes_to_offsets(np.bincount(codes[~is_duplicate])),
        starts[~is_duplicate][np.argsort(codes[~is_duplicate], kind="stable")],
    )
    distinct_segments = _build_segment_rows(
        shard.number,
        partition_keys[first_idx],
        doc_id=doc_ids[first_idx],
        piece=encoded.dictionary,
        starts=start_lists,
    )
    return [
        distinct_segments,
        _build_removal_rows(shard, starts[is_duplicate], lengths[is_duplicate]),
    ]


def _build_removal_rows(
    shard: _Shard, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    doc_idx, offsets, ends = _merge_spans_per_text(shard.texts.bounds, starts, lengths)
    doc_starts = shard.texts.bounds[doc_idx]
    partition_keys = (doc_starts + offsets + (shard.number << 32)).astype(np.uint64)
    start_lists = to_list_array(np.arange(len(doc_idx) + 1), doc_starts)
    return _build_segment_rows(
        shard.number,
        partition_keys,
        starts=start_lists,
        offset=offsets,
        length=ends - offsets,
    )


def _build_segment_rows(
    shard_id: int, partition_keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    columns |= {
        "route": partition_keys.view(np.int64),
        "shard": np.full(len(partition_keys), shard_id),
    }
    return pa.table(
        {
            name: columns.get(name, pa.nulls(len(partition_keys)))
            for name in _PIECES.names
        }
    ).cast(_PIECES)


def _merge_spans_per_text(
    bounds: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge spans without crossing `bounds`. Return each merged span's text index, and its start and end within it."""
    shifted_starts = starts + segment_indices(bounds, starts)
    starts, ends = merge_spans(shifted_starts, shifted_starts + lengths)
    bounds = bounds + np.arange(len(bounds))
    text_idx = segment_indices(bounds, starts)
    return text_idx, starts - bounds[text_idx], ends - bounds[text_idx]


def _remove_spans(shard: _Shard, removals: pa.Table) -> pa.Table:
    bounds = shard.texts.bounds
    start_lists = removals["starts"].combine_chunks()
    removal_idx = start_lists.value_parent_indices().to_numpy()
    starts = (
        start_lists.flatten().to_numpy().astype(np.int64)
        + removals["offset"].to_numpy()[removal_idx]
    )
    doc_idx, starts, ends = _merge_spans_per_text(
        bounds, starts, removals["length"].to_numpy()[removal_idx]
    )
    span_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
    remaining_bytes = np.delete(
        np.frombuffer(shard.texts.data, np.uint8),
        concat_ranges(bounds[doc_idx] + starts, ends - starts),
    )
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_bytes": shard.sizes,
            "removed": to_list_array(
                span_bounds, to_struct_array(start=starts, end=ends)
            ),
            "kept": pack_lists(
                bounds - sizes_to_offsets(ends - starts)[span_bounds], remaining_bytes
            ),
        }
    )
