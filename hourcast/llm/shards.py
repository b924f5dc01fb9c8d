"""Partition a corpus into evenly sized shards, and find each shard's keys that occur more than once in the corpus.

Most shingles and passages in a corpus are unique. `Shards.repeated` finds the duplicates by shuffling only a 32-bit
fingerprint and a count per distinct key and shard, so later shuffles carry only candidate duplicate text.
Even a key that occurs in every document costs just one entry per shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from hourcast.llm import batches
from hourcast.llm.batches import (
    sizes_to_offsets,
    pack_lists,
    run_start_mask,
    unpack_lists,
)
from hourcast.scratch import materialize
from hourcast.session import setting
from hourcast.workers import ship_library

COUNTS_SCHEMA = "shard int, bucket int, marks binary, counts binary"

# The standard odd multiplier for multiplicative hashing: 2**64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Approximate bytes of input text per key.
_BYTES_PER_KEY = 8

_FINGERPRINT_BITS = np.uint64(32)
_FINGERPRINT_MASK = np.uint64(2**32 - 1)


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and delete its shuffle files without waiting for garbage collection."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


@dataclass(frozen=True)
class Shards:
    """A hash partitioning of documents into `count` shards, and of their 64-bit keys into `count` buckets."""

    count: int

    @classmethod
    def sized_for(cls, docs: DataFrame) -> Shards:
        """Choose a shard count that targets `SLICE_BYTES` of text per shard.

        Above half a terabyte, shard size grows with the square root of the corpus size, reaching 28 MB at 100 TB.
        This limits skew: a hot key present in every shard does not outweigh all the other keys in its bucket.
        """
        ship_library()
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = min(
            total_bytes // batches.SLICE_BYTES,
            math.isqrt(total_bytes // _BYTES_PER_KEY),
        )
        return cls(max(n_shards, docs.sparkSession.sparkContext.defaultParallelism))

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return `shard`, `doc_id` and `text`. Assignment is deterministic, so a retried task gets the same rows."""
        doc_id = col("doc_id").cast("long")
        text = col("text").cast("string")
        shard_id = pmod(
            xxhash64(coalesce(doc_id, xxhash64(text))), lit(self.count)
        ).cast("int")
        return docs.select(
            shard_id.alias("shard"), doc_id.alias("doc_id"), text.alias("text")
        )

    def tally(self, shard_id: int, keys: np.ndarray) -> pa.Table:
        """Count a shard's keys and return one `COUNTS_SCHEMA` row per non-empty bucket. Runs on executors."""
        slots, counts = np.unique(self._slots(keys), return_counts=True)
        bucket_ids = (slots >> _FINGERPRINT_BITS).astype(np.int32)
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        bounds = np.append(bucket_starts, len(slots))
        return _build_counts_table(
            np.full(len(bucket_starts), shard_id, np.int32),
            bucket_ids[bucket_starts],
            bounds,
            slots,
            counts,
        )

    @staticmethod
    def repeated(shard_counts: DataFrame) -> DataFrame:
        """Replace per-shard counts with corpus-wide totals, keeping only keys that occur more than once."""
        return shard_counts.groupBy("bucket").applyInArrow(
            _sum_bucket_counts, COUNTS_SCHEMA
        )

    def occurrences(self, keys: np.ndarray, duplicate_counts: pa.Table) -> np.ndarray:
        """Look up each key's corpus-wide count in the shard's rows from `Shards.repeated`. Runs on executors.

        Keys whose fingerprints collide within a bucket are counted together. Counts are therefore never
        underestimated, and every shard gets the same count for the same key.
        """
        duplicate_counts = (
            duplicate_counts.select(["bucket", "marks", "counts"])
            .drop_null()
            .sort_by("bucket")
        )
        if not duplicate_counts.num_rows:
            return np.ones(len(keys), np.int64)
        bounds, fingerprints = unpack_lists(duplicate_counts["marks"], np.uint32)
        duplicate_slots = (
            np.repeat(
                duplicate_counts["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
            )
            << _FINGERPRINT_BITS
            | fingerprints
        )
        slots = self._slots(keys)
        idx = np.searchsorted(duplicate_slots, slots).clip(max=len(duplicate_slots) - 1)
        return np.where(
            duplicate_slots[idx] == slots,
            unpack_lists(duplicate_counts["counts"], np.int64)[1][idx],
            1,
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's bucket ID into the high 32 bits and its fingerprint into the low 32 bits."""
        return (keys >> _FINGERPRINT_BITS) % np.uint64(
            self.count
        ) << _FINGERPRINT_BITS | keys & _FINGERPRINT_MASK


def _build_counts_table(
    shard_ids: np.ndarray,
    bucket_ids: np.ndarray,
    bounds: np.ndarray,
    fingerprints: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    fingerprints = pack_lists(bounds, fingerprints.astype(np.uint32))
    counts = pack_lists(bounds, counts.astype(np.int64))
    return pa.table(
        {
            "shard": shard_ids,
            "bucket": bucket_ids,
            "marks": fingerprints,
            "counts": counts,
        }
    ).filter(np.diff(bounds) > 0)


def _sum_bucket_counts(shard_counts: pa.Table) -> pa.Table:
    bounds, fingerprints = unpack_lists(shard_counts["marks"], np.uint32)
    codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, unpack_lists(shard_counts["counts"], np.int64)[1])[
        codes
    ]
    is_duplicate = totals > 1
    shard_ids = shard_counts["shard"].to_numpy()
    bucket_ids = shard_counts["bucket"].to_numpy()
    return _build_counts_table(
        shard_ids,
        bucket_ids,
        sizes_to_offsets(is_duplicate)[bounds],
        fingerprints[is_duplicate],
        totals[is_duplicate],
    )


def combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays of 64-bit values element-wise into well-mixed 64-bit hashes."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for values in arrays:
        hashes ^= values
        hashes *= GOLDEN_RATIO
        hashes ^= hashes >> _FINGERPRINT_BITS
    return hashes
