"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from hourcast.llm.shards import combine_hashes, checkpoint_and_free_shuffle
from hourcast.workers import ship_library

# Approximate number of edges that a task processes per chunk.
LINKS_AT_ONCE = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of the edges `(a, b)` with its `component` (lowest node id) and component size `n_nodes`.

    In each iteration, tasks find local components within bounded chunks of edges. Each node is relabelled with the
    lowest-hash node it is connected to in any chunk, and the resulting self-loops are dropped, until no edges remain.
    Reseeding the hash in each iteration shrinks even a long chain by a constant factor.

    Both sides of every join are materialized, so adaptive query execution can split skewed partitions caused by
    high-degree nodes.
    """
    ship_library()
    edges_df = checkpoint_and_free_shuffle(edges_df.filter("a != b").select("a", "b"))
    label_mappings = []
    while n_edges := edges_df.count():
        label_mappings.append(
            checkpoint_and_free_shuffle(
                _compute_component_labels(
                    edges_df.coalesce(n_edges // LINKS_AT_ONCE + 1), len(label_mappings)
                )
            )
        )
        edges_df = _contract_edges(edges_df, label_mappings[-1])

    labels_df = (
        label_mappings.pop() if label_mappings else edges_df.toDF("node", "name")
    )
    for mapping_df in reversed(label_mappings):
        final_labels_df = labels_df.select(
            col("node").alias("name"), col("name").alias("final")
        )
        labels_df = checkpoint_and_free_shuffle(
            mapping_df.join(final_labels_df, "name", "left").select(
                "node", coalesce("final", "name").alias("name")
            )
        )
    components_df = checkpoint_and_free_shuffle(
        labels_df.groupBy("name").agg(
            F.min("node").alias("component"), count("*").alias("n_nodes")
        )
    )
    return checkpoint_and_free_shuffle(
        labels_df.join(components_df, "name").drop("name")
    )


def _compute_component_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    chunk_size = LINKS_AT_ONCE

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(np.array([batch["a"], batch["b"]], np.int64))
            if sum(endpoints.shape[1] for endpoints in chunk) >= chunk_size:
                yield _find_local_components(np.hstack(chunk), seed)
                chunk = []
        if chunk:
            yield _find_local_components(np.hstack(chunk), seed)

    candidate_labels_df = edges_df.mapInArrow(
        label_partition, "node long, name long, hash long"
    )
    return candidate_labels_df.groupBy("node").agg(min_by("name", "hash").alias("name"))


def _find_local_components(endpoints: np.ndarray, seed: int) -> pa.RecordBatch:
    """Label each node in an edge chunk with its component's lowest-hash node, using hooking and pointer jumping."""
    node_ids = endpoints.ravel()
    hashes = combine_hashes(
        [node_ids.view(np.uint64), np.full(len(node_ids), seed, np.uint64)]
    ).view(np.int64)
    hashes, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent = np.arange(len(hashes))
    while np.ptp(
        endpoint_roots := parent[inverse_indices].reshape(endpoints.shape), axis=0
    ).any():
        np.minimum.at(parent, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch(
        {
            "node": node_ids[first_indices],
            "name": node_ids[first_indices][parent],
            "hash": hashes[parent],
        }
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df.join(labels_df.toDF("a", "new_a"), "a").join(
        labels_df.toDF("b", "new_b"), "b"
    )
    return checkpoint_and_free_shuffle(
        relabelled_df.filter("new_a != new_b")
        .selectExpr("new_a AS a", "new_b AS b")
        .distinct()
    )
