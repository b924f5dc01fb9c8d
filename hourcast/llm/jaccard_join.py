"""An exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

Spark groups candidate documents, and a `SignatureTree` in each task finds the similar pairs (*links*) among them.

1. Shingles are counted across the corpus and sorted by ascending frequency. Two similar sets must share one of their
   first few shingles, the *prefix*. Most documents have only unique shingles in their prefix and are filtered out.
2. Documents that share a prefix shingle are grouped into a *block*. Each side of a block is split into *tiles* of
   bounded size, and a task builds one tree per pair of tiles.
3. The first pass compares each document only with the hub of its block. This connects a group of duplicates of any
   size at linear cost.
4. The second pass takes the prefix shingles that still span multiple connected components, and compares documents
   outside the largest component with all those that pass the size filter. No cross-component links remain after it.

Shingles are identified by 64-bit hashes, so results are exact apart from hash collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.llm.batches import (
    WHITE_SPACE,
    TokenizedBatch,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    unpack_lists,
)
from hourcast.llm.columns import unpack_row, pack_row
from hourcast.llm.components import connected_components
from hourcast.llm.shards import (
    COUNTS_SCHEMA,
    Shards,
    combine_hashes,
    checkpoint_and_free_shuffle,
)
from hourcast.llm.signature_tree import SignatureTree

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Approximate tile capacity, in documents or shingles, whichever is reached first.
TILE_DOCUMENTS = 256
TILE_SHINGLES = 250_000

# `shared` holds the `n_shared` shingles that also occur in other documents, rarest first, and `prefix` is the subset
# of those in the prefix. All three are null for a document that cannot match any other.
_SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_TREE_COLUMNS = ("inside", "component", "size", "shared")


def near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `component_size` per input row.

    Texts are split on ASCII whitespace and A to Z are lowercased. Each text becomes a set of shingles of
    `shingle_size` words; a shorter text is a single shingle. Two documents are linked if the Jaccard similarity of
    their sets is at least `threshold`. Each group is a connected component, identified by its minimum id.

    A null or blank text has an empty set and matches nothing. A row with a null id also matches nothing, and its
    `component_id` is null. Rows with the same id count as one group member, with the links of all their texts. Texts
    are never truncated. Empty input returns no rows.
    """
    min_jaccard = _as_fraction(threshold)
    sets = _build_shingle_sets(docs, shingle_size, min_jaccard)
    hub_links = _find_similar_pairs(
        sets, _build_hub_blocks(sets, min_jaccard), min_jaccard, all_links=False
    )
    components = connected_components(hub_links)
    cross_links = checkpoint_and_free_shuffle(
        _find_similar_pairs(
            sets,
            _build_cross_component_blocks(sets, min_jaccard, components),
            min_jaccard,
            all_links=False,
        )
    )
    if not cross_links.isEmpty():
        known_links = components.selectExpr("node AS a", "component AS b")
        components = connected_components(
            known_links.union(cross_links.select("a", "b"))
        )
    return _with_components(sets, components).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "n_nodes AS component_size",
    )


@dataclass(frozen=True)
class SimilarityJoin:
    """All similar pairs in a corpus, with exact duplicates collapsed into classes whose members are all linked.

    `members` has one row per `doc_id`, with its `class_id` (the minimum id in the class) and `class_size`. `pairs` has
    the links between classes, as class ids `a` < `b` with their `similarity`.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents each one is linked to."""
        classes = self.members.where("doc_id = class_id").selectExpr(
            "class_id AS b", "class_size"
        )
        neighbours = (
            self.pairs.select("a", "b")
            .union(self.pairs.select("b", "a"))
            .join(classes, "b")
        )
        cross_class_counts = checkpoint_and_free_shuffle(
            neighbours.groupBy(col("a").alias("class_id")).agg(
                F.sum("class_size").alias("n_outside")
            )
        )
        return self.members.join(cross_class_counts, "class_id", "left").selectExpr(
            *self.members.columns, "class_size - 1 + zeroifnull(n_outside) AS n_links"
        )


def similarity_join(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> SimilarityJoin:
    """Find all similar pairs, as defined in `near_duplicate_groups`.

    Only one representative per class is searched, so exact duplicates add no pairs. Similar but non-identical texts
    are always listed. If you only need the groups, `near_duplicate_groups` is cheaper.

    An id with no words, or with several different texts, forms its own class. Rows with a null id are skipped,
    duplicate rows count once, and empty input returns no rows.
    """
    min_jaccard = _as_fraction(threshold)
    members = _group_exact_duplicates(docs)
    representatives = docs.select("doc_id", "text").join(
        members.where("doc_id = class_id"), "doc_id", "left_semi"
    )
    sets = _build_shingle_sets(
        checkpoint_and_free_shuffle(representatives), shingle_size, min_jaccard
    )
    links = _find_similar_pairs(
        sets,
        _build_cross_component_blocks(sets, min_jaccard, None),
        min_jaccard,
        all_links=True,
    )
    pair_key = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return SimilarityJoin(
        members,
        checkpoint_and_free_shuffle(
            links.groupBy(*pair_key).agg(F.max("similarity").alias("similarity"))
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id are deduplicated by keeping the first, ordered by text and then by the other columns cast to
    string. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_size)
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    # Keep the text out of the struct: sorting by a struct field would copy it and shuffle the text twice.
    other_columns = pack_row().withField("text", lit("")).alias("row")
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text", other_columns)
    dedup_window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), col("row").cast("string")
    )
    ranked = rows.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        "place", row_number().over(dedup_window)
    )
    return unpack_row(ranked.where("place = 1"), "text").union(
        docs.where("doc_id IS NULL")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator()


def _group_exact_duplicates(docs: DataFrame) -> DataFrame:
    digest = when(col("text").rlike(r"\S"), sha2("text", 256)).alias("digest")
    digests = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), digest
    )
    content_key = expr(
        "if(min(digest) = max(digest), min(digest), string(doc_id))"
    ).alias("content")
    keyed_docs = checkpoint_and_free_shuffle(digests.groupBy("doc_id").agg(content_key))
    classes = keyed_docs.groupBy("content").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    return checkpoint_and_free_shuffle(
        keyed_docs.join(checkpoint_and_free_shuffle(classes), "content").drop("content")
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_size: int, min_jaccard: Fraction
) -> DataFrame:
    shards = Shards.sized_for(docs)

    def count_shingles(table: pa.Table) -> pa.Table:
        return shards.tally(
            table["shard"][0].as_py(), _hash_shingles(table["text"], shingle_size)[1]
        )

    def build_sets(table: pa.Table, repeated: pa.Table) -> pa.Table:
        offsets, shingles = _hash_shingles(table["text"], shingle_size)
        counts = shards.occurrences(shingles, repeated)
        sizes = np.diff(offsets)
        n_shared = np.diff(sizes_to_offsets(counts > 1)[offsets])
        min_overlap = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
        sets = [
            {"doc_id": doc_id, "size": size}
            for doc_id, size in zip(table["doc_id"].to_pylist(), sizes)
        ]
        for doc_idx in np.flatnonzero(
            (sizes > 0)
            & (n_shared >= min_overlap)
            & table["doc_id"].is_valid().to_numpy()
        ):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            shared = shingles[doc_slice][np.argsort(counts[doc_slice], kind="stable")][
                -n_shared[doc_idx] :
            ].view(np.int64)
            prefix = shared[: len(shared) - min_overlap[doc_idx] + 1]
            sets[doc_idx] |= {
                "n_shared": len(shared),
                "shared": shared.tobytes(),
                "prefix": prefix,
            }
        return pa.Table.from_pylist(sets, _SETS)

    repeated = shards.repeated(
        shards.assign(docs).groupBy("shard").applyInArrow(count_shingles, COUNTS_SCHEMA)
    )
    cogrouped = shards.assign(docs).groupBy("shard").cogroup(repeated.groupBy("shard"))
    return checkpoint_and_free_shuffle(
        cogrouped.applyInArrow(build_sets, from_arrow_schema(_SETS))
    )


def _hash_shingles(
    texts: pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of shingle hashes, sorted and deduplicated within each text."""
    tokens = TokenizedBatch(texts, WHITE_SPACE)
    encoded = tokens.lowered.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded, padded_offsets = tokens.spaced(
        hashes[encoded.indices.to_numpy()], length - 1
    )
    counts = np.maximum(tokens.counts - length + 1, tokens.counts > 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    offsets = sizes_to_offsets(counts)
    shingles = combine_hashes([padded[starts + shift] for shift in range(length)])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return sizes_to_offsets(distinct_mask)[offsets], shingles[distinct_mask]


def _with_components(sets: DataFrame, components: DataFrame | None) -> DataFrame:
    singleton_defaults = {"component": col("doc_id"), "n_nodes": lit(1)}
    if components is None:
        return sets.withColumns(singleton_defaults)
    joined = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def _build_prefix_index(
    sets: DataFrame, min_jaccard: Fraction, components: DataFrame | None
) -> DataFrame:
    """Build an inverted index with one row per document and prefix shingle.

    If that shingle is the first one shared with a similar document, their overlap is bounded by the number of shingles
    from that position onwards, so the other document has at most `largest_partner` shingles.
    """
    candidates = _with_components(sets.where("n_shared IS NOT NULL"), components)
    postings = candidates.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).drop("prefix", "shared")
    max_size_sum = f"(n_shared - place) * {min_jaccard.numerator + min_jaccard.denominator} DIV {min_jaccard.numerator}"
    return postings.withColumn("largest_partner", expr(max_size_sum) - col("size"))


def _build_hub_blocks(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Assign each document to the hub of its most frequent prefix shingle.

    The hub is the document with the most slack in its size bound (`largest_partner - size`).
    """
    postings = _build_prefix_index(sets, min_jaccard, None)
    hub_id = F.max(struct(expr("largest_partner - size"), "doc_id"))["doc_id"]
    hubs = checkpoint_and_free_shuffle(
        postings.groupBy("shingle")
        .agg(count("*").alias("n"), hub_id.alias("leader"))
        .where("n > 1")
    )
    top_shingle_hub = F.max(struct("n", "leader"))["leader"]
    assignments = (
        postings.join(hubs, "shingle")
        .groupBy("doc_id")
        .agg(top_shingle_hub.alias("leader"))
    )
    members = assignments.select(
        "leader", explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    shared_counts = sets.groupBy("doc_id").agg(F.sum("n_shared").alias("n_shared"))
    block_columns = (
        "struct(leader, false AS mutual) AS block",
        "doc_id = leader AS inside",
    )
    return members.join(shared_counts, "doc_id").selectExpr(
        *block_columns, "doc_id", "doc_id AS component", "n_shared"
    )


def _build_cross_component_blocks(
    sets: DataFrame, min_jaccard: Fraction, components: DataFrame | None
) -> DataFrame:
    """Build blocks for prefix shingles that span multiple components.

    Documents outside the largest component form the outer side and are compared with the others. In any similar pair,
    the smaller document satisfies `largest_partner >= size`, so only outer documents meeting that condition need a
    `mutual` block, where they are also compared with each other. The rest, such as edited copies just below the
    threshold, are compared only with the few documents small enough to match them.
    """
    postings = _build_prefix_index(sets, min_jaccard, components)
    size_bounds = F.min("size").alias("smallest"), F.max("largest_partner").alias(
        "largest"
    )
    size_filter = expr("size <= largest AND largest_partner >= smallest")
    shingle_stats = postings.groupBy("shingle").agg(
        F.max(struct("n_nodes", "component"))["component"].alias("leader"),
        (F.min("component") < F.max("component")).alias("is_open"),
        *size_bounds,
    )
    members = checkpoint_and_free_shuffle(
        postings.join(
            checkpoint_and_free_shuffle(shingle_stats.where("is_open")), "shingle"
        )
        .where(size_filter)
        .drop("smallest", "largest")
    )

    outside_largest = expr("component != leader")
    can_match_own_size = expr("largest_partner >= size")
    is_mutual = col("mutual")
    outer_groups = members.where(outside_largest).groupBy(
        "shingle", can_match_own_size.alias("mutual")
    )
    joined = members.join(
        checkpoint_and_free_shuffle(
            outer_groups.agg(F.min("component").alias("first"), *size_bounds)
        ),
        "shingle",
    )
    is_outer = outside_largest & (can_match_own_size == is_mutual)
    candidates = joined.where(is_outer | (size_filter & (is_mutual | ~outside_largest)))
    # The block key omits the shingle, so shingles shared by the same documents collapse into one block.
    block_columns = struct("leader", "first", "mutual").alias("block"), (
        ~is_outer
    ).alias("inside")
    return candidates.groupBy(*block_columns, "doc_id", "component").agg(
        F.max("n_shared").alias("n_shared")
    )


def _find_similar_pairs(
    sets: DataFrame, blocks: DataFrame, min_jaccard: Fraction, *, all_links: bool
) -> DataFrame:
    """Find similar pairs within blocks: all of them if `all_links`, otherwise only enough to preserve connectivity."""

    def search_tile_pair(table: pa.Table) -> pa.Table:
        return _find_pairs_with_tree(table, min_jaccard, all_links)

    members = _tiles(checkpoint_and_free_shuffle(blocks)).join(
        sets.where("n_shared IS NOT NULL").drop("prefix"), "doc_id"
    )
    tile_pairs = members.withColumn("other", explode("others")).select(
        "block",
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
        *_TREE_COLUMNS,
    )
    return tile_pairs.groupBy("block", "low", "high").applyInArrow(
        search_tile_pair, from_arrow_schema(_LINKS)
    )


def _tiles(blocks: DataFrame) -> DataFrame:
    """Assign each block member a `tile`, and list the tiles to compare it with in `others`.

    The first `n_outer` tiles hold the outer side and the next `n_inner` hold the `inside` members. Inner tiles are
    never paired with each other, and outer tiles are paired with each other only in a mutual block.
    """
    tile_fraction = greatest(col("n_shared") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    tile_counts = blocks.groupBy("block").agg(
        ceil(F.sum(when(~col("inside"), tile_fraction))).alias("n_outer"),
        ceil(F.sum(when(col("inside"), tile_fraction))).alias("n_inner"),
    )
    active_blocks = checkpoint_and_free_shuffle(
        tile_counts.where("n_outer > 0 AND (n_inner > 0 OR block.mutual)").fillna(
            {"n_inner": 1}
        )
    )
    tile_expr = "if(inside, n_outer + pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer))"
    outer_others_expr = "array_remove(sequence(if(block.mutual, 0, n_outer), n_outer + n_inner - 1), tile)"
    others_expr = f"if(inside, sequence(0, n_outer - 1), {outer_others_expr}) AS others"
    tiled = blocks.join(active_blocks, "block").withColumn("tile", expr(tile_expr))
    return tiled.selectExpr(
        "block", "inside", "doc_id", "component", "tile", others_expr
    )


def _find_pairs_with_tree(
    table: pa.Table, min_jaccard: Fraction, all_links: bool
) -> pa.Table:
    # Sort by side to keep the two sides separate, then by minimum hash and size to tighten the node bounds.
    offsets, shingles = unpack_lists(table["shared"], np.int64)
    min_hashes = np.minimum.reduceat(shingles, offsets[:-1])
    table = table.take(
        np.lexsort((table["size"].to_numpy(), min_hashes, table["inside"].to_numpy()))
    )
    tree = SignatureTree(
        table["size"].to_numpy(), *unpack_lists(table["shared"], np.int64)
    )

    components = table["component"].to_numpy()
    _, first_leaves, component_idx = np.unique(
        components, return_index=True, return_inverse=True
    )
    roots = first_leaves[component_idx]
    pairs = tree.similar_pairs(min_jaccard, roots)
    if all_links:
        links = [
            {"a": components[a], "b": components[b], "similarity": similarity}
            for a, b, similarity in pairs
        ]
    else:
        for a, b, _ in pairs:
            min_root, max_root = sorted((roots[a], roots[b]))
            roots[roots == max_root] = min_root
        links = [
            {"a": components[leaf], "b": components[roots[leaf]]}
            for leaf in first_leaves
            if roots[leaf] != leaf
        ]
    return pa.Table.from_pylist(links, _LINKS)
