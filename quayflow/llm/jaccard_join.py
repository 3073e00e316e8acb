"""Exact Jaccard similarity self-join of documents on word shingles.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
width produces a single shingle; a null text or one with no words produces none and never matches.
Shingles are compared by their 64-bit hashes.

Identical shingle sets are deduplicated first. Sets that share a prefix signature are then assigned
to a candidate group (the ``circle`` column), keyed by the member with the fewest unshared shingles,
so each set is shuffled once per group rather than once per signature. Each group is split into
blocks of bounded size, and a task verifies the candidate pairs in a tile of one or two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.batches import (
    Batches,
    lengths_to_offsets,
    rechunk_batches,
    map_batches,
    lengths_to_parent_indices,
    concat_ranges,
)
from quayflow.llm.components import connected_components
from quayflow.llm.corpus import filter_by_verdicts, materialize_bulk
from quayflow.llm.shingle_sets import build_shingle_sets
from quayflow.operators.joins import join_skewed_with_counts, join_skewed
from quayflow.runtime import materialize

BLOCK_SHINGLES = 250_000

# Fixed overhead added to each member's shingle count, to cap the number of small sets per block.
_MEMBER_WEIGHT = 200
_BRIDGE_SHARE = 8
_LINK = ("node", "other", "intersection", "union")

_Tile = list[dict[str, Any]]


def similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents into connected components of pairs with similarity >= ``threshold``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component), ``component_size``, ``kept`` (true for exactly one row per component, which has
    that id) and ``row_key``. Null ids sort last, and duplicate rows match like any identical texts.

    Pairs already known to be connected are skipped, so the cost of a large near-duplicate cluster
    is roughly linear in its size. All other candidate pairs are verified.
    """
    min_similarity = _threshold_to_fraction(width, threshold)
    shingle_sets = build_shingle_sets(docs, width, min_similarity)
    duplicates = _find_duplicate_sets(shingle_sets)
    members = _build_candidate_groups(shingle_sets, duplicates)
    num_blocks = F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    group_sizes = materialize(
        members.groupBy("circle").agg(num_blocks, F.count("*").alias("members"))
    )
    members = join_skewed_with_counts(members, group_sizes, ["circle"], "members").drop(
        "members"
    )
    merge_roots = partial(_merge_tile_roots, min_similarity)
    roots = connected_components(
        _verify_tiles(
            _build_intra_block_tiles(members), shingle_sets, merge_roots, _LINK[:2]
        )
    )
    if not group_sizes.where("blocks > 1").isEmpty():
        multi_block_members = materialize(
            _with_roots(members.where("blocks > 1"), roots)
        )
        cross_block_edges = _verify_tiles(
            _build_cross_block_tiles(multi_block_members, block_shingles),
            shingle_sets,
            merge_roots,
            _LINK[:2],
        )
        if not cross_block_edges.isEmpty():
            roots = connected_components(cross_block_edges.union(roots))

    canonical_nodes = shingle_sets.join(duplicates, "node", "left").selectExpr(
        "node AS own",
        "coalesce(other, node) AS node",
        "doc_id",
        "row_key",
        "n_shingles",
    )
    labeled_docs = materialize(_with_roots(canonical_nodes, roots))
    representative = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "row_key", "own")
    ).alias("first")
    components = materialize(
        labeled_docs.groupBy("root").agg(
            representative, F.count("*").alias("component_size")
        )
    )
    return join_skewed_with_counts(
        labeled_docs, components, ["root"], "component_size"
    ).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (F.col("own") == F.col("first.own")).alias("kept"),
        "row_key",
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return similar pairs: ``doc_id``, ``other_id``, and ``intersection`` and ``union`` sizes.

    Documents with identical shingle sets are represented by the one with the smallest id. Each
    duplicate gets a single row, with its representative as ``other_id``. Every similar pair of
    representatives is listed once, so the output grows quadratically for a large near-duplicate
    cluster; prefer :func:`similar_groups`.
    """
    min_similarity = _threshold_to_fraction(width, threshold)
    shingle_sets = build_shingle_sets(docs, width, min_similarity)
    duplicates = _find_duplicate_sets(shingle_sets)
    members = _build_candidate_groups(shingle_sets, duplicates).withColumn(
        "root", F.col("node")
    )
    assignments = _build_cross_block_tiles(members, block_shingles)
    pairs = _verify_tiles(
        assignments, shingle_sets, partial(_iter_tile_links, min_similarity), _LINK
    ).distinct()
    duplicate_pairs = duplicates.join(shingle_sets, "node").select(
        "node", "other", "n_shingles", "n_shingles"
    )
    pairs = join_skewed(
        materialize(pairs.union(duplicate_pairs)),
        shingle_sets.select("node", "doc_id"),
        ["node"],
    )
    other_ids = shingle_sets.selectExpr("node AS other", "doc_id AS other_id")
    return join_skewed(pairs, other_ids, ["other"]).select(
        "doc_id", "other_id", *_LINK[2:]
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per component found by :func:`similar_groups`."""
    return filter_by_verdicts(
        docs, partial(similar_groups, width=width, threshold=threshold)
    )


def _threshold_to_fraction(width: int, threshold: float) -> Fraction:
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    return min_similarity


def _find_duplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to the representative (``other``) with the same shingle set."""
    identities = shingle_sets.where("identity IS NOT NULL").select(
        "identity", "doc_id", "node"
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node"))[
        "node"
    ].alias("other")
    duplicate_groups = (
        identities.groupBy("identity")
        .agg(representative, F.count("*").alias("equals"))
        .where("equals > 1")
    )
    joined = join_skewed_with_counts(
        identities, materialize(duplicate_groups), ["identity"], "equals"
    )
    return materialize(joined.where("node != other").select("node", "other"))


def _build_candidate_groups(
    shingle_sets: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return a row per candidate group (``circle``) and ``node``, with matching ``signatures``."""
    node_signatures = materialize_bulk(
        shingle_sets.where("signatures IS NOT NULL")
        .join(duplicates, "node", "left_anti")
        .select(
            "node",
            (F.col("n_shingles") - F.col("n_shared")).alias("unshared"),
            (F.col("n_shared") + _MEMBER_WEIGHT).alias("weight"),
            F.explode("signatures").alias("signature"),
        )
    )
    # Encode both sort keys in one decimal, which unlike a struct supports hash aggregation.
    node_modulus = f"{1 << 63}BD"
    group_key_expr = f"min(CAST(unshared AS DECIMAL(10, 0)) * {node_modulus} + node) % {node_modulus}"
    signature_groups = materialize_bulk(
        node_signatures.groupBy("signature")
        .agg(
            F.expr(group_key_expr).cast("long").alias("circle"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    return materialize_bulk(
        join_skewed_with_counts(
            node_signatures, signature_groups, ["signature"], "holders"
        )
        .groupBy("circle", "node", "weight")
        .agg(F.collect_list("signature").alias("signatures"))
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating some members to a second to connect similar blocks."""
    primary_block, secondary_block = (
        F.pmod(F.xxhash64("node", F.lit(seed)), "blocks") for seed in range(2)
    )
    bridge_block = F.when(
        F.pmod(F.hash("node"), F.lit(_BRIDGE_SHARE)) == 0, secondary_block
    ).otherwise(primary_block)
    tile = F.explode(F.array_distinct(F.array(primary_block, bridge_block))).alias(
        "tile"
    )
    return members.select(
        "circle", tile, "node", F.col("node").alias("root"), "signatures"
    )


def _build_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering all pairs in a group, except within its largest component by weight.

    Members outside that component fill the first blocks, and each of those blocks is paired with
    itself and every later block.
    """
    aggregations = F.sum("weight").alias("weight"), F.count("*").alias("members")
    components = members.groupBy("circle", "root").agg(*aggregations)
    block_plans = materialize(
        components.groupBy("circle").agg(
            F.max(F.struct("weight", "root"))["root"].alias("heaviest"),
            F.sum("members").alias("members"),
            F.ceil(F.max("weight") / block_shingles).alias("inner"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("outer"),
        )
    )
    inner_blocks, outer_blocks, block, paired_block = map(
        F.col, ("inner", "outer", "block", "partner")
    )
    in_largest = F.col("root") == F.col("heaviest")
    node_hash = F.xxhash64("node")
    last_paired_block = (
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
    )
    tile = F.least(block, paired_block) * (outer_blocks + inner_blocks) + F.greatest(
        block, paired_block
    )
    assigned_block = F.when(
        in_largest, outer_blocks + F.pmod(node_hash, inner_blocks)
    ).otherwise(F.pmod(node_hash, outer_blocks))
    return (
        join_skewed_with_counts(
            members, block_plans.where(outer_blocks > 0), ["circle"], "members"
        )
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_paired_block)))
        .select("circle", tile.alias("tile"), "node", "root", "signatures")
    )


def _verify_tiles(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    verify_tile: Callable[[_Tile], Iterator],
    columns: tuple[str, ...],
) -> DataFrame:
    """Join shingle sets to their tiles, run ``verify_tile`` on each and materialize the result."""

    def verify_partition(batches: Batches) -> Batches:
        tiles = groupby(_iter_tile_members(batches), itemgetter("circle", "tile"))
        for rows in batched(
            (row for _, tile in tiles for row in verify_tile(list(tile))), 100_000
        ):
            yield pa.record_batch(dict(zip(columns, np.array(rows, np.int64).T)))

    tile_members = (
        assignments.join(
            shingle_sets.select("node", "n_shingles", "shared").dropna(), "node"
        )
        .repartition("circle", "tile")
        .sortWithinPartitions("circle", "tile", "node")
    )
    schema = ", ".join(f"`{name}` long" for name in columns)
    return materialize_bulk(map_batches(tile_members, verify_partition, schema))


def _iter_tile_members(batches: Batches) -> Iterator[dict[str, Any]]:
    for chunk in rechunk_batches(batches, "shared"):
        signature_arrays = chunk["signatures"].to_numpy(zero_copy_only=False)
        for member, signatures in zip(
            chunk.drop_columns("signatures").to_pylist(), signature_arrays
        ):
            yield member | {"signatures": signatures}


def _iter_tile_links(threshold: Fraction, tile: _Tile) -> Iterator[tuple[int, ...]]:
    nodes = np.array([member["node"] for member in tile])
    for index, matches, intersection, union in _verify_candidates(
        tile, nodes, threshold
    ):
        yield from zip(
            [nodes[index]] * len(matches), nodes[matches], intersection, union
        )


def _merge_tile_roots(threshold: Fraction, tile: _Tile) -> Iterator[tuple[int, ...]]:
    """Yield each root with the smallest root it is connected to in the tile, if they differ."""
    roots = np.array([member["root"] for member in tile])
    labels = roots.copy()
    for index, matches, *_ in _verify_candidates(tile, labels, threshold):
        connected_labels = np.append(labels[matches], labels[index])
        labels[np.isin(labels, connected_labels)] = connected_labels.min()
    yield from {(root, label) for root, label in zip(roots, labels) if root != label}


def _verify_candidates(
    tile: _Tile, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """Yield each member's index, its earlier matches, and their intersection and union sizes.

    Candidate pairs share a signature and have different ``labels`` at the time they are compared,
    so the caller can update ``labels`` between iterations to skip connected pairs.
    """
    sizes = np.array([member["n_shingles"] for member in tile])
    bitsets = _build_bitsets(
        [np.frombuffer(member["shared"], "<u8") for member in tile]
    )
    signatures = [member["signatures"] for member in tile]
    order = np.argsort(np.concatenate(signatures))
    sorted_signatures = np.concatenate(signatures)[order]
    member_indices = lengths_to_parent_indices(list(map(len, signatures)))[order]

    for index in range(1, len(tile)):
        label_differs = labels[:index] != labels[index]
        if not label_differs.any():
            continue
        starts, ends = (
            np.searchsorted(sorted_signatures, signatures[index], side)
            for side in ("left", "right")
        )
        shares_signature = np.zeros(len(tile), bool)
        shares_signature[member_indices[concat_ranges(starts, ends - starts)]] = True
        candidates = np.flatnonzero(shares_signature[:index] & label_differs)
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[index] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        if is_match.any():
            yield index, candidates[is_match], intersection[is_match], union[is_match]


def _build_bitsets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    keep_mask = is_shared[shingle_ids]
    bit_indices = lengths_to_offsets(is_shared)[shingle_ids[keep_mask]]
    words_per_set = int(is_shared.sum()) // 64 + 1
    bitsets = np.zeros(len(shingle_sets) * words_per_set, np.uint64)
    word_indices = lengths_to_parent_indices(list(map(len, shingle_sets)))[
        keep_mask
    ] * words_per_set + (bit_indices >> 6)
    np.add.at(bitsets, word_indices, np.uint64(1) << (bit_indices & 63).view(np.uint64))
    return bitsets.reshape(len(shingle_sets), words_per_set)
