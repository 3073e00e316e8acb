"""Multi-token prefix filtering: any two similar sets must share at least one signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
corpus frequency. Rare tokens form single-token signatures, common tokens form pairs, and very
common tokens form triples. In a frequency class with ``k``-token signatures, two sets can share
``k - 1`` tokens without sharing a signature. The prefix is therefore extended until, excluding
those tokens, it holds one more token than a similar set can be missing.

Only tokens in the same hash partition are combined, which keeps the signature count proportional
to the set size. The partition count depends on the size band of the larger set in a pair, so each
set generates signatures for every band the larger set could fall in.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from quayflow.llm.batches import lengths_to_offsets, concat_ranges, mix64

# Minimum document frequencies at which tokens are combined into pairs and triples, respectively.
CLASS_FREQUENCIES = (32, 1024)

_LEVELS_PER_DOUBLING = 4
_NUM_CLASSES = len(CLASS_FREQUENCIES) + 1
_MAX_MISSED_PER_PARTITION = sum(range(_NUM_CLASSES))


def quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Quantize frequencies to log-scale levels that fit in one byte."""
    return (_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint8)


_CLASS_LEVELS = quantize_frequencies(np.array(CLASS_FREQUENCIES))


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, set_size: int, threshold: Fraction
) -> np.ndarray:
    """Compute the prefix signatures for a set of ``set_size`` tokens.

    ``tokens`` holds only the tokens that also occur in other sets, in ascending order, and
    ``levels`` holds their quantized frequencies. Tokens unique to this set occupy the start of the
    prefix but can never match, so they produce no signatures.
    """
    order = np.argsort(levels, kind="stable")
    tokens = tokens[order]
    classes = np.searchsorted(_CLASS_LEVELS, levels[order], "right")
    signatures = [tokens[:0]]
    for band in range(
        set_size.bit_length() - 1, math.floor(set_size / threshold).bit_length()
    ):
        min_prefix_len = (
            len(tokens) - math.ceil(threshold * max(set_size, 1 << band)) + 1
        )
        if min_prefix_len > 0:
            signatures += _compute_prefix_signatures(
                tokens,
                classes,
                min_prefix_len,
                _choose_partition_count(1 << band, threshold),
            )
    return np.unique(np.concatenate(signatures)).view(np.int64)


def _choose_partition_count(min_size: int, threshold: Fraction) -> int:
    """Choose a hash partition count low enough that similar sets must share a signature.

    Returns 0, meaning single-token signatures, if the partitions would hold too many tokens. This
    happens with very small sets or a low threshold.
    """
    max_count = (math.ceil(threshold * min_size) - 1) // _MAX_MISSED_PER_PARTITION
    target_count = max(math.floor((1 - threshold) * min_size), 1)
    return min(target_count, max_count) if 2 * max_count >= target_count else 0


def _compute_prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, min_prefix_len: int, num_partitions: int
) -> list[np.ndarray]:
    if not num_partitions or not classes[min_prefix_len - 1]:
        return [tokens[:min_prefix_len]]
    max_prefix_len = min_prefix_len + num_partitions * _MAX_MISSED_PER_PARTITION
    tokens = tokens[:max_prefix_len]
    classes = classes[:max_prefix_len]
    groups = classes * num_partitions + (tokens % num_partitions).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[group_order] = np.arange(len(tokens))
    rank_in_group -= lengths_to_offsets(np.bincount(groups))[groups]
    prefix_len = (
        np.searchsorted(np.cumsum(rank_in_group >= classes), min_prefix_len) + 1
    )

    prefix_indices = group_order[group_order < prefix_len]
    tokens = tokens[prefix_indices]
    classes = classes[prefix_indices]
    groups = groups[prefix_indices]
    group_ends = np.searchsorted(groups, groups, "right")
    signatures = []
    hashes = tokens
    last_idx = np.arange(len(tokens))
    for class_id in range(_NUM_CLASSES):
        signatures.append(hashes[classes[last_idx] == class_id])
        fanout = np.where(
            classes[last_idx] > class_id, group_ends[last_idx] - last_idx - 1, 0
        )
        last_idx = concat_ranges(last_idx + 1, fanout)
        hashes = np.repeat(mix64(hashes), fanout) + tokens[last_idx]
    return signatures
