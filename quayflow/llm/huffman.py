"""Canonical, length-limited Huffman coding for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from quayflow.llm.batches import lengths_to_offsets, flag_run_starts

# Ensures that a code fits in a four-byte window at any bit offset within the first byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id, limited to ``max_bits``. Unused ids get 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't be coded in at most {max_bits} bits."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    selected_count = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        leaf_count = int(is_leaf[:selected_count].sum())
        lengths[used_ids[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code ``lengths``, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Each code covers all full-width bit patterns that have it as a prefix.
        self._patterns = 1 << (self._width - lengths[self._ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        first_patterns = lengths_to_offsets(self._patterns)[:-1].astype(np.uint64)
        self._codes[self._ids] = first_patterns << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table that maps each bit pattern to ``id << 5 | code_length``."""
        entries = (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._patterns), 1 << self._width)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of token ``ids``.

        Returns the bitstream and the starting bit offset of each block of ``block_size`` ids.
        """
        offsets = lengths_to_offsets(self.lengths[ids])
        starts = offsets[:-1]
        byte_count = (int(offsets[-1]) + 7) // 8
        shifted = self._codes[ids] >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(flag_run_starts(starts >> 5))
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return words.astype(">u4").tobytes()[:byte_count], starts[::block_size]

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` ids from each bit offset in ``block_offsets``, one row per block.

        Decoding is vectorized across blocks. A block that extends past the end of ``bitstream``
        is padded with arbitrary ids.
        """
        padded = bitstream + bytes(4 * block_size + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        ids = np.empty((block_size, len(bit_offsets)), np.uint32)
        for step in range(block_size):
            window = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            entries = self._table[window >> (32 - self._width)]
            ids[step] = entries >> 5
            bit_offsets += entries & 31
        return ids.T
