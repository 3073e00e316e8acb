"""Vectorized word tokenization over UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from quayflow.llm.batches import lengths_to_offsets, pack, mix64, unpack

# Lookup tables marking the byte values that can be part of a word. Non-ASCII bytes always can.
NON_WHITESPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack(self.data[self.inside], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(self.lengths.astype(np.uint64))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            indices = np.flatnonzero(self.lengths > offset) if offset else slice(None)
            mask = _PREFIX_MASKS[np.minimum(self.lengths[indices] - offset, 8)]
            block = uint64_windows[self.starts[indices] + offset] & mask
            hashes[indices] = mix64(hashes[indices] ^ block)
        for i in np.flatnonzero(self.lengths > _LONG_WORD_BYTES):
            start = self.starts[i]
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[i]]
            )
        return hashes


def split_words(texts: pa.Array, word_byte_table: bytes) -> Words:
    """Lowercase A-Z and split each text into maximal runs of bytes set in ``word_byte_table``."""
    data, text_offsets = unpack(texts, "u1")
    lowered = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowered.translate(word_byte_table), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        np.frombuffer(lowered, np.uint8), is_word_byte, starts, lengths, bounds
    )
