"""Language-independent document statistics, transformed to be roughly normally distributed."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from quayflow.llm.batches import (
    lengths_to_parent_indices,
    flag_run_starts,
    mix64,
    unpack,
)
from quayflow.llm.words import NON_WHITESPACE, split_words

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "echoed_words",
    "repeated_words",
    "repeated_triples",
)

_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
# Smoothing terms added to the ratio denominators, so that one uppercase letter or symbol in a
# very short text does not produce an extreme ratio.
_PRIOR_BYTES = 50
_PRIOR_WORDS = 10


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, for at most 65,536 texts.

    Sizes are log-transformed, and ratios use the arcsine square root transform.
    """
    data, offsets = unpack(texts, "u1")
    raw, n_bytes = data.tobytes(), np.diff(offsets)
    words = split_words(texts, NON_WHITESPACE)
    n_words = np.diff(words.bounds)
    doc_indices = lengths_to_parent_indices(n_words)
    hashes = words.hashes()

    def count_bytes(characters: str) -> np.ndarray:
        mask = raw.translate(bytes(chr(value) in characters for value in range(256)))
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )

    def compute_byte_ratio(characters: str) -> np.ndarray:
        return np.arcsin(np.sqrt(count_bytes(characters) / (n_bytes + _PRIOR_BYTES)))

    def compute_word_ratio(match_doc_indices: np.ndarray) -> np.ndarray:
        counts = np.bincount(match_doc_indices, minlength=len(texts))
        return np.arcsin(np.sqrt(counts / (n_words + _PRIOR_WORDS)))

    in_same_doc = doc_indices[2:] == doc_indices[:-2]
    trigram_hashes = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((n_bytes + _PRIOR_BYTES) / (n_words + _PRIOR_WORDS)),
            np.log1p(n_words / (count_bytes("\n") + 1)),
            compute_byte_ratio(string.ascii_uppercase),
            compute_byte_ratio(string.digits),
            compute_byte_ratio(_PUNCTUATION),
            compute_byte_ratio(_SYMBOLS),
            compute_word_ratio(doc_indices[words.lengths <= 3]),
            compute_word_ratio(doc_indices[~flag_run_starts(hashes, doc_indices)]),
            compute_word_ratio(_find_duplicate_hash_docs(hashes, doc_indices)),
            compute_word_ratio(
                _find_duplicate_hash_docs(
                    trigram_hashes[in_same_doc], doc_indices[2:][in_same_doc]
                )
            ),
        ]
    )


def _find_duplicate_hash_docs(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the document index of each hash that repeats an earlier one in the same document."""
    keys = np.sort(doc_indices.view(np.uint64) << 48 | hashes >> 16)
    return (keys[~flag_run_starts(keys)] >> 48).view(np.int64)
