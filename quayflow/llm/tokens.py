"""Tokenize whole documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from quayflow.llm.batches import (
    Batches,
    lengths_to_offsets,
    rechunk_batches,
    map_batches,
    pack,
    slice_by_weight,
    unpack,
)
from quayflow.llm.words import Words

ID_TYPE = "<u4"
ID_BYTES = 4

_REMEMBERED_BYTES = 64 * 1024 * 1024
_CHUNK_BYTES = 8 * 1024 * 1024
_BYTES_PER_CALL = 128 * 1024
_WORDS_PER_TEXT = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WHITESPACE_CANDIDATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_PROBE_TEXT = (
    "It's one of the words.\n\nThe  end:\n 12 345,\t(naïve)   of a line!\r\nand more "
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the vocabulary ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(rows: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Map ``doc_id`` and a non-null ``text`` to ``doc_id`` and token ``ids``, preserving row order.

    ``ids`` holds the text's tokens and then ``end_id`` as little-endian unsigned 32-bit integers,
    so an empty text has one id. No other special tokens are added. Every executor must be able
    to read the ``vocabulary`` file.
    """

    def encode(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            ids = _load_encoder(vocabulary).encode(chunk["text"], end_id)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    return map_batches(rows, encode, "doc_id long, ids binary")


def tokenize_compactly(rows: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Like :func:`tokenize`, but use 16-bit ids when the vocabulary and ``end_id`` fit.

    The added ``id_bytes`` column holds the id width and is the same in all rows. Read the result
    with :func:`unpack_ids`.
    """

    def encode(batches: Batches) -> Batches:
        for chunk in rechunk_batches(batches, "text", _CHUNK_BYTES):
            encoder = _load_encoder(vocabulary)
            id_type = _select_id_dtype(max(encoder.largest_id, end_id))
            ids = encoder.encode(chunk["text"], end_id, id_type)
            id_bytes = np.full(len(chunk), np.dtype(id_type).itemsize, np.int8)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "id_bytes": id_bytes}
            )

    return map_batches(rows, encode, "doc_id long, ids binary, id_bytes byte")


def unpack_ids(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and row offsets of a non-empty :func:`tokenize_compactly` batch."""
    return unpack(chunk["ids"], f"<u{chunk['id_bytes'][0].as_py()}")


class Encoder:
    """Caching tokenizer wrapper that returns the same ids but encodes each distinct word only once.

    This is valid for vocabularies whose tokens never span a word and its trailing whitespace.
    Others are detected with a probe text and fall back to encoding whole texts. With a plain
    byte-level vocabulary, punctuation also ends a word, and words are batched into one input text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values(), default=0)
        self._id_type = _select_id_dtype(self.largest_id)
        self._memory = _WordCache()
        self._token_bytes = self._marks = None
        if _is_plain_byte_level(tokenizer):
            self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            added_tokens = (
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            )
            punctuation = set(string.punctuation).difference(*added_tokens)
            self._marks = bytes(chr(value) in punctuation for value in range(256))
        self._by_word = False
        expected_ids = self.encode(pa.array([_PROBE_TEXT]), 0)
        self._by_word = True
        self._by_word = self.encode(pa.array([_PROBE_TEXT]), 0) == expected_ids

    def encode(self, texts: pa.Array, end_id: int, id_type: str = ID_TYPE) -> pa.Array:
        """Return the packed token ids of each text, followed by ``end_id``."""
        data, text_offsets = unpack(texts, "u1")
        is_boundary = self._seams(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).dictionary_encode()
        ids, id_offsets = unpack(
            self._memory.ids_of(words.dictionary, self._ask), self._id_type
        )
        end_token = pack(np.array([end_id], id_type), np.arange(2))
        id_lookup = pa.concat_arrays(
            [pack(ids.astype(id_type, copy=False), id_offsets), end_token]
        )
        text_ends = np.searchsorted(word_offsets, text_offsets[1:])
        lookup_indices = np.insert(
            words.indices.to_numpy(), text_ends, len(id_lookup) - 1
        )
        ids, id_offsets = unpack(id_lookup.take(lookup_indices), id_type)
        return pack(
            ids, id_offsets[np.append(0, text_ends + np.arange(1, len(text_offsets)))]
        )

    def _seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of offsets 0 to ``len(data)``, true where a split cannot change the ids."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _flag_word_ends(data)
            if self._marks:
                is_boundary[1:-1] |= _flag_marks_after_letters(data, self._marks)
        return is_boundary

    def _ask(self, words: pa.Array) -> pa.Array:
        if self._token_bytes is None:
            return pack(*self._tokenize(words))
        # The tokenizer's per-text overhead is as large as encoding a word, so concatenate words
        # that meet at a safe boundary and use token byte lengths to find where each word's ids end.
        data, offsets = unpack(words, "u1")
        needs_split = ~self._seams(data)[offsets]
        needs_split[::_WORDS_PER_TEXT] = True
        ids, _ = self._tokenize(pack(data, offsets[needs_split]))
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), self._id_type), lengths_to_offsets(
            list(map(len, ids))
        )


class _WordCache:
    """Cache of packed token ids per word, looked up by hash and verified by exact comparison."""

    def __init__(self):
        # An empty-word sentinel with the maximum hash keeps every binary search in bounds.
        self._words = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode_words`` for cache misses."""
        self._make_room()
        hashes = _hashes_of(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        indices = self._places[slots]
        is_miss = self._hashes[slots] != hashes
        hash_hits = np.flatnonzero(~is_miss)
        is_miss[hash_hits] = pc.not_equal(
            self._words.take(indices[hash_hits]), words.take(hash_hits)
        )
        if len(new_words := words.filter(is_miss)):
            indices[is_miss] = len(self._words) + np.arange(len(new_words))
            batch_slices = slice_by_weight(
                pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
            )
            self._ids = pa.concat_arrays(
                [self._ids, *(encode_words(new_words[batch]) for batch in batch_slices)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
            self._places = np.insert(self._places, slots[is_miss], indices[is_miss])
        indices_in_input_order = np.empty_like(indices)
        indices_in_input_order[order] = indices
        return self._ids.take(indices_in_input_order)

    def _make_room(self) -> None:
        arrays = self._words, self._ids, self._hashes, self._places
        if sum(array.nbytes for array in arrays) > _REMEMBERED_BYTES:
            # Evict the newer half, since the words cached first tend to be the most frequent.
            n_retained = (len(self._words) + 1) // 2
            is_retained = self._places < n_retained
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )


def _hashes_of(words: pa.Array) -> np.ndarray:
    data, offsets = unpack(words, "u1")
    word_mask = np.ones(len(data), bool)
    return Words(
        data, word_mask, offsets[:-1], np.diff(offsets), np.array([0, len(words)])
    ).hashes()


def _select_id_dtype(max_id: int) -> str:
    return "<u2" if max_id < 1 << 16 else ID_TYPE


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether texts are split by the GPT-2 regex and tokens reproduce them byte for byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content)
            and not (token.single_word or token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _flag_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the spaces and line feeds in ``data[2:]`` that definitely do not follow whitespace."""
    before_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    is_word_end = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_non_ascii = np.flatnonzero(is_word_end & (previous > 127))
    is_word_end[after_non_ascii] = ~np.isin(
        before_previous[after_non_ascii], _WHITESPACE_CANDIDATE_BYTES
    )
    return is_word_end


def _flag_marks_after_letters(data: np.ndarray, punctuation_table: bytes) -> np.ndarray:
    """Flag the bytes in ``data[1:]`` that are set in ``punctuation_table`` and follow A-Z or a-z."""
    lowered = data[:-1] | 0x20
    is_punctuation = np.frombuffer(
        data[1:].tobytes().translate(punctuation_table), bool
    )
    return is_punctuation & (lowered >= ord("a")) & (lowered <= ord("z"))


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(tokenizer)
