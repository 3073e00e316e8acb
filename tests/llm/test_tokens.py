from __future__ import annotations

import string
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quayflow.llm import tokens
from quayflow.llm.tokens import Encoder, get_vocabulary_path
from tests.llm.support import generate_text

FRAGMENTS = [*" \n\t\r\x1c\x85   　", "  ", *"aZ9.é́Σ東😀", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)
FRAGMENTS_WITH_PUNCTUATION = st.sampled_from(FRAGMENTS) | st.sampled_from(
    [f"it{x}" for x in string.punctuation]
)


class RecordingTokenizer:
    """Tokenizer spy that records the texts passed to ``encode_batch_fast``."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **kwargs):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **kwargs)


@cache
def both_ways(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return tokenizer, Encoder(tokenizer)


def assert_same_ids(tokenizer, encoder, texts):
    actual_ids = [
        np.frombuffer(x, "<u4").tolist()
        for x in encoder.encode(pa.array(texts), 7).tolist()
    ]
    assert actual_ids == [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]


def record_tokenizer_inputs(*texts):
    """Encode ``texts`` in order with a shared encoder, yielding the tokenizer inputs for each."""
    recorder = RecordingTokenizer(both_ways("byte_bpe_50k.json")[0])
    encoder = Encoder(recorder)
    for text in texts:
        recorder.texts = []
        assert_same_ids(recorder.tokenizer, encoder, [text])
        yield recorder.texts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*both_ways(name), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(tokenizer, Encoder(tokenizer), ["one line\nand another", ""])


def test_cache_eviction_preserves_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for seed in range(4):
        assert_same_ids(
            *both_ways("byte_bpe_50k.json"), [generate_text(seed, 200, vocabulary=150)]
        )


def test_uncached_words_are_batched_and_tokenized_once():
    text = generate_text("many", 5_000)
    cold_cache_inputs, warm_cache_inputs = record_tokenizer_inputs(text, text)
    assert len(cold_cache_inputs) < len(set(text.split())) / 50
    assert warm_cache_inputs == []


def test_cached_words_are_reused_with_different_punctuation():
    _, warm_cache_inputs = record_tokenizer_inputs(
        " quay, crane. berth!", " quay. crane! berth,"
    )
    assert warm_cache_inputs == []


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(FRAGMENTS_WITH_PUNCTUATION, max_size=25).map("".join), min_size=1)
)
def test_splitting_on_punctuation_preserves_ids(texts):
    assert_same_ids(*both_ways("byte_bpe_50k.json"), texts)


@pytest.mark.parametrize("token", ["e.g.", "[PAD]", "né-e"])
def test_added_token_with_punctuation_is_not_split(token):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([token])
    assert_same_ids(
        tokenizer, Encoder(tokenizer), [f"one {token} two, three{token}four. five"]
    )


def test_ids_match_tokenizer_with_unicode_normalizer():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.NFKC()
    assert_same_ids(tokenizer, Encoder(tokenizer), ["the ﬁrst ½ of a ﬂeet, and more"])


def test_hash_collisions_preserve_ids(monkeypatch):
    monkeypatch.setattr(
        tokens, "_hashes_of", lambda words: np.zeros(len(words), np.uint64)
    )
    tokenizer, _ = both_ways("byte_bpe_50k.json")
    encoder = Encoder(tokenizer)
    for seed in range(4):
        assert_same_ids(tokenizer, encoder, [generate_text(seed, 200, vocabulary=150)])
