from __future__ import annotations

import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayflow.llm.corpus import read_table
from quayflow.llm.huffman import HuffmanCode, compute_code_lengths
from quayflow.llm.queries import coded_token_files
from quayflow.llm.token_files import read_token_files, write_token_files
from quayflow.llm.tokens import tokenize_compactly, get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
)


def expected_ids(rows):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, np.array(ids, "<u4").tobytes()


def write(spark, rows, output_dir):
    vocab_path = get_vocabulary_path("byte_bpe_50k.json")
    return write_token_files(
        create_documents_df(spark, rows), str(output_dir), vocab_path, 2
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_length):
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    candidates = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = compute_code_lengths(np.array(counts), max_length)
    assert lengths.tolist() in candidates.tolist()
    assert lengths @ np.array(counts) == (candidates @ counts).min()


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize("counts", [[0, 5], [2**n for n in range(40)], [1] * 300])
@pytest.mark.parametrize("size", [1, 16, 1_001])
def test_blocks_decode_independently(counts, size):
    code = HuffmanCode(compute_code_lengths(np.array(counts), 25))
    ids = np.random.default_rng(size).choice(np.flatnonzero(counts), size)
    bits, checkpoints = code.encode(ids, 16)
    assert code.decode(bits, checkpoints, 16).ravel()[:size].tolist() == ids.tolist()
    last_block = ids[16 * (len(checkpoints) - 1) :]
    assert (
        code.decode(bits, checkpoints[-1:], 16)[0, : len(last_block)].tolist()
        == last_block.tolist()
    )


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", "false")
    # A low open cost makes one task read several sorted partitions in arbitrary order.
    setting("spark.sql.files.openCostInBytes", "1")
    rows = [*EDGE_CASE_ROWS, *[(1_000 - n, generate_text(n, n)) for n in range(200)]]
    output_dir = tmp_path / "with space"
    assert write(spark, rows, output_dir).count() > 4
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in actual) == to_multiset(
        expected_ids(rows)
    )
    doc_ids = [doc_id for doc_id, _ in rows if doc_id is not None]
    assert [row.doc_id for row in actual] == [None, None, *sorted(doc_ids)]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_doc_id_range_read_prunes_files(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", "false")
    manifest_df = write(
        spark,
        [*EDGE_CASE_ROWS, *[(n, generate_text(n, n)) for n in range(100, 300)]],
        tmp_path,
    )
    all_rows = (
        read_token_files(spark, str(tmp_path)).where("doc_id IS NOT NULL").collect()
    )
    # Deliberately corrupt the last file: none of the ranges below should read it.
    (tmp_path / manifest_df.orderBy("start", ascending=False).first().file).write_bytes(
        b""
    )
    for min_id, max_id in [(-8, 6), (111, 111), (120, 200), (50, 60)]:
        expected = [row for row in all_rows if min_id <= row.doc_id <= max_id]
        assert to_multiset(
            read_token_files(spark, str(tmp_path), (min_id, max_id))
        ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("added", "end_id", "id_bytes"), [(0, 65_535, 2), (0, 65_536, 4), (16_000, 2, 4)]
)
def test_downcasts_to_uint16_only_when_all_ids_fit(
    spark, tmp_path, added, end_id, id_bytes
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens([f"<{number}>" for number in range(added)])
    vocab_path = str(tmp_path / "vocabulary.json")
    output_dir = str(tmp_path / "tokens")
    tokenizer.save(vocab_path)
    text = "From <0> to <15999>, and back."
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
    docs_df = create_documents_df(spark, [(1, text)])
    tokenized_df = tokenize_compactly(docs_df, vocab_path, end_id)
    assert to_multiset(tokenized_df) == to_multiset(
        [(1, np.array(ids, f"<u{id_bytes}").tobytes(), id_bytes)]
    )
    write_token_files(docs_df, output_dir, vocab_path, end_id)
    assert to_multiset(read_token_files(spark, output_dir), "ids") == to_multiset(
        [(np.array(ids, "<u4").tobytes(),)]
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write(spark, [], tmp_path).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_files_are_compressed_and_corruption_is_detected(spark, tmp_path):
    (entry,) = write(
        spark, [(1, generate_text("size", 200_000, vocabulary=50))], tmp_path
    ).collect()
    file_path = tmp_path / entry.file
    assert file_path.stat().st_size < 0.75 * entry.n_tokens
    # Deliberately corrupt the last byte.
    file_path.write_bytes(file_path.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_round_trip(spark, tiny):
    rows = sorted(
        read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    expected, start = [], 0
    for doc_id, ids in expected_ids(rows):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert to_multiset(coded_token_files(spark, tiny)) == to_multiset(expected)
