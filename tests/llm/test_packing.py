from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayflow.llm.corpus import read_table
from quayflow.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from quayflow.llm.packing_plan import plan_packing
from quayflow.llm.queries import packed_sequences
from quayflow.llm.tokens import get_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import create_df


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validate_and_count_sequences(placements, capacity):
    """Check (sequence, offset, length) tuples for gaps, overlaps and overflow; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, groups=16):
    lengths = sorted(Counter(histogram).elements(), reverse=True)
    placements = {}
    for entry in plan_packing(histogram, capacity, groups, 0.25):
        for index, rank in enumerate(
            range(entry.first_rank, entry.first_rank + entry.pieces)
        ):
            sequence_index, slot = divmod(index, entry.per_sequence)
            assert rank not in placements
            offset = entry.first_offset + slot * lengths[rank]
            placements[rank] = (
                entry.first_sequence + sequence_index,
                offset,
                lengths[rank],
            )
    assert len(placements) == len(lengths)
    return validate_and_count_sequences(placements.values(), capacity)


def get_placements(packed_df):
    return to_multiset(packed_df, "sequence_id", "offset", "length").elements()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 40)), st.integers(1, 30))
def test_plan_assigns_every_piece_exactly_once(histogram, groups):
    count_planned_sequences(histogram, 100, groups)


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    # Best-fit decreasing pairs the length-40 pieces and needs 700 sequences.
    assert count_planned_sequences({40: 600, 30: 1_200}, 100, groups=3) == 600


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 4_097)}
    plan = plan_packing(histogram, 4_096, 128, 1 / 3)
    assert sum(entry.pieces for entry in plan) == sum(histogram.values())
    assert len(plan) < 50_000


def test_edge_case_documents_round_trip_through_packing(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    packed_df = pack_pieces(
        split_into_pieces(docs_df, get_vocabulary_path("word_bpe_49k.json"), 1, 500),
        500,
    )
    pieces = to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert pieces == to_multiset(expected_pieces(EDGE_CASE_ROWS, 500))
    validate_and_count_sequences(get_placements(packed_df), 500)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_empty_corpus(spark):
    pieces_df = split_into_pieces(
        create_documents_df(spark, []), get_vocabulary_path("word_bpe_49k.json"), 1, 8
    )
    assert pack_pieces(pieces_df, 8).collect() == []


def test_packing_avoids_partition_skew_and_preserves_extra_columns(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    extra_columns = ["rank", "order", "row", "slice", "pieces", "offset"]
    pieces_df = spark.range(6_000).selectExpr(
        "7 AS length", *[f"id AS `{name}`" for name in extra_columns]
    )
    packed_df = pack_pieces(pieces_df, 22)
    assert validate_and_count_sequences(get_placements(packed_df), 22) == 2_000
    partition_sizes = (
        packed_df.groupBy(F.spark_partition_id()).agg(F.count("sequence_id")).collect()
    )
    assert max(size for _, size in partition_sizes) < 2_000
    assert to_multiset(packed_df, *extra_columns[:-1]) == to_multiset(
        pieces_df, *extra_columns[:-1]
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length int", [(0,), (None,), (9,), (8,)]), 8)


def test_sample_packing_is_near_optimal(spark, sample):
    packed_df = packed_sequences(spark, sample)
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4_096)
    ]
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == to_multiset(expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 4_096)
    assert (
        validate_and_count_sequences(get_placements(packed_df), 4_096)
        <= min_sequences + 1
    )
