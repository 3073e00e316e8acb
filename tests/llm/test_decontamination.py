from __future__ import annotations

import re

from quayflow.llm import positional_index
from quayflow.llm.decontamination import drop_contaminated, find_contamination
from quayflow.llm.expected_sql import BENCHMARK_OVERLAP
from quayflow.llm.positional_index import build_index, search
from quayflow.llm.queries import benchmark_overlap
from quayflow.runtime import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions),
    )


def test_contamination_matches_brute_force_on_dense_and_edge_case_input(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(positional_index, "ITEM_WORDS_PER_TASK", 50)
    rows = [
        *EDGE_CASE_ROWS,
        (9, "w0 " * 500),
        *[(100 + n, generate_text(n, n % 40, 3)) for n in range(120)],
    ]
    items = [
        *[(n, generate_text(-n, 3 + n, 3)) for n in range(1, 12)],
        *[
            (1, generate_text("again", 7, 3)),
            (20, None),
            (21, "?!"),
            (22, "w0 " * 40),
            (23, "ONE"),
        ],
        *[(None, "à zürich 東京"), (24, "été"), (25, LONG_TEXT[-60:] + " tail")],
        (26, "w1 unseen"),
    ]
    results = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), window=5
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    )


def test_proximity_search_allows_gaps_but_not_reordering_or_cross_document_matches(
    spark,
):
    texts = [
        "x a b c",
        "a x b c",
        "a a x b x c c",
        "a x x b x c",
        "b a c",
        "x a b",
        "c x",
    ]
    index_df = materialize(
        build_index(create_documents_df(spark, list(enumerate(texts)) * 12))
    )
    benchmark_df = create_benchmark_df(spark, [(1, "A, b; c")])

    def find_spans(slop):
        return set(
            to_multiset(
                search(index_df, benchmark_df, slop=slop), "doc_id", "start", "end"
            )
        )

    assert find_spans(0) == {(0, 1, 4)}
    assert find_spans(2) == {(0, 1, 4), (1, 0, 4), (2, 1, 6)}


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:7])
    benchmark_df = create_benchmark_df(spark, [(1, "one")])
    assert to_multiset(
        drop_contaminated(docs_df, create_benchmark_df(spark, []))
    ) == to_multiset(docs_df)
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        benchmark_overlap(spark, sample), sample, BENCHMARK_OVERLAP
    )
