from __future__ import annotations

import numpy as np
import pytest

from quayflow.llm import perfect_hash
from quayflow.llm.corpus import filter_by_verdicts
from quayflow.llm.exact_dedup import (
    drop_exact_duplicates,
    extend_index,
    find_copies,
    find_incremental_duplicates,
    index_history,
)
from quayflow.llm.expected_sql import EXACT_DUPLICATES
from quayflow.llm.perfect_hash import PerfectHash
from quayflow.llm.queries import exact_duplicates
from quayflow.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    to_multiset,
    create_documents_df,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [1, 2, 100, 50_000])
def test_hash_is_perfect_and_minimal(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (2 * size, 4), np.uint64)
    hash_function = PerfectHash.of(keys[:size])
    assert sorted(hash_function.slots(keys[:size])) == list(range(size))
    assert hash_function.slots(keys[size:]).max() < size
    assert len(hash_function.bits) < 4 * size + 500


def test_deduplicates_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b"),
        (21, "a \t\n\x0b\x0c\rb"),
        (22, "a b "),
        (23, "A b"),
    ]
    docs_df = create_documents_df(spark, rows)
    verdicts_df = find_copies(docs_df)
    singletons = [(n, n, 1, True) for n in (3, 4, 5, 7, 7, None, -8, 2**63 - 1, 22, 23)]
    assert to_multiset(verdicts_df, *RESULT_COLUMNS) == to_multiset(
        [
            *singletons,
            *[(1, 1, 2, True), (2, 1, 2, False)],
            *[(6, 6, 3, True), (6, 6, 3, False), (None, 6, 3, False)],
            *[(20, 20, 2, True), (21, 20, 2, False)],
        ]
    )
    deduplicated_df = filter_by_verdicts(docs_df, lambda _: verdicts_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(rows) - to_multiset(
        deduplicated_df, "doc_id", "text"
    ) == to_multiset(rows[n] for n in (1, 5, 9, -3))


def test_handles_empty_corpus(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_incremental_dedup_ignores_stale_index_entries(
    spark, no_broadcast, monkeypatch
):
    history = [
        (50, "kept"),
        (51, "kept"),
        (52, "edited since"),
        (53, "deleted"),
        (None, "no id"),
    ]
    index_df = materialize(index_history(create_documents_df(spark, history)))
    current_history_df = create_documents_df(spark, [(50, "kept"), (52, "other words")])
    texts = ["kept", "kept", "edited since", "deleted", "no id", "new", "new"]
    monkeypatch.setattr(perfect_hash, "KEYS_PER_TASK", 0.25)
    incoming_df = create_documents_df(spark, list(enumerate(texts)))
    assert to_multiset(
        find_incremental_duplicates(incoming_df, current_history_df, index_df),
        *RESULT_COLUMNS,
    ) == to_multiset(
        [
            *[(0, 50, 2, False), (1, 50, 2, False)],
            *[(n, n, 1, True) for n in (2, 3, 4)],
            *[(5, 5, 2, True), (6, 5, 2, False)],
        ]
    )


def test_extended_index_flags_redelivered_documents_as_duplicates(spark):
    index_df = materialize(
        index_history(create_documents_df(spark, [(1, "old"), (2, "deleted")]))
    )
    history = [(1, "old")]
    crawl = [(1, "old"), (3, "deleted"), (4, "new"), (5, "new"), (6, None)]
    incoming_df = create_documents_df(spark, crawl)
    verdicts_df = find_incremental_duplicates(
        incoming_df, create_documents_df(spark, history), index_df
    )
    assert to_multiset(verdicts_df.where("kept"), "doc_id") == to_multiset(
        [(3,), (4,), (6,)]
    )

    history += [(3, "deleted"), (4, "new"), (6, None)]
    index_df = materialize(extend_index(index_df, verdicts_df))
    replay_verdicts_df = find_incremental_duplicates(
        incoming_df, create_documents_df(spark, history), index_df
    )
    assert to_multiset(replay_verdicts_df, "keep_id", "kept") == to_multiset(
        (n, False) for n in (1, 3, 4, 4, 6)
    )


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(exact_duplicates(spark, sample), sample, EXACT_DUPLICATES)
