from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quayflow.llm.components import connected_components
from quayflow.llm.expected_sql import NEAR_DUPLICATE_GROUPS
from quayflow.llm.jaccard_join import similar_groups, find_similar_pairs
from quayflow.llm.prefixes import quantize_frequencies, compute_signatures
from quayflow.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.support import create_df


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(rows, width, threshold):
    shingles_by_doc = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    for (id_a, a), (id_b, b) in combinations(sorted(shingles_by_doc.items()), 2):
        if a and len(a & b) >= threshold * len(a | b):
            yield id_a, id_b, len(a & b), len(a | b)


def generate_near_duplicates():
    """Generate edited copies around the threshold, a sliding-window chain, and texts sharing boilerplate."""
    rng, texts = random.Random(3), []

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words[rng.randrange(3) :])

    for num_words, num_copies in [(40, 150), (64, 50), (9, 30), (3, 10)]:
        texts += [
            apply_random_edits(generate_text(num_words, num_words), rng.randrange(4))
            for _ in range(num_copies)
        ]
    chain_words = generate_text("drift", 200).split()
    texts += [" ".join(chain_words[n : n + 50]) for n in range(0, 150, 5)]
    texts += [
        f"{generate_text('boilerplate', 30)} {generate_text(n, n % 9)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(n, 100) for n in (20, 65, 80, 85, 100)], ids=str
)
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 300), 5_000] * 2:
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        frequencies = rng.choice(rng.choice([2, 40, 500, 5_000], 2), union_size)
        levels = quantize_frequencies(frequencies)
        # Worst case for prefix filtering: the sets differ only in their rarest tokens.
        diff_indices = np.argsort(levels, kind="stable")[
            : union_size - math.ceil(threshold * union_size)
        ]
        side = np.zeros(union_size, int)
        side[diff_indices] = 1 + (rng.random(len(diff_indices)) < rng.choice([0, 0.5]))
        signatures = [
            set(
                compute_signatures(
                    tokens[side != n], levels[side != n], int(sum(side != n)), threshold
                )
            )
            for n in (1, 2)
        ]
        assert signatures[0] & signatures[1]
        assert union_size < 100 or len(signatures[0]) < 20 * union_size


def test_single_frequent_prefix_token_does_not_produce_candidate_pair():
    tokens = np.sort(np.random.default_rng(2).integers(0, 2**64, 199, np.uint64))
    token_sets = [np.append(tokens[:1], tokens[start::2]) for start in (1, 2)]

    def has_shared_signature(frequency):
        levels = quantize_frequencies(np.full(100, frequency))
        return (
            np.intersect1d(
                *(
                    compute_signatures(x, levels, 100, Fraction(4, 5))
                    for x in token_sets
                )
            ).size
            > 0
        )

    assert (
        has_shared_signature(2)
        and not has_shared_signature(100)
        and not has_shared_signature(10_000)
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *[(199, n) for n in range(100, 200)]]
    roots_df = connected_components(create_df(spark, "a long, b long", edges))
    assert to_multiset(roots_df) == to_multiset(
        (n, n // 100 * 100) for n in [*range(1, 30), *range(101, 200)]
    )


def test_groups_match_brute_force_with_small_block_size(spark):
    rows = generate_near_duplicates()
    group_by_doc = {doc_id: doc_id for doc_id, _ in rows}
    for id_a, id_b, *_ in brute_force_similar_pairs(rows, 3, Fraction(4, 5)):
        low, high = sorted([group_by_doc[id_a], group_by_doc[id_b]])
        group_by_doc = {
            doc_id: low if group == high else group
            for doc_id, group in group_by_doc.items()
        }
    groups_df = similar_groups(
        create_documents_df(spark, rows), 3, 0.8, block_shingles=1_500
    )
    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == to_multiset(
        (doc_id, len(get_shingles(text, 3)), group_by_doc[doc_id])
        for doc_id, text in rows
    )


def test_pairs_match_brute_force(spark):
    rows = generate_near_duplicates()
    canonical_ids = {}
    exact_pairs = []
    for doc_id, text in rows:
        shingles = frozenset(get_shingles(text, 3))
        if canonical_ids.setdefault(shingles, doc_id) != doc_id:
            exact_pairs.append(
                (canonical_ids[shingles], doc_id, len(shingles), len(shingles))
            )
    similar_pairs = brute_force_similar_pairs(
        [rows[doc_id] for doc_id in canonical_ids.values()], 3, Fraction(4, 5)
    )
    actual = find_similar_pairs(
        create_documents_df(spark, rows), 3, 0.8, block_shingles=6_000
    ).collect()
    assert to_multiset((*sorted(row[:2]), *row[2:]) for row in actual) == to_multiset(
        [*exact_pairs, *similar_pairs]
    )


def test_groups_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "ONE"),
        (11, "one one"),
        (12, "x" * 50),
        (13, "x" * 49 + "y"),
    ]
    groups_df = similar_groups(create_documents_df(spark, rows))
    assert to_multiset(groups_df, "doc_id", "n_shingles") == to_multiset(
        (n, len(get_shingles(x, 5))) for n, x in rows
    )
    expected_kept = [
        (n, n, True) for n in (1, 2, 3, 4, 5, 6, 7, 7, None, -8, 11, 12, 13)
    ]
    expected_dropped = [
        (10, 4, False),
        (6, 6, False),
        (None, 6, False),
        (2**63 - 1, -8, False),
    ]
    assert to_multiset(groups_df, "doc_id", "component_id", "kept") == to_multiset(
        [*expected_kept, *expected_dropped]
    )


def test_handles_empty_corpus(spark):
    assert similar_groups(create_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        near_duplicate_groups(spark, sample), sample, NEAR_DUPLICATE_GROUPS
    )
