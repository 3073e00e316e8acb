from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest

from quayflow.llm.corpus import read_table
from quayflow.llm.queries import LISTED_URL_RULES, url_verdicts
from quayflow.llm.url_filter import classify_urls, mine_rules
from tests.llm.support import to_multiset, with_conflicting_columns
from tests.support import create_df

EXAMPLES_SCHEMA = "url string, blocked boolean"
WORDS = ["casino", "free", "news", "pills", "shop", "sport"]


def generate_examples():
    """Yield (words, blocked) pairs; those with "pills" or both "free" and "casino" are usually blocked."""
    rng = random.Random(5)
    for _ in range(400):
        words = sorted(rng.sample(WORDS, rng.randint(1, 3)))
        is_spam = "pills" in words or {"free", "casino"} <= set(words)
        yield words, rng.random() < (0.9 if is_spam else 0.05)


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        (f"file:///{'/'.join(words)}", blocked)
        for words, blocked in generate_examples()
    ]
    rows_with_nulls = [(None, True), ("file:///news", None)]
    return mine_rules(
        with_conflicting_columns(
            create_df(spark, EXAMPLES_SCHEMA, rows + rows_with_nulls)
        )
    )


def judge(spark, pages, mined_rules_df):
    rules = [tuple(rule.values()) for rule in LISTED_URL_RULES]
    rules += [
        ("tie.net", "/", "allow"),
        ("tie.net", "/", "block"),
        (None, None, "block"),
    ]
    listed_rules_df = create_df(
        spark, "host string, path string, verdict string", rules
    )
    return classify_urls(
        with_conflicting_columns(create_df(spark, "page_id long, url string", pages)),
        listed_rules_df,
        mined_rules_df,
    )


def assert_rules_match_brute_force(mined_rules_df, examples, *expected_itemsets):
    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in examples:
        for itemset in (
            x for size in (1, 2, 3) for x in combinations(sorted(words), size)
        ):
            total_counts[itemset] += 1
            blocked_counts[itemset] += is_blocked
    strong_itemsets = [
        x
        for x in total_counts
        if blocked_counts[x] >= 5 and blocked_counts[x] / total_counts[x] >= 0.7
    ]
    minimal_itemsets = [
        x
        for x in strong_itemsets
        if not any(set(other) < set(x) for other in strong_itemsets)
    ]
    assert set(expected_itemsets) <= set(minimal_itemsets)
    assert to_multiset(
        (*rule.tokens, rule.support, rule.confidence)
        for rule in mined_rules_df.collect()
    ) == to_multiset(
        (
            *[f"path:{word}" for word in x],
            blocked_counts[x],
            blocked_counts[x] / total_counts[x],
        )
        for x in minimal_itemsets
    )


def test_mined_rules_match_brute_force(mined):
    assert_rules_match_brute_force(
        mined, generate_examples(), ("pills",), ("casino", "free")
    )


def test_long_urls_count_toward_rule_support(spark):
    triple = ("big", "now", "win")
    examples = [
        *generate_examples(),
        *[(pair, False) for pair in combinations(triple, 2)] * 9,
        *[(triple, True)] * 3,
        *[([*triple, *WORDS], True)] * 2,
    ]
    rows = [(f"file:///{'/'.join(words)}", blocked) for words, blocked in examples]
    mined_rules_df = mine_rules(
        create_df(spark, EXAMPLES_SCHEMA, rows), basket_tokens=3
    )
    assert_rules_match_brute_force(mined_rules_df, examples, triple)


def test_longest_matching_listed_rule_takes_precedence(spark, mined):
    long_path = "/x" * 50_000 + "/pills"
    cases = {
        "http://WWW.Example.ORG/es/a?x#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/pills": ("example.org", "/ES/pills", "org/", "allow"),
        "http://noexample.org/es/": ("noexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=http://com/de/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "http://a.net/Free-casino": ("a.net", "/Free-casino", None, "block"),
        "http://free.net/casino": ("free.net", "/casino", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, None, "block"),
        "example.org/es/pills": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), (0, None), (0, None), (None, "://com/de/")]
    actual = to_multiset(
        judge(spark, pages, mined), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == to_multiset((page_id, *cases[url]) for page_id, url in pages)


def test_duplicate_long_urls_avoid_combinatorial_explosion(spark):
    url = "file:///" + "/".join(first + second for first in WORDS for second in WORDS)
    conflicting_rows = [
        (url.replace("///", "///?"), blocked) for blocked in (True, False)
    ]
    mined_rules_df = mine_rules(
        create_df(spark, EXAMPLES_SCHEMA, [(url, True), *conflicting_rows] * 50)
    )
    assert to_multiset(mined_rules_df, "support", "confidence") == to_multiset(
        [(50, 1.0)] * len(WORDS) ** 2
    )


def test_empty_tables(spark):
    assert (
        judge(spark, [], mine_rules(create_df(spark, EXAMPLES_SCHEMA, []))).collect()
        == []
    )


def test_sample_verdicts_match_listed_rules(spark, sample):
    rows_by_page_id = {
        row.page_id: row for row in url_verdicts(spark, sample).collect()
    }
    for page in read_table(spark, sample, "pages").collect():
        url_parts, row = urlsplit(page.url), rows_by_page_id.pop(page.page_id)
        matching_rules = {
            rule["host"] + rule["path"]: rule["verdict"]
            for rule in LISTED_URL_RULES
            if f".{url_parts.netloc}".endswith(f".{rule['host']}")
            and url_parts.path.startswith(rule["path"])
        }
        rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(rule, "block" if row.mined_rule else "allow")
        assert row[1:5] == (url_parts.netloc, url_parts.path, rule, verdict)
    assert not rows_by_page_id
