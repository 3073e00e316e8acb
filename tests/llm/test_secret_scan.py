"""All credentials in this module are fake test data."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayflow.llm.corpus import read_table
from quayflow.llm.queries import secret_findings
from quayflow.llm.secret_scan import (
    BASE58,
    BASE62,
    Scanner,
    find_secrets,
    has_bech32_check,
    redact_secrets,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
FRAGMENTS = "token ToKen=secretoken: passwd api_key APIKEY AKIA akia ABCD1234 İ 😀 ſecret = : ' \" x"


def brute_force_scan(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(alphabet[number // base**n % base] for n in reversed(range(width)))


def make_checksummed_token(prefix):
    body = "MadeUp" * 5
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(data + checksum), BASE58, 111)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(), " ", "\n", "0123456789abcdef"]),
        max_size=30,
    )
)
def test_prefiltered_scan_matches_brute_force(fragments):
    text = "".join(fragments)
    assert Scanner().scan(text) == brute_force_scan(text)
    assert Scanner(whole_matches=True).scan(text) == brute_force_scan(
        text, whole_matches=True
    )


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", make_checksummed_token("ghp_")),
        ("npm", make_checksummed_token("npm_")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    assert Scanner().scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert Scanner().scan(f"é {secret[:20]}7{secret[21:]}.") == []


def test_bech32_accepts_spec_test_vector():
    assert has_bech32_check("A12UEL5L") and not has_bech32_check("A12UEL5M")


def test_handles_edge_case_documents(spark):
    text_with_secret = f"{LONG_TEXT} token = '{'ab' * 16}' and passwd=short"
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (9, text_with_secret)])
    start = len(LONG_TEXT) + 10
    findings = [
        (row.doc_id, *map(tuple, row.spans)) for row in find_secrets(docs_df).collect()
    ]
    spans = [(kind, start, start + 32) for kind in ("assign", "hex")]
    assert to_multiset(findings) == to_multiset(
        [*[(doc_id,) for doc_id, _ in EDGE_CASE_ROWS], (9, *spans)]
    )
    redacted_row = (9, f"{LONG_TEXT} token = '<assign>' and passwd=short")
    assert to_multiset(redact_secrets(docs_df)) == to_multiset(
        [*[(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS], redacted_row]
    )


def test_empty_input_returns_no_findings(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_assignment_findings_start_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    rows = [
        (1, "😀 PassWord: 'made.up1'"),
        (2, f"token={'ab' * 16}"),
        (3, "AKIAMADEUP000TOKEN=made.up1"),
        (4, "password = made.up"),
        (5, None),
        (6, f"secret={make_checksummed_token('npm_')}"),
    ]
    expected_findings = [
        (1, 1, 0, 0, "assign:2:21", ""),
        (2, 1, 0, 1, "assign:0:38,hex:6:38", ""),
        (3, 1, 1, 0, "access:0:18,assign:13:27", ""),
        (4, 0, 0, 0, "", ""),
        (5, 0, 0, 0, "", ""),
        (6, 1, 0, 0, "assign:0:47", ",npm:7:47"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(secret_findings(spark, str(tmp_path))) == to_multiset(
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, *counts, base_spans, extra_spans in expected_findings
    )


def test_sample_matches_brute_force(spark, sample):
    expected = []
    for row in read_table(spark, sample, "documents").collect():
        spans = brute_force_scan(row.text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row.doc_id, *counts, digest, serialized_spans))
    assert any(row[-1] for row in expected)
    assert to_multiset(secret_findings(spark, sample)) == to_multiset(expected)
