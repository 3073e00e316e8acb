"""Pseudonymization tests. All PII in this module is synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from quayflow.llm.corpus import read_table
from quayflow.llm.pseudonyms import feistel_permute, pseudonymize, depseudonymize
from quayflow.llm.queries import DEMO_KEY, pseudonymized_documents
from quayflow.runtime import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
)
from tests.support import create_df, get_query_plan

KEY = "made-up key"
PII_SAMPLES = {
    "Ann.lee+42@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "667-45-6789": "ssn",
    "192.0.2.1": "ip",
    "+1 (212) 555-0100": "phone",
    "212-555-0100": "phone",
    "+44 20 7946 0000": "phone",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "2024/02/29": "date",
    "29 February 2024": "date",
    "February 29, 2024": "date",
    "May 5, 1999": "date",
    "13/01/1900": "date",
    "31/12/2099": "date",
    "29/02/2024": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
}
NON_PII_TEXT = (
    "4111111111111112 GB83WEST12345698765432 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29 31.31.2020 "
    "version 2.0. a4111111111111111 1700000000004 +1 2 @example.com ann@localhost 12,345.67 "
    "31/04/2020 29/02/1900 13/13/2020 February 30, 2020 or 32 May 2020 or May 2020"
)


@pytest.fixture(scope="module")
def rows():
    texts = [f"See {value}." for value in PII_SAMPLES]
    texts += [NON_PII_TEXT, f"{LONG_TEXT} 😀 {', '.join(PII_SAMPLES)}"]
    return [*enumerate(texts, 100), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def rewritten(spark, rows):
    return materialize(pseudonymize(create_documents_df(spark, rows), KEY))


@pytest.fixture(scope="module")
def pseudonym(rewritten):
    rows_by_id = {row.doc_id: row for row in rewritten.collect()}
    for doc_id, kind in enumerate(PII_SAMPLES.values(), 100):
        assert [tuple(x) for x in rows_by_id[doc_id].pseudonyms] == [
            (kind, rows_by_id[doc_id].text[4:-1])
        ]
    return {
        value: rows_by_id[doc_id].text[4:-1]
        for doc_id, value in enumerate(PII_SAMPLES, 100)
    }


def test_feistel_network_is_a_keyed_permutation(spark):
    domain = list(product(range(3), range(7), range(1), range(10)))
    digits_df = create_df(spark, "digits array<long>", [(list(x),) for x in domain])
    permuted_cols = [
        feistel_permute(F.col("digits"), F.lit([3, 7, 1, 10]), F.lit(""), key, False)
        for key in "ab"
    ]
    outputs_a, outputs_b = zip(
        *digits_df.select(
            permuted_cols[0].alias("a"), permuted_cols[1].alias("b")
        ).collect()
    )
    assert sorted(map(tuple, outputs_a)) == sorted(map(tuple, outputs_b)) == domain
    assert sum(a == b for a, b in zip(outputs_a, outputs_b)) < 10


def test_pseudonyms_preserve_format_and_are_valid(pseudonym):
    def get_format_mask(value):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))

    for value, kind in PII_SAMPLES.items():
        replacement, normalized = pseudonym[value], re.sub("[ -]", "", pseudonym[value])
        assert replacement != value
        if kind == "date" and " " in value:
            assert datetime.strptime(
                replacement, "%B %d, %Y" if "," in value else "%d %B %Y"
            )
        else:
            assert (
                ipaddress.IPv4Address(replacement)
                if kind == "ip"
                else get_format_mask(replacement) == get_format_mask(value)
            )
        if kind == "card":
            doubled_digits = "".join(
                str(2 * int(digit)) for digit in normalized[-2::-2]
            )
            assert (
                sum(map(int, doubled_digits + normalized[::-2])) % 10 == 0
                and replacement[0] == value[0]
            )
        if kind == "iban":
            assert (
                int("".join(str(int(x, 36)) for x in normalized[4:] + normalized[:4]))
                % 97
                == 1
            )


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten, pseudonym):
    assert (
        pseudonym["4111 1111 1111 1111"].replace(" ", "")
        == pseudonym["4111111111111111"]
    )
    assert pseudonym["+1 (212) 555-0100"][-8:] == pseudonym["212-555-0100"][-8:]
    expected_date = datetime.strptime(pseudonym["29.02.2024"], "%d.%m.%Y").date()
    assert expected_date == date.fromisoformat(pseudonym["2024-02-29"])
    for date_format in ("%Y/%m/%d", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"):
        replacement = pseudonym[date(2024, 2, 29).strftime(date_format)]
        assert datetime.strptime(replacement, date_format).date() == expected_date
    combined_text = (
        rewritten.where(F.col("doc_id") == 101 + len(PII_SAMPLES)).first().text
    )
    assert combined_text == f"{LONG_TEXT} 😀 {', '.join(pseudonym.values())}"


def test_day_first_dates_remain_unambiguous(pseudonym):
    for value in ("13/01/1900", "31/12/2099", "29/02/2024"):
        assert datetime.strptime(pseudonym[value], "%d/%m/%Y").day > 12


def test_detects_pii_followed_by_other_numbers(spark, pseudonym):
    phone = "+44 20 7946 0000"
    date_text = "29 February 2024"
    iban = "BE68 5390 0754 7034"
    rows = [(1, f"{phone} 10115 Town, {phone} {date_text}, {iban} 1500 EUR")]
    pseudonymized_df = materialize(pseudonymize(create_documents_df(spark, rows), KEY))
    (row,) = pseudonymized_df.collect()
    assert [entry.kind for entry in row.pseudonyms] == [
        "phone",
        "phone",
        "date",
        "iban",
    ]
    phone = pseudonym[phone]
    date_text = pseudonym[date_text]
    iban = row.pseudonyms[-1].value
    assert row.text == f"{phone} 10115 Town, {phone} {date_text}, {iban} 1500 EUR"
    assert to_multiset(depseudonymize(pseudonymized_df, KEY)) == to_multiset(rows)


def test_non_pii_and_edge_case_documents_are_unchanged(rewritten):
    unchanged_rows = to_multiset(
        rewritten.where("size(pseudonyms) = 0"), "doc_id", "text"
    )
    assert unchanged_rows == to_multiset(
        [(100 + len(PII_SAMPLES), NON_PII_TEXT), *EDGE_CASE_ROWS]
    )


def test_depseudonymize_restores_original_text(rewritten, rows):
    assert to_multiset(depseudonymize(rewritten, KEY)) == to_multiset(rows)


def test_handles_empty_corpus_and_rejects_empty_key(spark):
    assert pseudonymize(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(create_documents_df(spark, []), "")


def test_pseudonymizes_sample_contact_data_without_python_udfs(spark, sample):
    result_df, docs_df = pseudonymized_documents(spark, sample), read_table(
        spark, sample, "documents"
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
    result_df = materialize(result_df)
    contact_pattern = r"[\w.]+@[\w.]+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    before, after = (
        {
            value
            for row in df.collect()
            for value in re.findall(contact_pattern, row.text)
        }
        for df in (docs_df, result_df)
    )
    assert len(before) == len(after) > 20 and not before & after
    assert to_multiset(depseudonymize(result_df, DEMO_KEY)) == to_multiset(
        docs_df, "doc_id", "text"
    )
