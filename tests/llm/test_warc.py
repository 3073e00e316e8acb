from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from quayflow.llm.expected_sql import ARCHIVED_PAGES
from quayflow.llm.queries import archived_pages
from quayflow.llm.warc import (
    read_archives,
    resolve_revisits,
    scan_archive,
    write_archives,
)
from tests.llm.support import (
    LONG_TEXT,
    assert_matches_corpus_sql,
    to_multiset,
    with_conflicting_columns,
)
from tests.support import create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block, length=None, digested=None, payload=None):
    """Build a gzipped WARC record as a third-party tool might write it.

    The optional arguments override the content length and digest inputs to simulate corruption.
    """
    header_lines = [
        "WARC/1.0",
        "warc-type: resource",
        "WARC-Target-URI:",
        "\thttp://folded.example/",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(digested or block).hexdigest()}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload or block).hexdigest()}",
        f"Content-Length: {length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcast):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html_bodies = [
        None,
        "",
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        warc_like_html,
        LONG_TEXT,
    ]
    pages = [(n, f"http://a.example/{n}", html) for n, html in enumerate(html_bodies)]
    pages += [
        pages[4],
        (None, None, large_html),
        (9, "http://a.example/\r\nWARC-Type: x", ""),
    ]
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages))
    manifest = write_archives(pages_df, str(tmp_path), archive_bytes=600).collect()
    assert sum(entry.records for entry in manifest) == len(pages)
    assert max(entry.records for entry in manifest) == 2

    records = resolve_revisits(read_archives(spark, str(tmp_path)), "payload").collect()
    assert to_multiset(
        (x.page_id, x.payload.decode(), x.response_page_id) for x in records
    ) == to_multiset(
        (page_id, html or "", 4 if page_id in (2, 3, None) else None)
        for page_id, _, html in pages
    )
    assert {"about:blank", "http://a.example/%0D%0AWARC-Type:%20x"} < {
        x.url for x in records
    }
    for record in records:
        decompressed = gzip.decompress(
            (tmp_path / record.file).read_bytes()[record.offset :]
        )
        assert decompressed.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )


def test_empty_input_writes_empty_manifest_and_orphan_files_are_ignored(
    spark, tmp_path
):
    assert write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(member(b"orphan"))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_scan_parses_gzip_members_of_any_size():
    blocks = [random.Random(n).randbytes(n) for n in (0, 1, 700, 32_768, 300_000)] + [
        bytes(10**6)
    ]
    records = list(scan_archive(io.BytesIO(b"".join(map(member, blocks)))))
    assert [record["payload"] for record in records] == blocks
    assert records[0]["url"] == "http://folded.example/"


# All of these records are deliberately corrupted.
@pytest.mark.parametrize(
    "damaged, complaint, recovers",
    [
        (member(b"body", length=3), "Content-Length", True),
        (member(b"body", length=5), "Content-Length", True),
        (member(b"body", digested=b"other"), "block fails", True),
        (member(b"body", payload=b"other"), "payload fails", True),
        (gzip.compress(b"no header"), "no end", True),
        (member(b"body")[:-8] + bytes(8), "compression", False),
    ],
    ids=["short", "long", "block", "payload", "header", "gzip checksum"],
)
def test_scan_reports_corruption_reason(damaged, complaint, recovers):
    corrupt_record, *remaining_records = scan_archive(
        io.BytesIO(damaged + member(b"next"))
    )
    assert complaint in corrupt_record["damage"]
    assert [record["payload"] for record in remaining_records] == [b"next"] * recovers


def test_truncated_external_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut off")[:-20])
    with pytest.raises(Exception, match="ends inside"):
        read_archives(spark, str(tmp_path)).collect()
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    validity_df = permissive_df.selectExpr("payload", "isnull(damage)")
    assert to_multiset(validity_df) == to_multiset([(b"whole", True), (None, False)])


def test_detects_truncation_at_member_boundary(spark, tmp_path):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, "http://a.example/", "page") for n in range(100)]
    )
    write_archives(pages_df, str(tmp_path))
    last_record = (
        read_archives(spark, str(tmp_path)).orderBy("offset", ascending=False).first()
    )
    # Deliberately truncate the archive just before its last record.
    (tmp_path / last_record.file).write_bytes(
        (tmp_path / last_record.file).read_bytes()[: last_record.offset]
    )
    with pytest.raises(Exception, match="manifest lists"):
        read_archives(spark, str(tmp_path)).collect()
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert to_multiset(permissive_df.selectExpr("isnull(damage)")) == {
        (True,): 99,
        (False,): 1,
    }


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(archived_pages(spark, sample), sample, ARCHIVED_PAGES)
