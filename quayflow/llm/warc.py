"""Read and write WARC 1.1 archives with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm.batches import CHUNK_BYTES, Batches, rechunk_batches, map_batches
from quayflow.llm.corpus import repartition_if_small, null_to_empty
from quayflow.llm.task_files import (
    MANIFEST,
    create_file,
    repartition_by_file,
    open_file,
    qualify_path,
)
from quayflow.operators.joins import join_dimension, join_skewed
from quayflow.runtime import materialize
from quayflow.sources.files import Folder

SUFFIX = ".warc.gz"
# Standard WARC profile URI for revisit records with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 32 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"
_RECORD_FIELDS = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "page_id": "long",
    "url": "string",
    "payload": "binary",
    "damage": "string",
}


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or fails digest verification."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1_000_000_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page to a new ``folder`` and return the archive manifest.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` (ties broken by
    URL) is written as the response and the others as revisit records. Null IDs sort lowest, exact
    duplicates of a response remain responses, and a null URL is written as ``about:blank``. The
    writer rolls over to a new archive once the current one reaches ``archive_bytes``.
    """
    spark = pages.sparkSession
    payload = null_to_empty("html").cast("binary")
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = (
        repartition_if_small(pages)
        .select(
            F.col("page_id").cast("long"),
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
            payload.alias("payload"),
            F.unhex(F.sha2(payload, 256)).alias("content"),
        )
        .withColumn("record_id", record_id)
    )
    originals = materialize(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("original"),
            F.count("*"),
        )
        .where(F.count("*") > 1)
        .select("content", "original")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, qualify_path(spark, folder), archive_bytes, date
    )
    with_originals = join_dimension(records, originals, ["content"]).drop("content")
    manifest = map_batches(
        with_originals, write_partition, "file string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Stream the archives that the manifest lists, or all in ``folder`` if it has none.

    Returns per record its ``file`` and compressed ``offset``, ``record_type``, ``record_id``,
    ``refers_to`` (a record id), ``page_id``, ``url``, ``payload`` (null for revisits) and
    ``damage``. Lengths, gzip checksums and block and payload digests are verified. Damage fails
    the read if ``strict``; otherwise it gives a row that says what is wrong, and reading goes on
    with the next member unless the compression itself is broken. An archive with more or fewer
    records than its manifest lists is damaged too.
    """
    directory = Folder(spark, folder)
    if directory.contains(MANIFEST):
        files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "records")
    else:
        file_names = [name for name in directory.names() if name.endswith(SUFFIX)]
        files = spark.createDataFrame(
            pa.table({"file": pa.array(file_names, pa.string())})
        )
    read_partition = partial(_read_files, qualify_path(spark, folder), strict)
    return map_batches(
        repartition_by_file(files),
        read_partition,
        ", ".join(map(" ".join, _RECORD_FIELDS.items())),
    )


def resolve_revisits(records: DataFrame, *payload_columns: str) -> DataFrame:
    """Fill the ``payload_columns`` of each revisit from its response, and add ``response_page_id``.

    These columns are null if the referenced response is missing from ``records``.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("response_page_id"),
        *payload_columns,
    )
    responses = materialize(responses.dropDuplicates(["refers_to"]))
    revisits = records.where(is_revisit).drop(*payload_columns)
    resolved = join_skewed(revisits, responses, ["refers_to"], "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_files(
    folder: str, archive_bytes: int, date: str, batches: Batches
) -> Batches:
    pages = (
        page
        for chunk in rechunk_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    members = (
        zlib.compress(_serialize_record(page, date), 4, _GZIP_WBITS) for page in pages
    )
    for first_member in members:
        file_name, stream = create_file(folder, TaskContext.get().partitionId(), SUFFIX)
        num_records = num_bytes = 0
        with stream:
            for member in chain([first_member], members):
                num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                    member
                )
                if num_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "records": [num_records], "bytes": [num_bytes]}
        )


def _serialize_record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["record_id"] != page["record_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Block-Digest": _labelled_digest(block),
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


class _GzipMemberReader:
    """Lazily decompresses a stream, one gzip member at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._fetched = 0
        self._inflater = None

    def advance(self) -> int | None:
        """Skip to the next member and return its offset, or None at the end of the stream."""
        while self._inflater and self.read(_READ_BYTES):
            pass
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fetched - len(self._pending) if self._fetch() else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        parts = []
        while size > 0 and not self._inflater.eof:
            if not self._fetch():
                raise zlib.error("the archive ends inside a gzip member")
            parts.append(self._inflater.decompress(self._pending, size))
            size -= len(parts[-1])
            at_end = self._inflater.eof
            self._pending = (
                self._inflater.unused_data if at_end else self._inflater.unconsumed_tail
            )
        return b"".join(parts)

    def _fetch(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._fetched += len(self._pending)
        return bool(self._pending)


def scan_archive(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield an archive's records in order, holding only one in memory at a time."""
    reader, offset = _GzipMemberReader(stream), 0
    try:
        while (offset := reader.advance()) is not None:
            try:
                yield {"offset": offset, **_parse_record(reader)}
            except CorruptRecordError as exc:
                yield {"offset": offset, "damage": str(exc)}
    except zlib.error as exc:
        yield {"offset": offset, "damage": f"broken compression: {exc}"}


def _parse_record(reader: _GzipMemberReader) -> dict[str, Any]:
    buffer = reader.read(1024)
    while _BLANK_LINE not in buffer:
        if len(buffer) > _MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise CorruptRecordError("the header has no end")
        buffer += chunk
    header, _, body = buffer.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = _parse_int(fields.get("content-length"))
    if not version.startswith("WARC/") or length is None or not 0 <= length < 1 << 31:
        raise CorruptRecordError(
            "the header lacks its version or a usable Content-Length"
        )

    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")
    block = payload = body[:length]
    _verify_digest(fields.get("warc-block-digest"), block, "block")
    if fields.get("warc-type") == "revisit":
        payload = None
    else:
        if fields.get("content-type", "").startswith("application/http"):
            payload = block.partition(_BLANK_LINE)[2]
        _verify_digest(fields.get("warc-payload-digest"), payload, "payload")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -1 << 63 <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None


def _verify_digest(labelled_digest: str | None, data: bytes, part_name: str) -> None:
    """Verify ``data`` against a base32 or hex digest such as ``sha1:...``."""
    if labelled_digest is None:
        return
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(
            f"the {part_name} digest uses the unknown algorithm {algorithm}"
        )
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    if expected.rstrip("=") not in encoded_digests:
        raise CorruptRecordError(f"the {part_name} fails its digest")


def _read_files(folder: str, strict: bool, batches: Batches) -> Batches:
    schema = pa.schema(
        {name: dtype.replace("long", "int64") for name, dtype in _RECORD_FIELDS.items()}
    )
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_name = entry["file"]
        with open_file(folder, file_name) as stream:
            for records in _chunk_records(
                _verify_record_count(scan_archive(stream), entry.get("records"))
            ):
                for record in records:
                    if strict and "damage" in record:
                        raise CorruptRecordError(
                            f"{file_name} at {record['offset']}: {record['damage']}"
                        )
                    record["file"] = file_name
                yield pa.RecordBatch.from_pylist(records, schema)


def _verify_record_count(
    records: Iterable[dict[str, Any]], expected: int | None
) -> Iterator[dict[str, Any]]:
    """Yield ``records``, followed by an error record if their count differs from ``expected``.

    This detects truncation at a gzip member boundary, which checksums cannot catch.
    """
    count = 0
    for count, record in enumerate(records, 1):
        yield record
    if expected not in (None, count):
        yield {
            "offset": 0,
            "damage": f"{count} records where the manifest lists {expected}",
        }


def _chunk_records(records: Iterable[dict[str, Any]]) -> Iterator[list[dict[str, Any]]]:
    chunk, num_bytes = [], 0
    for record in records:
        chunk.append(record)
        num_bytes += len(record.get("payload") or b"") + 1024
        if num_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, num_bytes = [], 0
    yield chunk
