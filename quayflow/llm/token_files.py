"""Read and write Huffman-coded files of token ids, sorted by ascending ``doc_id``.

A folder holds the files and a Parquet manifest, which records each file's document range and
``start``, its global token offset. All integers are little-endian::

    file   "QHUF", ids per block (u32), vocabulary size (u32), each id's code length (u8), frames
    frame  documents (u32), blocks (u32), bytes of codes (u64), CRC-32 of the rest (u32),
           per document: doc_id (i64), doc_id validity flag (u8), number of ids (i64),
           per block: the bit offset of its first code (u64),
           the codes, most significant bit first

All files share one Huffman code, built from corpus-wide token counts. Each block can be decoded
independently from its checkpoint.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayflow.llm.batches import (
    Batches,
    lengths_to_offsets,
    rechunk_batches,
    map_batches,
    pack,
)
from quayflow.llm.corpus import materialize_bulk, texts
from quayflow.llm.huffman import HuffmanCode, compute_code_lengths
from quayflow.llm.task_files import (
    MANIFEST,
    create_file,
    repartition_by_file,
    open_file,
    qualify_path,
)
from quayflow.llm.tokens import ID_TYPE, tokenize_compactly, unpack_ids

_MAGIC = b"QHUF"
_FILE_HEADER = struct.Struct("<4sII")
_FRAME_HEADER = struct.Struct("<IIQI")
# About a million 16-bit ids. Encoding a frame allocates several 64-bit values per id.
_FRAME_BYTES = 2 * 1024 * 1024
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FILE_STAT_COLUMNS = ("place", "first_doc_id", "last_doc_id", "n_docs", "n_tokens")
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_FILE_STAT_COLUMNS, pa.int64())}
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
) -> DataFrame:
    """Tokenize ``docs``, write their token ids to the new ``folder``, and return its manifest.

    Each document ends with ``end_id``, which is the only token for a null or empty text. Rows with
    a null ``doc_id`` sort first, ties on ``doc_id`` are broken by a hash of the text, and duplicate
    rows are preserved. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    sorted_df = texts(docs).orderBy("doc_id", F.xxhash64("text"))
    # Consecutive within a sorted partition and ascending across them, so the order is recoverable.
    row_id = F.monotonically_increasing_id()
    tokens = tokenize_compactly(sorted_df, vocabulary, end_id)
    tokens = materialize_bulk(tokens.withColumn("place", row_id))
    lengths = compute_code_lengths(_count_ids(tokens), max_bits)
    write_partition = partial(
        _write_files, qualify_path(spark, folder), lengths, block_ids
    )
    # This unpartitioned window holds only one row per file.
    running_total = F.sum("n_tokens").over(Window.orderBy("place"))
    files = map_batches(tokens, write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    manifest = files.withColumn("start", running_total - F.col("n_tokens")).drop(
        "place"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start`` (token offset), ``n_tokens`` and packed ``ids``.

    ``between`` restricts the read to an inclusive ``doc_id`` range. Only the overlapping files are
    then opened, and only the overlapping blocks decoded. A corrupt or truncated file fails the
    read.
    """
    files = spark.read.parquet(f"{folder}/{MANIFEST}")
    if between:
        within_upper_bound = F.isnull("first_doc_id") | (
            F.col("first_doc_id") <= between[1]
        )
        files = files.where(within_upper_bound & (F.col("last_doc_id") >= between[0]))
    files = repartition_by_file(files)
    read_partition = partial(_read_files, qualify_path(spark, folder), between)
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """Count each token id in the corpus. The collected result is bounded by the vocabulary size."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for chunk in rechunk_batches(batches, "ids"):
            counts = np.bincount(unpack_ids(chunk)[0], minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = map_batches(
        tokens.select("ids", "id_bytes"), count_partition, "id long, uses long"
    )
    total_counts = (
        partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    ids = total_counts["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = total_counts["uses"].to_numpy()
    return counts


def _iter_contiguous_chunks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield chunks of consecutive documents, each with the first row id (``place``) of its run."""
    run_start = expected_row_id = None
    for chunk in rechunk_batches(batches, "ids", _FRAME_BYTES):
        row_ids = chunk["place"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(row_ids) != 1) + 1, len(row_ids)]
        ):
            if row_ids[start] != expected_row_id:
                run_start = int(row_ids[start])
            expected_row_id = row_ids[end - 1] + 1
            yield run_start, chunk[start:end]


def _write_files(
    folder: str, lengths: np.ndarray, block_ids: int, batches: Batches
) -> Batches:
    code = HuffmanCode(lengths)
    for run_start, run in groupby(_iter_contiguous_chunks(batches), itemgetter(0)):
        name, stream = create_file(folder, run_start, ".qhuf")
        doc_id_bounds, n_docs, n_tokens = [], 0, 0
        with stream:
            stream.write(
                _FILE_HEADER.pack(_MAGIC, block_ids, len(lengths)) + lengths.tobytes()
            )
            for _, chunk in run:
                ids, offsets = unpack_ids(chunk)
                stream.write(
                    _encode_frame(
                        chunk["doc_id"], offsets, *code.encode(ids, block_ids)
                    )
                )
                doc_id_bounds += [
                    chunk["doc_id"][0].as_py(),
                    chunk["doc_id"][-1].as_py(),
                ]
                n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(ids)
        entry = name, run_start, doc_id_bounds[0], doc_id_bounds[-1], n_docs, n_tokens
        yield pa.record_batch([[value] for value in entry], _MANIFEST_SCHEMA)


def _encode_frame(
    doc_ids: pa.Array, offsets: np.ndarray, bits: bytes, checkpoints: np.ndarray
) -> bytes:
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0)
    documents["has_id"] = doc_ids.is_valid()
    documents["n_tokens"] = np.diff(offsets)
    body = documents.tobytes() + checkpoints.astype("<u8").tobytes() + bits
    return (
        _FRAME_HEADER.pack(
            len(documents), len(checkpoints), len(bits), zlib.crc32(body)
        )
        + body
    )


def _read_files(
    folder: str, between: tuple[int, int] | None, batches: Batches
) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        with open_file(folder, entry["file"]) as stream:
            for documents, decode in _iter_frames(stream, entry["file"]):
                all_offsets = lengths_to_offsets(documents["n_tokens"])
                if len(indices := _select_document_indices(documents, between)):
                    selected, offsets = (
                        documents[indices],
                        all_offsets[indices[0] : indices[-1] + 2],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                selected["doc_id"].copy(), mask=~selected["has_id"]
                            ),
                            "start": start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": pack(
                                decode(offsets[0], offsets[-1]), offsets - offsets[0]
                            ),
                        }
                    )
                start += all_offsets[-1]
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} is damaged: it lacks ids that the manifest lists."
            )


def _select_document_indices(
    documents: np.ndarray, between: tuple[int, int] | None
) -> np.ndarray:
    """Return the indices of the documents in range, which are contiguous as a frame is sorted."""
    if not between:
        return np.arange(len(documents))
    doc_ids = documents["doc_id"]
    return np.flatnonzero(
        documents["has_id"] & (doc_ids >= between[0]) & (doc_ids <= between[1])
    )


def _decode(
    code: HuffmanCode,
    bits: bytes,
    checkpoints: np.ndarray,
    block_ids: int,
    start: int,
    end: int,
) -> np.ndarray:
    blocks = code.decode(
        bits, checkpoints[start // block_ids : -(-end // block_ids)], block_ids
    )
    return blocks.astype(ID_TYPE, order="C").ravel()[start % block_ids :][: end - start]


def _iter_frames(
    stream: pa.NativeFile, name: str
) -> Iterator[tuple[np.ndarray, Callable]]:
    """Yield each frame's document metadata and a function that decodes a slice of its token ids."""
    magic, block_ids, vocabulary_size = _FILE_HEADER.unpack(
        stream.read(_FILE_HEADER.size)
    )
    if magic != _MAGIC:
        raise ValueError(f"{name} is not a token file.")
    code = HuffmanCode(np.frombuffer(stream.read(vocabulary_size), np.uint8))
    while header := stream.read(_FRAME_HEADER.size):
        n_docs, n_blocks, n_bytes, checksum = _FRAME_HEADER.unpack(header)
        body = stream.read(n_docs * _DOCUMENT_DTYPE.itemsize + n_blocks * 8 + n_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"{name} is damaged: a frame fails its checksum.")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs)
        checkpoints = np.frombuffer(body, "<u8", n_blocks, documents.nbytes)
        yield documents, partial(_decode, code, body[-n_bytes:], checkpoints, block_ids)
