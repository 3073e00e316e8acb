"""Build per-document word shingle sets using exact corpus-wide document frequencies.

The texts are read once. Each chunk of documents emits its distinct shingles as 64-bit hashes with
local counts, range-partitioned into buckets by hash. Each bucket sums the counts and returns only
the shingles that occur in multiple documents. Most shingles occur in just one, so the data retained
for the join is a fraction of the corpus.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.batches import (
    Batches,
    lengths_to_offsets,
    rechunk_batches,
    map_batches,
    assign_chunk_ids,
    lengths_to_parent_indices,
    pack,
    concat_ranges,
    flag_run_starts,
    mix64,
    unpack,
)
from quayflow.llm.corpus import (
    materialize_bulk,
    repartition_if_small,
    row_key,
    get_shuffle_partitions,
    texts,
)
from quayflow.llm.prefixes import quantize_frequencies, compute_signatures
from quayflow.llm.words import NON_WHITESPACE, split_words

TEXT_BYTES_PER_BUCKET = 6 * 1024 * 1024

# An entry packs a hash with its document's index in the chunk. The top 16 bits of each hash are
# stored separately in ``tops``, which is sorted and so compresses well. ``weights`` holds local
# counts in requests and frequency levels in responses. One message per chunk has a ``roster`` of
# document metadata instead, plus the entries for each shingle's documents after the first.
_MESSAGE_SCHEMA = (
    "bucket long, chunk long, tops binary, entries binary, weights binary, "
    "roster array<struct<doc_id long, row_key string, n_shingles long>>"
)
_SHINGLE_SET_SCHEMA = (
    "node long, doc_id long, row_key string, n_shingles long, n_shared long, "
    "shared binary, identity binary, signatures array<long>"
)


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize a table with a ``node`` id, ``doc_id``, ``row_key`` and ``n_shingles`` per row.

    Rows with enough shared shingles to possibly reach ``threshold`` with another document also have
    those ``n_shared`` hashes in ``shared``, and their prefix ``signatures``. Rows with identical
    shingle sets have the same ``identity``.
    """
    text_bytes = texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), 2 * get_shuffle_partitions(docs)
    )
    # Sort so that a retried task produces identical chunks.
    sorted_df = texts(repartition_if_small(docs), row_key()).sortWithinPartitions(
        "row_key"
    )
    return materialize_bulk(
        map_batches(
            sorted_df, partial(_partition_shingles, width, buckets), _MESSAGE_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda messages: _compute_bucket_frequencies(messages), _MESSAGE_SCHEMA
        )
        .groupBy("chunk")
        .applyInArrow(
            lambda messages: _assemble_sets(messages, threshold), _SHINGLE_SET_SCHEMA
        )
    )


def hash_shingles(documents: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash and then document.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(documents, NON_WHITESPACE)
    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    # Zero-pad short texts to the shingle width.
    starts = lengths_to_offsets(np.maximum(n_words, width))
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[concat_ranges(starts[:-1], n_words)] = words.hashes()
    hashes = word_hashes[: starts[-1]]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes[offset : offset + starts[-1]]
    hashes = hashes[concat_ranges(starts[:-1], n_shingles)]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = lengths_to_parent_indices(n_shingles).astype("<u2")[order]
    distinct_mask = flag_run_starts(hashes, doc_indices)
    return hashes[distinct_mask], doc_indices[distinct_mask]


def _pack_shingles(
    hashes: np.ndarray, doc_indices: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    high_bits = (hashes >> 48).astype("<u2")
    entries = hashes << 16 | doc_indices
    return {"tops": pack(high_bits, offsets), "entries": pack(entries, offsets)}


def _unpack_shingles(messages: pa.Table) -> tuple[np.ndarray, ...]:
    (high_bits, _), (entries, offsets) = unpack(messages["tops"], "<u2"), unpack(
        messages["entries"], "<u8"
    )
    return (
        high_bits.astype(np.uint64) << 48 | entries >> 16,
        entries.astype("<u2"),
        offsets,
    )


def _partition_shingles(width: int, buckets: int, batches: Batches) -> Batches:
    for chunk_id, chunk in assign_chunk_ids(rechunk_batches(batches, "text")):
        hashes, doc_indices = hash_shingles(chunk["text"], width)
        n_shingles = pa.array(np.bincount(doc_indices, minlength=len(chunk)))
        documents = chunk.select(["doc_id", "row_key"]).append_column(
            "n_shingles", n_shingles
        )
        doc_metadata = pa.ListArray.from_arrays(
            [0, len(chunk)], documents.to_struct_array()
        )
        is_first = flag_run_starts(hashes)
        counts = np.diff(np.flatnonzero(is_first), append=len(hashes)).astype("<u2")
        bucket_ids = ((hashes[is_first] >> 32) * buckets >> 32).view(np.int64)
        offsets = np.append(
            np.flatnonzero(flag_run_starts(bucket_ids)), len(bucket_ids)
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[offsets[:-1]],
                "chunk": pa.repeat(chunk_id, len(offsets) - 1),
                **_pack_shingles(hashes[is_first], doc_indices[is_first], offsets),
                "weights": pack(counts, offsets),
                "roster": pa.nulls(len(offsets) - 1, doc_metadata.type),
            }
        )
        yield pa.record_batch(
            {
                "bucket": [xxhash.xxh32_intdigest(str(chunk_id)) % buckets],
                "chunk": [chunk_id],
                **_pack_shingles(
                    hashes[~is_first],
                    doc_indices[~is_first],
                    lengths_to_offsets([(~is_first).sum()]),
                ),
                "weights": [b""],
                "roster": doc_metadata,
            }
        )


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split messages into those with document metadata (``roster``) and those without."""
    return messages.filter(messages["roster"].is_valid()), messages.filter(
        messages["roster"].is_null()
    )


def _compute_bucket_frequencies(messages: pa.Table) -> pa.Table:
    metadata, requests = _split_messages(messages)
    hashes, doc_indices, request_offsets = _unpack_shingles(requests)
    _, shingle_indices = np.unique(hashes, return_inverse=True)
    frequencies = np.bincount(shingle_indices, unpack(requests["weights"], "<u2")[0])[
        shingle_indices
    ]
    is_shared = frequencies > 1
    offsets = lengths_to_offsets(is_shared)[request_offsets]
    responses = {
        "bucket": requests["bucket"],
        "chunk": requests["chunk"],
        **_pack_shingles(hashes[is_shared], doc_indices[is_shared], offsets),
        "weights": pack(quantize_frequencies(frequencies[is_shared]), offsets),
        "roster": requests["roster"],
    }
    return pa.concat_tables(
        [metadata, pa.table(responses, metadata.schema).filter(np.diff(offsets) > 0)]
    )


def _assemble_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    metadata, responses = _split_messages(messages)
    documents = metadata["roster"][0].values
    hashes, doc_indices, levels = _collect_shared_shingles(metadata, responses)
    n_shingles = documents.field("n_shingles").to_numpy()
    n_shared = np.bincount(doc_indices, minlength=len(documents))
    offsets = lengths_to_offsets(n_shared)
    is_candidate = (n_shingles > 0) & (
        n_shared * threshold.denominator >= n_shingles * threshold.numerator
    )

    shared, identities, signatures = ([None] * len(documents) for _ in range(3))
    for i in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[i], offsets[i + 1])
        shared[i] = hashes[doc_slice].tobytes()
        signatures[i] = compute_signatures(
            hashes[doc_slice], levels[doc_slice], int(n_shingles[i]), threshold
        )
        if n_shared[i] == n_shingles[i]:
            identities[i] = xxhash.xxh3_128_digest(shared[i])
    return pa.table(
        {
            "node": metadata["chunk"][0].as_py() << 16 | np.arange(len(documents)),
            "doc_id": documents.field("doc_id"),
            "row_key": documents.field("row_key"),
            "n_shingles": n_shingles,
            "n_shared": n_shared,
            "shared": pa.array(shared, pa.binary()),
            "identity": pa.array(identities, pa.binary()),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )


def _collect_shared_shingles(
    metadata: pa.Table, responses: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the hashes, document indices and frequency levels of a chunk's shared shingles.

    The result is sorted by document and then by hash.
    """
    (first_hashes, first_docs, _), (extra_hashes, extra_docs, _) = _unpack_shingles(
        responses
    ), _unpack_shingles(metadata)
    levels = unpack(responses["weights"], "u1")[0]
    hash_order = np.argsort(first_hashes)
    levels = np.append(
        levels,
        levels[hash_order[np.searchsorted(first_hashes[hash_order], extra_hashes)]],
    )
    hashes = np.append(first_hashes, extra_hashes)
    doc_indices = np.append(first_docs, extra_docs)
    order = np.lexsort((hashes, doc_indices))
    return hashes[order], doc_indices[order], levels[order]
