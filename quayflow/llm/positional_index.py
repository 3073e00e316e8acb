"""A positional inverted index of documents, with phrase and proximity search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The index
is partitioned by document into segments of a few megabytes, so even the most frequent term has
short posting lists and indexing needs no shuffle. It is a single table with two kinds of rows:

* one per segment and ``term``, with its ``occurrences`` and delta-encoded positions (``gaps``);
* one per segment with a null term, listing the segment's ``documents`` in order.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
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
    slice_by_weight,
    unpack,
)
from quayflow.llm.corpus import repartition_if_small, null_to_empty, row_key, texts
from quayflow.llm.words import ALPHANUMERIC, split_words
from quayflow.operators.joins import broadcast_if_small, join_dimension
from quayflow.runtime import materialize, add_package_to_worker_path

SEGMENT_BYTES = 8 * 1024 * 1024
ITEM_WORDS_PER_TASK = 250_000

_CANDIDATE_BATCH_SIZE = 1_000_000
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_SCHEMA = (
    "segment long, term string, occurrences long, gaps binary, "
    "documents array<struct<document long, doc_id long, row_key string, n_words long>>"
)
_MATCH_SCHEMA = "document long, doc_id long, item_id string, start long, end long"
_NO_MATCHES = pa.schema(
    {
        "document": "int64",
        "doc_id": "int64",
        "item_id": "string",
        "start": "int64",
        "end": "int64",
    }
).empty_table()


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word in ``docs``. Materialize the result before searching it.

    Every row gets a unique ``document`` number, including duplicate rows and rows that contain
    no words.
    """
    return map_batches(
        texts(repartition_if_small(docs), row_key()), _build_segments, _INDEX_SCHEMA
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``document`` number, ``doc_id``, ``row_key`` and ``n_words`` per indexed row."""
    return index.select(F.inline("documents"))


def search(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of any item (``item_id``, ``text``).

    A shorter item is treated as a single window, and an item with no words matches nothing. With
    ``slop``, the words must appear in order with at most that many intervening words in total; the
    shortest such match around each occurrence of the window's rarest word is used.

    Returns ``document``, ``doc_id``, ``item_id`` as a string, and the ``start`` and ``end`` word
    offsets of each match. Overlapping matches for the same item are merged.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and slop can't be negative."
        )
    lowercase_text = F.translate(
        null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    phrases = materialize(
        items.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("item_id").cast("string"),
            F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
    )
    words = phrases.select("item", F.size("words").alias("size"), F.posexplode("words"))
    words = words.toDF("item", "size", "offset", "term")
    terms = materialize(words.select("term").distinct())
    postings = materialize(
        join_dimension(index.drop("documents"), terms, ["term"], "left_semi")
    )

    anchor_postings = postings.join(
        broadcast_if_small(_select_anchor_terms(words, postings, window)), "term"
    )
    queries = join_dimension(
        anchor_postings.select("segment", "item").distinct(), phrases, ["item"], "inner"
    )
    # Salt large item sets across tasks, replicating the segment's posting lists per salt value.
    num_salts = max(math.ceil(words.count() / ITEM_WORDS_PER_TASK), 1)
    queries = queries.withColumn("lane", F.pmod(F.hash("item"), F.lit(num_salts)))
    doc_metadata = index.where("documents IS NOT NULL").select("segment", "documents")
    replicated_index = postings.unionByName(
        doc_metadata, allowMissingColumns=True
    ).select(
        F.col("segment").alias("of_segment"),
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("of_lane"),
        "term",
        "gaps",
        "documents",
    )
    add_package_to_worker_path(index.sparkSession)
    return (
        replicated_index.groupBy("of_segment", "of_lane")
        .cogroup(queries.groupBy("segment", "lane"))
        .applyInArrow(
            lambda segment_rows, segment_items: _search_segment(
                segment_rows, segment_items, window, slop
            ),
            _MATCH_SCHEMA,
        )
    )


def _build_segments(batches: Batches) -> Batches:
    for segment, chunk in assign_chunk_ids(
        rechunk_batches(batches, "text", SEGMENT_BYTES)
    ):
        yield from _build_segment_rows(segment, chunk)


def _build_segment_rows(segment: int, chunk: pa.RecordBatch) -> Batches:
    words = split_words(chunk["text"], ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(term_ids)
    offsets = lengths_to_offsets(counts)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    gaps = positions - np.roll(positions, 1)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    doc_metadata = {
        "document": segment << 16 | np.arange(len(chunk)),
        "doc_id": chunk["doc_id"],
        "row_key": chunk["row_key"],
        "n_words": np.diff(words.bounds),
    }
    documents = pa.ListArray.from_arrays(
        [0, len(chunk)], pa.record_batch(doc_metadata).to_struct_array()
    )
    postings = {
        "segment": pa.repeat(segment, len(counts)),
        "term": encoded.dictionary.cast(pa.string()),
        "occurrences": pa.array(counts),
        "gaps": pack(gaps, offsets),
        "documents": pa.nulls(len(counts), documents.type),
    }
    yield pa.record_batch(postings)
    null_row = {name: pa.nulls(1, column.type) for name, column in postings.items()}
    yield pa.record_batch(null_row | {"segment": [segment], "documents": documents})


def _select_anchor_terms(
    words: DataFrame, postings: DataFrame, window: int
) -> DataFrame:
    """Select each item's rarest term per window, so segments with none of them can be skipped."""
    frequencies = postings.groupBy("term").agg(F.sum("occurrences").alias("frequency"))
    window_spec = (
        Window.partitionBy("item").orderBy("offset").rowsBetween(0, window - 1)
    )
    rarest_term = F.min(F.struct("frequency", "term")).over(window_spec)
    return materialize(
        words.join(frequencies, "term", "left")
        .withColumn("rarest", rarest_term)
        .where(
            f"offset <= greatest(size - {window}, 0) AND rarest.frequency IS NOT NULL"
        )
        .select("item", "rarest.term")
        .distinct()
    )


class _Postings:
    """The posting lists of one segment, stored as a sorted array of (term, position) keys."""

    def __init__(self, gaps: pa.ChunkedArray):
        deltas, self._bounds = unpack(gaps, "<u4")
        self.counts = np.diff(self._bounds)
        prefix_sums = lengths_to_offsets(deltas)
        self._positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._bounds[:-1]], self.counts
        )
        keys = lengths_to_parent_indices(self.counts) << 32 | self._positions
        self._keys = np.concatenate([[-1 << 62], keys, [1 << 62]])

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next position (inclusive), or a large sentinel if there is none."""
        keys = self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)]
        return np.minimum(keys - (term_ids << 32), 1 << 31)

    def before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's previous position, or a large negative sentinel if there is none."""
        keys = self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions) - 1]
        return np.maximum(keys - (term_ids << 32), -1 << 31)

    def intersect(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Match rows of term ids, returning each match's row index and first and last positions."""
        frequency_order = np.argsort(self.counts[windows], axis=1, kind="stable")
        anchor_offsets = frequency_order[:, 0]
        anchor_terms = windows[np.arange(len(windows)), anchor_offsets]
        rows = lengths_to_parent_indices(self.counts[anchor_terms])
        anchor_positions = self._positions[
            concat_ranges(self._bounds[anchor_terms], self.counts[anchor_terms])
        ]
        for offsets in frequency_order.T[1:]:
            expected = anchor_positions + offsets[rows] - anchor_offsets[rows]
            actual = self.at_or_after(windows[rows, offsets[rows]], expected - slop)
            rows = rows[actual <= expected + slop]
            anchor_positions = anchor_positions[actual <= expected + slop]

        width = windows.shape[1]
        first = anchor_positions.copy()
        last = anchor_positions.copy()
        for offset, reverse_offset in zip(range(width), reversed(range(width))):
            after_anchor = anchor_offsets[rows] < offset
            before_anchor = anchor_offsets[rows] > reverse_offset
            last[after_anchor] = self.at_or_after(
                windows[rows[after_anchor], offset], last[after_anchor] + 1
            )
            first[before_anchor] = self.before(
                windows[rows[before_anchor], reverse_offset], first[before_anchor]
            )
        within_slop = last - first < width + slop
        return rows[within_slop], first[within_slop], last[within_slop]


def _iter_term_windows(
    term_ids: np.ndarray, item_lengths: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield (item index, term ids) rows per width, for windows with all terms in the segment."""
    starts = lengths_to_offsets(item_lengths)
    widths = np.minimum(item_lengths, window)
    for width in np.unique(widths):
        item_indices = np.flatnonzero(widths == width)
        window_counts = item_lengths[item_indices] - width + 1
        windows = term_ids[
            concat_ranges(starts[item_indices], window_counts)[:, None]
            + np.arange(width)
        ]
        rows = np.column_stack([np.repeat(item_indices, window_counts), windows])
        yield np.unique(rows[(windows >= 0).all(axis=1)], axis=0)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as rows of inclusive (first, last) positions."""
    spans = spans[np.argsort(spans[:, 0])]
    running_max_end = np.maximum.accumulate(spans[:, 1])
    is_new_span = spans[:, 0] > np.append(-1, running_max_end)[:-1]
    return np.column_stack(
        [spans[is_new_span, 0], running_max_end[np.roll(is_new_span, -1)]]
    )


def _search_segment(
    segment_rows: pa.Table, items: pa.Table, window: int, slop: int
) -> pa.Table:
    if not len(items):
        return _NO_MATCHES
    doc_metadata = segment_rows["documents"].drop_null()[0].values
    doc_offsets = lengths_to_offsets(doc_metadata.field("n_words").to_numpy())
    segment_rows = segment_rows.select(["term", "gaps"]).drop_null()
    postings = _Postings(segment_rows["gaps"])
    term_ids = pc.index_in(
        pc.list_flatten(items["words"]), segment_rows["term"].combine_chunks()
    )
    item_lengths = pc.list_value_length(items["words"]).to_numpy()

    # Store the item index in each position's upper 32 bits so spans of different items never merge.
    spans = np.empty((0, 2), np.int64)
    for rows in _iter_term_windows(
        term_ids.fill_null(-1).to_numpy(), item_lengths, window
    ):
        for batch_slice in slice_by_weight(
            postings.counts[rows[:, 1:]].min(axis=1), _CANDIDATE_BATCH_SIZE
        ):
            matched_rows, *endpoints = postings.intersect(rows[batch_slice, 1:], slop)
            new_spans = np.column_stack(endpoints)
            doc_indices = np.searchsorted(doc_offsets, new_spans, "right")
            new_spans += rows[batch_slice][matched_rows, :1] << 32
            spans = _merge_overlapping_spans(
                np.vstack([spans, new_spans[doc_indices[:, 0] == doc_indices[:, 1]]])
            )

    first, last = (spans & 0xFFFFFFFF).T
    doc_indices = np.searchsorted(doc_offsets, first, "right") - 1
    return pa.table(
        {
            "document": doc_metadata.field("document").take(doc_indices),
            "doc_id": doc_metadata.field("doc_id").take(doc_indices),
            "item_id": items["item_id"].take(spans[:, 0] >> 32),
            "start": first - doc_offsets[doc_indices],
            "end": last + 1 - doc_offsets[doc_indices],
        }
    )
