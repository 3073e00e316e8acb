"""Exact deduplication using a perfect hash index of previously seen texts.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Only digests
are shuffled, and duplicates are aggregated before the index lookup, so large duplicate groups do
not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.corpus import filter_by_verdicts, repartition_if_small, row_key, texts
from quayflow.llm.perfect_hash import build_shards, read_index_entries, lookup_digests
from quayflow.operators.joins import join_skewed_with_counts, join_dimension
from quayflow.operators.reports import union_by_name
from quayflow.runtime import materialize

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def index_history(history: DataFrame) -> DataFrame:
    """Build a persistable index that maps each distinct text in ``history`` to its smallest id.

    Rows with a null id are excluded because they cannot be referenced.
    """
    fingerprints = _compute_fingerprints(history)
    return _build_digest_index(fingerprints, fingerprints.count())


def find_incremental_duplicates(
    docs: DataFrame, history: DataFrame, index: DataFrame
) -> DataFrame:
    """Flag duplicates in new ``docs``, within the batch and against ``history`` and its ``index``.

    A text already in ``history`` is a duplicate, and its ``keep_id`` is the id of the canonical
    historical document. Matches are verified byte for byte against that document's text, so a
    stale index cannot cause false positives. Other texts are deduplicated within the batch. The
    schema matches :func:`find_copies`, with ``group_size`` counting only rows in ``docs``. A
    redelivered canonical document also counts as a duplicate.
    """
    return _classify_duplicates(
        docs, _compute_fingerprints(docs), history, index, is_winner=F.lit(False)
    )


def extend_index(index: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return ``index`` with the rows kept by :func:`find_incremental_duplicates` upserted.

    The index is rebuilt from its existing entries and ``dedup_results`` without reading any text.
    A kept row replaces a stale entry with the same digest. Rows with a null id are excluded.
    """
    retained = dedup_results.where("kept AND doc_id IS NOT NULL")
    updates = materialize(
        retained.selectExpr("unhex(text_sha256) AS digest", "doc_id AS winner_id")
    )
    entries = materialize(
        read_index_entries(index).join(updates, "digest", "left_anti").union(updates)
    )
    return build_shards(entries, entries.count())


def find_copies(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates in a full table, using the lower half of the id range as history.

    For each row, returns ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text), ``in_history`` and ``row_key``. Exactly one
    row per group is kept, even if rows are identical. Null ids sort last, and null text is treated
    as empty.
    """
    fingerprints = _compute_fingerprints(docs)
    row_count, min_id, max_id = fingerprints.agg(
        F.count("*"), F.min("doc_id"), F.max("doc_id")
    ).first()
    is_history = F.col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    index = materialize(_build_digest_index(fingerprints.where(is_history), row_count))
    is_winner = F.expr("doc_id <=> winner_id")
    return _classify_duplicates(
        docs, fingerprints, texts(docs).where(is_history), index, is_winner
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the rows selected by :func:`find_copies`."""
    return filter_by_verdicts(docs, find_copies)


def _normalise_text() -> Column:
    return (
        F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("normalised")
    )


def _digest(normalised: Column | str) -> Column:
    return F.unhex(F.sha2(normalised, 256)).alias("digest")


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_texts = texts(repartition_if_small(docs))
    return materialize(
        doc_texts.select("doc_id", row_key(), _digest(_normalise_text()), row_id)
    )


def _build_digest_index(fingerprints: DataFrame, max_entries: int) -> DataFrame:
    indexable = fingerprints.where("doc_id IS NOT NULL")
    return build_shards(
        indexable.groupBy("digest").agg(F.min("doc_id").alias("winner_id")), max_entries
    )


def _classify_duplicates(
    docs: DataFrame,
    fingerprints: DataFrame,
    history: DataFrame,
    index: DataFrame,
    is_winner: Column,
) -> DataFrame:
    """Flag duplicates in ``docs``. ``is_winner`` marks rows that are canonical in ``history``."""
    first_row = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "row_key", "serial")
    ).alias("first")
    digest_stats = materialize(
        fingerprints.groupBy("digest").agg(F.count("*").alias("rows"), first_row)
    )
    index_matches = lookup_digests(
        index, digest_stats.select("digest"), digest_stats.count()
    )
    groups = materialize(digest_stats.join(index_matches, "digest", "left"))
    joined = materialize(
        join_skewed_with_counts(fingerprints, groups, ["digest"], "rows")
    )

    candidates = joined.where(F.isnotnull("winner_id") & ~is_winner)
    mismatches = materialize(
        _find_mismatched_digests(docs, history, candidates).withColumn(
            "refuted", F.lit(True)
        )
    )
    canonical_id = F.when(F.isnull("refuted"), F.col("winner_id"))
    is_first = F.col("serial") == F.col("first.serial")
    return join_dimension(joined, mismatches, ["digest"]).select(
        "doc_id",
        F.coalesce(canonical_id, "first.doc_id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (is_first & (canonical_id.isNull() | is_winner)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        canonical_id.isNotNull().alias("in_history"),
        "row_key",
    )


def _find_mismatched_digests(
    docs: DataFrame, history: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the digests of candidates whose text does not match their canonical document."""
    candidates = materialize(candidates.select("row_key", "winner_id").distinct())
    candidate_texts = join_dimension(
        texts(docs, row_key()), candidates, ["row_key"], "inner"
    )
    history_texts = texts(history).withColumnRenamed("doc_id", "winner_id")
    canonical_ids = materialize(candidates.select("winner_id").distinct())
    canonical_texts = join_dimension(
        history_texts, canonical_ids, ["winner_id"], "left_semi"
    )
    tagged_dfs = (
        df.select(
            "winner_id", _normalise_text(), F.lit(df is canonical_texts).alias("stored")
        )
        for df in (candidate_texts, canonical_texts)
    )
    compared = (
        union_by_name(tagged_dfs)
        .groupBy("winner_id", "normalised")
        .agg(F.bool_or("stored").alias("met"))
    )
    return compared.where("NOT met").select(_digest("normalised"))
