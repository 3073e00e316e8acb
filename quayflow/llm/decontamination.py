"""Detect and remove training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.corpus import filter_by_verdicts, materialize_bulk
from quayflow.llm.positional_index import build_index, get_indexed_documents, search


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs`` and measure each document's n-gram overlap with the ``benchmark`` items.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit`` (words covered by any match), the
    matched ``spans`` as word offsets, the distinct ``item_ids`` sorted as strings, and
    ``contaminated``. Documents with no words are never contaminated. Items with a null id count
    as matches but are omitted from ``item_ids``. See
    :func:`~quayflow.llm.positional_index.search` for ``window`` and ``slop``.
    """
    index = materialize_bulk(build_index(docs))
    matches = (
        search(index, benchmark, window, slop)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(matches, "document", "left")
        .select(
            "doc_id",
            "row_key",
            "n_words",
            F.coalesce(_span_union_length(F.col("spans")), F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.isnotnull("spans").alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`."""

    def classify(df: DataFrame) -> DataFrame:
        contamination = find_contamination(df, benchmark, window, slop)
        return contamination.select("row_key", (~F.col("contaminated")).alias("kept"))

    return filter_by_verdicts(docs, classify)


def _span_union_length(spans: Column) -> Column:
    """Return the total length covered by the sorted ``spans``, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        spans, F.expr("named_struct('words', 0L, 'reach', 0L)"), merge_span
    )["words"]
