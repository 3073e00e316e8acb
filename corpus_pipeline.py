"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last is a row filter
that preserves all input columns, regardless of name. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayflow.llm.corpus import materialize_bulk, read_table
from quayflow.llm.decontamination import drop_contaminated
from quayflow.llm.exact_dedup import drop_exact_duplicates
from quayflow.llm.jaccard_join import drop_near_duplicates
from quayflow.llm.packing import pack_pieces
from quayflow.llm.quality import fit_quality, filter_by_quality_score
from quayflow.llm.queries import SEQUENCE_TOKENS, held_out, build_training_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return filter_by_quality_score(docs, fit_quality(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with no words are never linked and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each a position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_bulk(stage(spark, docs, sf_dir))
    return docs
