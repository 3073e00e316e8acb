"""Queries that run each operator with its standard settings on the tables in a source directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Each query returns an audit table with counts and digests of the operator's output.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm.corpus import null_to_empty, read_table
from quayflow.llm.decontamination import find_contamination
from quayflow.llm.exact_dedup import find_copies
from quayflow.llm.jaccard_join import similar_groups
from quayflow.llm.packing import split_into_pieces, pack_pieces
from quayflow.llm.pseudonyms import KINDS, pseudonymize
from quayflow.llm.quality import fit_quality, score_quality
from quayflow.llm.secret_scan import find_secrets
from quayflow.llm.token_files import read_token_files, write_token_files
from quayflow.llm.tokens import get_vocabulary_path
from quayflow.llm.url_filter import classify_urls, mine_rules, extract_path
from quayflow.llm.warc import read_archives, resolve_revisits, write_archives
from quayflow.operators.joins import join_dimension
from quayflow.runtime import materialize, new_temp_path

SEQUENCE_TOKENS = 4096
LISTED_URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)
PLAIN_SECRET_KINDS = ("assign", "access", "hex")
PSEUDONYM_KEY_SETTING = "spark.quayflow.pseudonyms.secret"
# This key is public and provides no security. It only makes demo runs reproducible.
DEMO_KEY = "quayflow demonstration key"


def held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces that fit ``SEQUENCE_TOKENS`` and add a token ID checksum."""
    pieces = split_into_pieces(
        docs, get_vocabulary_path("word_bpe_49k.json"), 1, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    pieces = build_training_pieces(read_table(spark, source_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page URL using the listed rules, falling back to rules mined from labels.

    The last number in a URL path is the page's ``doc_id``. If that document is labelled toxic or
    low quality, its URL is used as a blocked example for rule mining.
    """
    pages = read_table(spark, source_dir, "pages")
    should_block = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = read_table(spark, source_dir, "labels").groupBy("doc_id")
    labels = materialize(labels.agg(F.bool_or(should_block).alias("blocked")))
    path_numbers = F.regexp_extract_all(
        extract_path(null_to_empty("url")), F.lit("[0-9]+"), 0
    )
    doc_id = F.try_element_at(path_numbers, F.lit(-1)).try_cast("long").alias("doc_id")
    examples = join_dimension(pages.select("url", doc_id), labels, ["doc_id"], "inner")
    listed_rules = spark.createDataFrame(pa.Table.from_pylist(list(LISTED_URL_RULES)))
    return classify_urls(pages, listed_rules, mine_rules(examples))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact text deduplication."""
    return find_copies(read_table(spark, source_dir, "documents")).drop("row_key")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the secrets in each document and list each full match as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return find_secrets(
        read_table(spark, source_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PLAIN_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that also occurs in the benchmark."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return metadata for each record."""
    archive_dir = new_temp_path(spark)
    write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    resolved = resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.select(
        *records.columns[:4], F.col("response_page_id").alias("refers_to")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return similar_groups(docs, width=4, threshold=0.85).drop("row_key")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality(
        docs, read_table(spark, source_dir, "labels").where(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def coded_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip all documents through Huffman-coded token files and return metadata for each."""
    token_dir = new_temp_path(spark)
    docs = read_table(spark, source_dir, "documents")
    write_token_files(
        docs, token_dir, get_vocabulary_path("byte_bpe_50k.json"), end_id=2
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements by kind.

    The key is read from the ``spark.quayflow.pseudonyms.secret`` session config. Always set it for
    real data, as the default is the public demo key.
    """

    def count_replacements(kind: str) -> Column:
        matches = F.filter("pseudonyms", lambda pseudonym: pseudonym["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    pseudonymized_docs = pseudonymize(read_table(spark, source_dir, "documents"), key)
    total = F.size("pseudonyms").cast("long").alias("n_replaced")
    return pseudonymized_docs.select(
        "doc_id", "text", total, *map(count_replacements, KINDS)
    )
