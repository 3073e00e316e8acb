"""Helpers for reading documents and filtering them by an operator's keep/drop decisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.joins import join_dimension
from quayflow.operators.latest import get_latest_per_key
from quayflow.runtime import (
    default_settings,
    estimate_size_bytes,
    materialize,
    materialize_with_cleanup,
)

# Spark's minimum file split size. Inputs with less than this per core leave some cores idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``source`` directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small to produce one input split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(column: str) -> Column:
    """Cast ``column`` to string and replace nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null key from a row's id and text hash. Only duplicate rows share a key."""
    parts = F.col("doc_id").cast("long"), F.hex(F.xxhash64(null_to_empty("text")))
    return F.concat_ws(":", *parts).alias("row_key")


def texts(docs: DataFrame, *cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any additional expressions in ``cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text"), *cols
    )


def materialize_bulk(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame with zstd compression and clean up its shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, "zstd")


def filter_by_verdicts(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` using ``classify``, which returns ``row_key`` and ``kept`` for each row.

    If only one of several rows with the same key is kept, the one with the greatest JSON
    representation is chosen. Text is shuffled only if the set of dropped keys is too large to
    broadcast. Only that set is retained; tables materialized by ``classify`` are cleaned up.
    """

    def find_dropped_keys() -> DataFrame:
        keep_flags = F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias(
            "all_stay"
        )
        return classify(docs).groupBy("row_key").agg(*keep_flags).where("NOT all_stay")

    dropped_keys = materialize_with_cleanup(docs.sparkSession, find_dropped_keys)
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    result = join_dimension(keyed_docs, dropped_keys, ["row_key"], "left_anti").select(
        "row"
    )
    duplicate_keys = dropped_keys.where("one_stays")
    if not duplicate_keys.isEmpty():
        duplicates = join_dimension(
            keyed_docs, duplicate_keys, ["row_key"], "left_semi"
        )
        with_json = duplicates.withColumn("spelling", F.to_json("row"))
        result = result.union(
            get_latest_per_key(with_json, ["row_key"], ["spelling"]).select("row")
        )
    return result.select("row.*")
