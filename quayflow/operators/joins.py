"""Skew-resistant dimension joins for inputs of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.runtime import estimate_size_bytes, materialize

# Applies to the compressed file size; the in-memory size is several times larger.
BROADCAST_BYTES = 16 * 1024 * 1024
ROWS_PER_TASK = 100_000


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast, based on its source file sizes."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise leave it to be shuffled."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int, *aggs: Column
) -> DataFrame:
    """Return every key with more than ``rows_per_task`` rows, with its ``_tasks`` and ``aggs``.

    ``_tasks`` is the number of tasks the key needs. The result is materialized to truncate lineage
    and provide a size estimate, and gets a broadcast hint only if it is small enough.
    """
    key_stats = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_tasks"), *aggs
    )
    return broadcast_if_small(materialize(key_stats.where("_tasks > 1")))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join fact ``rows`` to a ``dimension`` on the shared ``keys``, preserving column order.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The first two need a dimension
    with one row per key. A small dimension is broadcast. A large one is shuffled, and each hot key
    (including null) is salted to spread its fact rows across as many tasks as needed.
    """
    if is_broadcastable(dimension):
        joined = rows.join(F.broadcast(dimension), list(keys), how)
    else:
        joined = join_skewed(rows, dimension, keys, how, rows_per_task)
    fact_cols = rows.columns
    return joined.select(
        *fact_cols, *[name for name in joined.columns if name not in fact_cols]
    )


def join_skewed(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``rows`` to spread them across tasks."""
    hot_keys = find_hot_keys(rows, keys, rows_per_task)
    if hot_keys.isEmpty():
        return rows.join(dimension, list(keys), how)
    return _join_salted(rows, dimension, keys, how, hot_keys)


def join_skewed_with_counts(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_skewed`, but use precomputed counts to avoid scanning ``rows`` for hot keys.

    ``groups`` must be materialized, with the number of ``rows`` per key in ``count_column``.
    """
    num_tasks = F.ceil(F.col(count_column) / ROWS_PER_TASK).alias("_tasks")
    hot_keys = groups.where(F.col(count_column) > ROWS_PER_TASK).select(
        *keys, num_tasks
    )
    if hot_keys.isEmpty():
        return rows.join(groups, list(keys), how)
    return _join_salted(
        rows, groups, keys, how, broadcast_if_small(materialize(hot_keys))
    )


def _join_salted(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_tasks")
        )

    num_tasks = F.coalesce("_tasks", F.lit(1))
    # Salting by input partition is deterministic across retries and also spreads exact duplicates.
    salted = add_salt(
        rows.withColumn("_salt", F.spark_partition_id()), F.pmod("_salt", num_tasks)
    )
    replicated = add_salt(dimension, F.explode(F.sequence(F.lit(0), num_tasks - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _prepare_lookup(lookup: DataFrame, column: str) -> DataFrame:
    (lookup_column,) = lookup.columns
    return lookup.withColumnRenamed(lookup_column, column)


def filter_in_lookup(rows: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value appears in the single-column DataFrame ``lookup``."""
    return join_dimension(rows, _prepare_lookup(lookup, column), [column], "left_semi")


def filter_not_in_lookup(rows: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Return the rows :func:`filter_in_lookup` drops, including those with a null ``column``."""
    return join_dimension(rows, _prepare_lookup(lookup, column), [column], "left_anti")


def flag_in_lookup(
    rows: DataFrame, column: str, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true where ``column`` is in ``lookup`` and null otherwise."""
    flags = _prepare_lookup(lookup.distinct(), column).withColumn(
        flag_column, F.lit(True)
    )
    return join_dimension(rows, flags, [column])
