"""Storage-independent merge (upsert) logic for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.operators.joins import join_null_safe


class MergeSourceError(ValueError):
    """Raised when null or duplicate source keys would make a merge nondeterministic."""


def count_key_violations(keys: Sequence[str]) -> list[Column]:
    """Return ``null_keys`` and ``duplicate_keys`` aggregates over a per-key ``count`` column.

    ``null_keys`` counts rows with a null in any key column. ``duplicate_keys`` counts non-null
    keys that occur more than once, not the number of extra rows.
    """
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    return [
        F.expr(f"coalesce(sum(count) FILTER (WHERE {has_null_key}), 0) AS null_keys"),
        F.expr(f"count_if(count > 1 AND NOT ({has_null_key})) AS duplicate_keys"),
    ]


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`MergeSourceError` if ``source`` has null or duplicate keys."""
    violations = source.groupBy(*keys).count().agg(*count_key_violations(keys)).first()
    if violations.null_keys or violations.duplicate_keys:
        raise MergeSourceError(
            f"The merge source has {violations.null_keys} rows without {', '.join(keys)} "
            f"and {violations.duplicate_keys} repeated keys."
        )


def with_previous(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each source row's matching target row as a ``previous`` struct, null if unmatched."""
    previous = target.select(*keys, F.struct("*").alias("previous"))
    return source.join(previous, list(keys), "left").select(*source.columns, "previous")


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that differ from ``previous``.

    Use after :func:`with_previous`. The comparison is null-safe and NaN equals NaN. The result is
    an empty string for an unchanged row and null for a new one.
    """
    diff_exprs = ", ".join(
        f"if(`{c}` <=> previous.`{c}`, NULL, '{c}')" for c in columns
    )
    return F.expr(f"if(previous IS NULL, NULL, concat_ws(',', {diff_exprs}))")


def drop_stale_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop source rows that are older than their matching target row according to ``order_by``.

    Nulls sort lowest, and an ordering column missing from the target is treated as null.
    """
    source_version = F.struct(*order_by)
    versions = source.select(*keys, *order_by)
    joined = with_previous(source, target.to(versions.schema.toNullable()), keys)
    target_version = F.struct(*[f"previous.{name}" for name in order_by])
    return joined.where(F.isnull("previous") | (source_version >= target_version)).drop(
        "previous"
    )


def resolve_sequential_merges(
    target: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Return the source rows a series of merges applies, each with the ``previous`` row replaced.

    ``sources`` has the target's columns plus ``merge_number``, with one row per key per merge,
    which bounds the window size. A row is applied if it is at least as new by ``order_by`` as all
    earlier rows for its key, or strictly newer if ``strict``. Nulls sort lowest.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("merge_number"))
    version = F.struct(*order_by)
    prior_max = F.col("_best")
    return (
        target.unionByName(sources, allowMissingColumns=True)
        .withColumn(
            "_best",
            F.max(version).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(
            prior_max.isNull()
            | (version > prior_max if strict else version >= prior_max)
        )
        .select(
            *sources.columns,
            F.lag(F.struct(*target.columns)).over(window).alias("previous"),
        )
        .where("merge_number IS NOT NULL")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` with matching rows replaced by ``source`` rows and new keys inserted.

    With ``newer_by``, a source row that is older than its target row is ignored. Both sides must
    have one row per key.
    """
    if newer_by:
        source = drop_stale_rows(source, target, keys, newer_by)
    unmatched_target = join_null_safe(target, source.select(*keys), keys, "left_anti")
    return unmatched_target.unionByName(source, allowMissingColumns=True)
