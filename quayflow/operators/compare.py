"""Reconcile a table with a copy that should be identical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.reports import union_by_name


def compare_tables(
    original: DataFrame, copy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with both row counts and the copy's missing, extra and mismatched key counts.

    A key is mismatched if any value differs or a row occurs a different number of times. The
    comparison is null-safe and NaN equals NaN. Rows are aggregated rather than joined, so duplicate
    keys cause no fan-out, and only mismatched rows are shuffled a second time.
    """
    combined = union_by_name([original.selectExpr("*", "true AS _original"), copy])
    data_columns = [name for name in combined.columns if name != "_original"]
    row_counts = combined.groupBy(*data_columns).agg(
        F.count("_original").alias("_wanted"),
        F.expr("count_if(_original IS NULL) AS _found"),
    )
    mismatched_key = F.when(F.expr("_wanted != _found"), F.struct(*keys)).alias("wrong")
    key_counts = row_counts.groupBy(mismatched_key).agg(
        F.sum("_wanted").alias("wanted"), F.sum("_found").alias("found")
    )
    return key_counts.selectExpr(
        "coalesce(sum(wanted), 0) AS original_rows",
        "coalesce(sum(found), 0) AS copied_rows",
        "count_if(found = 0) AS missing_keys",
        "count_if(wanted = 0) AS surplus_keys",
        "count_if(wrong IS NOT NULL AND found > 0 AND wanted > 0) AS differing_keys",
        "count(wrong) = 0 AS matches",
    )
