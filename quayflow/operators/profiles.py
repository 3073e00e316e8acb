"""Single-pass column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from quayflow.operators.reports import build_named_report

# 2^14 registers give a standard error of 0.8% and near-exact counts up to a few thousand.
DISTINCT_PRECISION = 14
# The quantile rank error is at most n / 4,000.
QUANTILE_ACCURACY = 4_000
# A frequent-items sketch of this size has an error below 0.2% of the row count.
TRACKED_VALUES = 2_048
MIN_SKETCH_TASKS = 2_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), DISTINCT_PRECISION
    )


def compute_column_counts(df: DataFrame, count_chars: bool = True) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``total_chars`` for each column.

    ``total_chars`` is null unless the column is a string and ``count_chars`` is set.
    """

    def build_counts(field: StructField) -> dict[str, Column]:
        include_chars = count_chars and isinstance(field.dataType, StringType)
        chars_sql = (
            f"coalesce(sum(length(`{field.name}`)), 0)"
            if include_chars
            else "bigint(NULL)"
        )
        return {
            "row_count": F.expr("count(*)"),
            "null_count": F.expr(f"count(*) - count(`{field.name}`)"),
            "total_chars": F.expr(chars_sql),
        }

    return build_named_report(
        df, "column_name", {field.name: build_counts(field) for field in df.schema}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact value count, approximate distinct count and, for numeric columns,
    approximate 1st, 50th and 99th percentiles. Nulls and NaNs are excluded.
    """

    def build_profile(field: StructField) -> dict[str, Column]:
        value = F.col(field.name)
        if isinstance(field.dataType, FractionalType):
            value = F.nanvl(value, F.lit(None))
        quantiles = F.lit(None).cast("array<double>")
        if isinstance(field.dataType, NumericType):
            quantiles = F.percentile_approx(
                value.cast("double"), [0.01, 0.5, 0.99], QUANTILE_ACCURACY
            )
        return {
            "value_count": F.count(value),
            "distinct_values": F.hll_sketch_estimate(distinct_sketch(value)),
            "quantiles": quantiles,
        }

    profiles = {field.name: build_profile(field) for field in df.schema}
    return build_named_report(
        _coalesce_for_sketch(df), "column_name", profiles
    ).selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p01",
        "quantiles[1] AS p50",
        "quantiles[2] AS p99",
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each string column's non-null values that occur in at least ``min_fraction`` of rows.

    Counts come from a sketch, which avoids shuffling by key. They never underestimate, and
    overestimate by less than 0.2% of the row count.
    """
    top_k = int(1 / min_fraction) + 2
    sketches = {
        name: {
            "top": F.expr(f"approx_top_k(`{name}`, {top_k}, {TRACKED_VALUES})"),
            "table_rows": F.count("*"),
        }
        for name in columns
    }
    return (
        build_named_report(_coalesce_for_sketch(df), "column_name", sketches)
        .select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "table_rows",
        )
        .where(
            f"key_value IS NOT NULL AND estimated_rows >= {min_fraction} * table_rows"
        )
    )


def _coalesce_for_sketch(df: DataFrame) -> DataFrame:
    # Every task sends its sketches to one final merge. Coalescing caps their number regardless of
    # table size, without a shuffle. The lower bound allows for a cluster that has yet to scale up.
    return df.coalesce(
        max(MIN_SKETCH_TASKS, df.sparkSession.sparkContext.defaultParallelism)
    )
