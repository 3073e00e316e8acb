"""Skew-resistant ``row_number`` and ``lead`` over each key's rows in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.functions.times import seconds_between
from quayflow.operators.joins import broadcast_if_small, find_hot_keys, join_null_safe
from quayflow.operators.latest import get_latest_per_key
from quayflow.runtime import materialize

# Keys with more rows than this are split into time slices.
ROWS_PER_WINDOW = 10_000
# Cap the slice width, since a few bad timestamps can inflate a key's time range.
MAX_SLICE_SECONDS = 3600


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    prefer: Sequence[str] = (),
    carry: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add ``position`` and ``following`` to each key's rows, sorted ascending by ``order_by``.

    The first ``order_by`` column must be a non-null timestamp. Rows are deduplicated on ``keys``
    and ``order_by``, keeping the highest by ``prefer``. ``position`` starts at 1. ``following`` is
    a struct of the next row's ``order_by`` and ``carry`` columns, or null for the last row.

    Non-skewed keys need one shuffle and one window. That window would sort all rows of a hot key in
    one task, so a hot key with n rows is split into about sqrt(n) time slices. The slices are
    windowed independently and then linked using one summary row per slice.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return get_latest_per_key(subset, [*keys, *order_by], prefer or order_by)

    lead_struct = F.struct(*order_by, *carry)
    hot_keys = broadcast_if_small(
        _plan_hot_key_slices(df, keys, order_by[0], rows_per_task)
    )
    has_hot_keys = not hot_keys.isEmpty()
    non_skewed = join_null_safe(df, hot_keys, keys, "left_anti") if has_hot_keys else df
    numbered = _number_rows(
        deduplicate(non_skewed.repartition(*keys)), keys, order_by, lead_struct
    )
    if not has_hot_keys:
        return numbered
    # Deduplicate before any shuffle here, since duplicates may be the cause of the skew.
    skewed = deduplicate(join_null_safe(df, hot_keys, keys, "inner"))
    return numbered.union(
        _number_rows_in_slices(skewed, order_by, lead_struct).select(*numbered.columns)
    )


def _plan_hot_key_slices(
    df: DataFrame, keys: Sequence[str], time_column: str, rows_per_task: int
) -> DataFrame:
    """Return each hot key with an ID (``_hot``) and the ``_start`` and ``_width`` of its slices."""
    span = seconds_between(F.min(time_column), F.max(time_column)) + 1e-6
    width = F.least(span / F.sqrt(F.count("*")), F.lit(MAX_SLICE_SECONDS))
    hot_keys = find_hot_keys(
        df,
        keys,
        rows_per_task,
        F.min(time_column).alias("_start"),
        width.alias("_width"),
    )
    return materialize(hot_keys.withColumn("_hot", F.monotonically_increasing_id()))


def _number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lead_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "following": F.lead(lead_struct).over(window),
        }
    )


def _number_rows_in_slices(
    df: DataFrame, order_by: Sequence[str], lead_struct: Column
) -> DataFrame:
    time_slice = F.floor(seconds_between("_start", order_by[0]) / F.col("_width"))
    sliced = df.withColumn("_slice", time_slice)
    slice_keys = ["_hot", "_slice"]
    key_window = Window.partitionBy("_hot").orderBy("_slice")
    summaries = (
        sliced.groupBy(*slice_keys)
        .agg(F.count("*").alias("_steps"), F.min(lead_struct).alias("_first"))
        .select(
            *slice_keys,
            (F.sum("_steps").over(key_window) - F.col("_steps")).alias(
                "_earlier_steps"
            ),
            F.lead("_first").over(key_window).alias("_next_first"),
        )
    )
    joined = _number_rows(sliced, slice_keys, order_by, lead_struct).join(
        summaries, slice_keys, "left"
    )
    return joined.withColumns(
        {
            "position": F.col("position") + F.col("_earlier_steps"),
            "following": F.coalesce("following", "_next_first"),
        }
    )
