"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Ties on ``order_by`` are broken arbitrarily, so tied rows must be interchangeable.

    Spark plans this as a top-1 limit on both sides of the shuffle. Each map task emits at most
    one row per key, so a heavily skewed key costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(name) for name in order_by]
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )
