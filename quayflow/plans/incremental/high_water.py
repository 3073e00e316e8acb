"""Incremental loading with a high watermark: the maximum ``updated_at`` seen so far."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between, timestamp_ntz_literal
from quayflow.operators.reports import union_by_name
from quayflow.plans.incremental.batches import (
    filter_batches,
    merge_pending,
    get_silver_and_pending_batches,
)
from quayflow.plans.incremental.changes import WATERMARK_POLICY
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace

LOOKBACK_WINDOW = timedelta(hours=24)


def get_max_updated_at_per_batch(*snapshots: DataFrame) -> DataFrame:
    """Return the maximum ``updated_at`` per batch, grouping raw rows under a null batch date.

    Invalid rows are included. The result has at most one row per calendar day.
    """
    return (
        union_by_name(snapshots)
        .groupBy("batch_date")
        .agg(F.max("updated_at").alias("newest"))
    )


def incremental_load(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    overlap: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """Merge each pending batch's snapshots that are newer than the watermark minus ``overlap``.

    The watermark is stored in silver's metadata and advances atomically with each merge. Rows
    older than the lookback window are never loaded; ``incremental_late_rows`` counts them.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver, pending = get_silver_and_pending_batches(inputs, store)
    updates = inputs["shipment_updates"]
    stored_watermark = silver.table.notes.get("mark")
    if stored_watermark:
        max_ts_by_batch = dict(
            get_max_updated_at_per_batch(
                filter_batches(updates, *pending.sizes)
            ).collect()
        )
    else:
        max_ts_by_batch = dict(
            get_max_updated_at_per_batch(updates, inputs["raw_shipments"]).collect()
        )
    watermark = (
        datetime.fromisoformat(stored_watermark)
        if stored_watermark
        else max_ts_by_batch.get(None)
    )

    watermark_filter = F.when(F.isnull("batch_date"), False)
    watermark_metadata = {}
    for batch_date in pending.sizes:
        is_after_cutoff = (
            F.col("updated_at") > timestamp_ntz_literal(watermark - overlap)
            if watermark
            else F.lit(True)
        )
        watermark_filter = watermark_filter.when(
            F.col("batch_date") == batch_date, is_after_cutoff
        )
        watermark = max(
            watermark or max_ts_by_batch[batch_date], max_ts_by_batch[batch_date]
        )
        watermark_metadata[batch_date] = {"mark": watermark.isoformat()}
    pending = pending._replace(rows=pending.rows.where(watermark_filter))
    return merge_pending(
        silver, pending, WATERMARK_POLICY, watermark_metadata
    ).table.read()


def incremental_late_rows(
    spark: SparkSession, source: str, overlap: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Count each batch's rows at or before the watermark, to help tune the lookback window.

    ``missed_rows`` counts the rows that ``incremental_load`` would skip with this ``overlap``.
    """
    inputs = Inputs(spark, source)
    updates = inputs["shipment_updates"]
    prior_batches_window = Window.orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # At most one row per calendar day, so the unpartitioned window and the broadcast stay small.
    watermarks = get_max_updated_at_per_batch(inputs["raw_shipments"], updates).select(
        "batch_date", F.max("newest").over(prior_batches_window).alias("mark")
    )
    is_late = F.col("updated_at") <= F.col("mark")
    return (
        updates.join(F.broadcast(watermarks), "batch_date")
        .groupBy("batch_date", "mark")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            F.count_if(F.col("mark") - F.col("updated_at") >= overlap).alias(
                "missed_rows"
            ),
            hours_between(F.min(F.when(is_late, F.col("updated_at"))), "mark").alias(
                "max_late_hours"
            ),
        )
    )
