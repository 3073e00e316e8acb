"""Retroactive corrections to stored tables: batch rollback and customer change propagation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.layouts import CUSTOMER
from quayflow.operators.joins import broadcast_if_small
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.merge import changed_columns, resolve_sequential_merges
from quayflow.plans.incremental.batches import (
    build_batch_metadata,
    filter_batches,
    merge_pending,
    find_pending_batches,
    record_rolled_back_batches,
    get_silver_and_pending_batches,
)
from quayflow.plans.incremental.changes import (
    BATCH_DATE_COLUMN,
    LATEST_BATCH_POLICY,
    SNAPSHOT_SCHEMA,
    SilverMergeTarget,
)
from quayflow.plans.incremental.live_kpis import (
    get_incremental_customer_kpis,
    get_incremental_lane_kpis,
)
from quayflow.plans.layers.gold import rebuild_gold
from quayflow.plans.layers.silver import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    SHIPMENT_KEY,
    SILVER_CUSTOMERS,
    current_customers,
    read_customers,
    read_ports,
    filter_valid_snapshots,
)
from quayflow.runtime import run_concurrently, materialize
from quayflow.schemas import CUSTOMER_UPDATES, SHIPMENT_COLUMNS
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace

DEFAULT_ROLLBACK_BATCH = date(2026, 1, 22)


def roll_back_batch(
    silver: SilverMergeTarget, day: date, valid_updates: DataFrame
) -> None:
    """Roll back the batch dated ``day`` from silver and exclude it from future merges.

    Only shipments whose current row came from that batch are affected. Each reverts to its row in
    the latest remaining batch, or else to its row before any batch. If neither exists, it is deleted.
    """
    metadata = silver.table.notes
    rolled_back = metadata.get("withdrawn", {})
    active_batches = [
        date.fromisoformat(date_str)
        for date_str in metadata.get("batches", {})
        if date_str not in rolled_back
    ]
    if day not in active_batches:
        return
    target_rows = silver.table.read_with_bookkeeping().withColumnRenamed(
        BATCH_DATE_COLUMN, "batch_date"
    )
    affected_rows = materialize(filter_batches(target_rows, day))
    non_batch_overwrites = silver.changes.read().where(
        "previous IS NOT NULL AND previous.batch_date IS NULL"
    )
    fallback_candidates = (
        filter_batches(valid_updates, *set(active_batches) - {day})
        .unionByName(non_batch_overwrites.select("previous.*"))
        .join(
            broadcast_if_small(affected_rows.select(*SHIPMENT_KEY)),
            list(SHIPMENT_KEY),
            "left_semi",
        )
    )
    snapshot_struct = F.struct(*SNAPSHOT_SCHEMA.names)
    fallbacks = get_latest_per_key(
        fallback_candidates, SHIPMENT_KEY, LATEST_BATCH_POLICY.order
    )
    changes = (
        affected_rows.select(*SHIPMENT_KEY, snapshot_struct.alias("previous"))
        .join(
            fallbacks.select(*SHIPMENT_KEY, snapshot_struct.alias("fallback")),
            list(SHIPMENT_KEY),
            "left",
        )
        .selectExpr(
            "coalesce(fallback, previous) AS row",
            "previous",
            "isnull(fallback) deleted",
        )
        .select(
            "row.*",
            "previous",
            "deleted",
            F.lit(silver.merges + 1).alias("merge_number"),
        )
    )
    list(
        silver.commit_each(
            changes, [{"withdrawn": {**rolled_back, str(day): silver.merges + 1}}]
        )
    )


def batch_rollback(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    batch: date = DEFAULT_ROLLBACK_BATCH,
) -> DataFrame:
    """Merge the pending batches, then roll back ``batch`` from silver and the KPI tables.

    Changes from later batches are preserved, and future runs do not reapply the batch. Returns the
    shipments that were removed (``delete``) or reverted (``restore``). The result is empty if the
    batch does not exist or has already been fully rolled back.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver = merge_pending(
        *get_silver_and_pending_batches(inputs, store), LATEST_BATCH_POLICY
    )
    ports = read_ports(inputs, store)
    kpis = get_incremental_lane_kpis(store, ports), get_incremental_customer_kpis(
        store, read_customers(inputs, store)
    )
    oldest_checkpoint = min(kpi.table.notes.get("silver", [0, 0]) for kpi in kpis)

    run_concurrently(*[partial(kpi.follow, silver) for kpi in kpis])
    roll_back_batch(
        silver, batch, filter_valid_snapshots(inputs["shipment_updates"], ports)
    )
    rolled_back = silver.table.notes.get("withdrawn", {})
    record_rolled_back_batches(store, rolled_back)
    run_concurrently(*[partial(kpi.follow, silver) for kpi in kpis])

    merge_number = rolled_back.get(str(batch), 0)
    merges_to_report = (
        [merge_number]
        if oldest_checkpoint < [silver.table.replaced_at, merge_number]
        else []
    )
    return (
        silver.changes_of(merges_to_report)
        .where(F.col("deleted") | (changed_columns(SHIPMENT_COLUMNS) != ""))
        .selectExpr(*SHIPMENT_COLUMNS, "if(deleted, 'delete', 'restore') AS action")
    )


def customer_change_propagation(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Merge customer updates and propagate new names and segments to the monthly KPIs.

    The latest record is kept, with ties going to the later batch. Only KPI rows for changed
    customers are rewritten, and no shipments are read once the KPI table exists. Each table
    checkpoints its own progress, so the next run recovers from a failure between the two commits.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    updates = inputs["customer_updates"]
    customers = store.table(SILVER_CUSTOMERS)
    if not customers.exists:
        customers.replace(current_customers(inputs["raw_customers"]), CUSTOMER_KEY)
    pending = find_pending_batches(updates, customers)
    valid_updates = filter_batches(updates, *pending).dropna(subset=CUSTOMER_KEY)
    latest_updates = get_latest_per_key(
        valid_updates, ["batch_date", *CUSTOMER_KEY], ["created_at"]
    )
    existing_kpis = store.table(CUSTOMER.table)
    source_rows, _ = run_concurrently(
        lambda: materialize(latest_updates),
        lambda: existing_kpis.exists or rebuild_gold(CUSTOMER, inputs, store),
    )
    if (
        existing_kpis.exists
        and existing_kpis.notes.get("customers") != customers.changed_at
    ):
        get_incremental_customer_kpis(store, customers.read()).describe_again()
    kpis = store.table(CUSTOMER.table)
    if not pending:
        return kpis.read()

    target_rows = customers.read_matching(source_rows).withColumnRenamed(
        BATCH_DATE_COLUMN, "batch_date"
    )
    merge_number_col = F.array_position(F.lit(list(pending)), F.col("batch_date"))
    resolved_changes = materialize(
        resolve_sequential_merges(
            target_rows.to(CUSTOMER_UPDATES.toNullable()),
            source_rows.withColumn("merge_number", merge_number_col),
            CUSTOMER_KEY,
            ["created_at", "batch_date"],
        )
    )
    changed_customers = resolved_changes.where(
        ~changed_columns(CUSTOMER_ATTRIBUTES).eqNullSafe("")
    )
    new_attributes = broadcast_if_small(
        changed_customers.select(*CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, "merge_number")
    )
    kpi_upserts = (
        kpis.read_with_bookkeeping()
        .drop(*CUSTOMER_ATTRIBUTES)
        .join(new_attributes, list(CUSTOMER_KEY))
    )
    customer_upserts = resolved_changes.drop("previous").withColumnRenamed(
        "batch_date", BATCH_DATE_COLUMN
    )
    staged_customers, staged_kpis = run_concurrently(
        lambda: customers.draft(customer_upserts, "merge_number"),
        lambda: kpis.draft(kpi_upserts, "merge_number"),
    )
    for merge_number, (batch_date, row_count) in enumerate(pending.items(), 1):
        customers.upsert(
            staged_customers.part(merge_number),
            build_batch_metadata(customers, {batch_date: row_count}),
        )
        kpis.upsert(staged_kpis.part(merge_number), {"customers": customers.changed_at})
    return kpis.read()
