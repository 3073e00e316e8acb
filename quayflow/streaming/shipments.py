"""Streaming jobs that consume shipment snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.rules import quarantine, flag_violations
from quayflow.plans.incremental.batches import exclude_rolled_back_batches
from quayflow.plans.incremental.changes import (
    LATEST_SNAPSHOT_POLICY,
    SILVER_SCHEMA,
    SilverMergeTarget,
)
from quayflow.plans.incremental.live_kpis import get_incremental_customer_kpis
from quayflow.plans.layers.silver import (
    SHIPMENT_KEY,
    read_customers,
    read_ports,
    get_or_create_silver,
    build_update_rules,
    filter_valid_snapshots,
)
from quayflow.runtime import run_concurrently, materialize
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.streaming.lookups import BaseTableLookup
from quayflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

UPDATE_QUARANTINE = "quarantine_updates"
UPDATE_QUALITY = "update_quality"

# Maps each data quality metric to a SQL predicate over the update rules' violation flags.
_QUALITY_COUNTS = {
    "row_count": "true",
    "null_ids": "null_id",
    "bad_weights": "bad_weight",
    "unknown_ports": "unknown_origin OR unknown_dest",
    "quarantined": "rejected",
}


def _create_upsert_silver(inputs: Inputs, store: Namespace) -> SilverMergeTarget:
    get_or_create_silver(inputs, store)
    silver = SilverMergeTarget(store)
    silver.require(LATEST_SNAPSHOT_POLICY)
    return silver


def _merge_stream(
    name: str,
    silver: SilverMergeTarget,
    inputs: Inputs,
    store: Namespace,
    pace: TriggerConfig,
    after_batch: Callable[[], object] = lambda: None,
) -> None:
    # Rebuilding from the raw tables discards streamed updates, so each build gets a new checkpoint.
    job = f"{name}-build{silver.table.replaced_at}"
    lookup = BaseTableLookup(job, silver.table, SILVER_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df, base_df, commit_metadata = lookup.split(batch)
        if batch.is_new_to(silver.table):
            valid_df = filter_valid_snapshots(
                exclude_rolled_back_batches(incoming_df, store),
                read_ports(inputs, store),
            )
            latest_df = materialize(
                get_latest_per_key(valid_df, SHIPMENT_KEY, LATEST_SNAPSHOT_POLICY.order)
            )
            silver.merge(
                latest_df,
                LATEST_SNAPSHOT_POLICY,
                {**silver.require(LATEST_SNAPSHOT_POLICY), **commit_metadata},
                base_df,
            )
        after_batch()

    updates = inputs.stream("shipment_updates", pace.max_files)
    run_stream(job, lookup.attach(updates), store, pace, process_batch)


def stream_upsert(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streamed snapshots into silver, keeping the latest per shipment.

    A late-arriving snapshot is inserted if its shipment is new, but never replaces a newer one.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver = _create_upsert_silver(inputs, store)
    _merge_stream("stream_upsert", silver, inputs, store, pace)
    return silver.table.read()


def stream_customer_monthly_kpis(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update silver and the monthly customer KPIs from streamed snapshots.

    A replaced snapshot's contribution is retracted, and any month left empty is deleted. Changes
    to a customer's record are applied to all of their months the next time the job starts.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver = _create_upsert_silver(inputs, store)
    kpis = get_incremental_customer_kpis(store, read_customers(inputs, store))
    kpis.describe_again()
    kpis.follow(silver)

    def refresh_kpis() -> None:
        get_incremental_customer_kpis(store, read_customers(inputs, store)).follow(
            silver
        )

    _merge_stream(
        "stream_customer_monthly_kpis", silver, inputs, store, pace, refresh_kpis
    )
    return store.table(kpis.layout.table).read()


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Quarantine snapshots that fail validation and maintain running counts per batch date."""
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    quarantine_table = store.table(UPDATE_QUARANTINE)
    counts_ddl = ", ".join(f"{name} bigint" for name in _QUALITY_COUNTS)
    quality_table = store.table(UPDATE_QUALITY).create(f"batch_date date, {counts_ddl}")

    def process_batch(batch: MicroBatch) -> None:
        rules = build_update_rules(read_ports(inputs, store))

        def update_counts() -> None:
            if not batch.is_new_to(quality_table):
                return
            indicator_exprs = [
                f"bigint({predicate}) AS {name}"
                for name, predicate in _QUALITY_COUNTS.items()
            ]
            indicators_df = flag_violations(batch.rows, rules).selectExpr(
                "batch_date", *indicator_exprs
            )
            sum_exprs = [F.sum(name).alias(name) for name in _QUALITY_COUNTS]
            running_totals = (
                indicators_df.union(quality_table.read())
                .groupBy("batch_date")
                .agg(*sum_exprs)
            )
            quality_table.replace(running_totals, notes=batch.notes)

        run_concurrently(
            lambda: batch.append_once(quarantine_table, quarantine(batch.rows, rules)),
            update_counts,
        )

    updates = inputs.stream("shipment_updates", pace.max_files)
    run_stream("stream_quality_monitor", updates, store, pace, process_batch)
    return quality_table.read()
