"""Reconciliation checks that verify no rows or spend are lost between layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import truncate_to_month
from quayflow.layouts import CUSTOMER, LAYOUTS, TableLayout
from quayflow.operators.compare import compare_tables
from quayflow.operators.reports import with_labels, union_by_name
from quayflow.operators.rules import flag_violations
from quayflow.plans.layers.gold import rebuild_gold
from quayflow.plans.layers.silver import (
    clean_shipments,
    build_cleaning_rules,
    read_ports,
    get_or_create_silver,
)
from quayflow.plans.warehouse.exchange import export_stage, load_stage
from quayflow.runtime import run_concurrently
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace


def reconcile(
    snapshots: DataFrame, ports: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compare monthly totals across the raw snapshots, silver and the gold customer KPIs."""
    month = truncate_to_month("planned_departure_ts").alias("month")
    flagged = flag_violations(snapshots, build_cleaning_rules(ports))
    combined = union_by_name(
        [
            flagged.select(month, "rejected"),
            clean_shipments(snapshots, ports).select(
                month, F.lit(True).alias("winner")
            ),
            silver.select(month, F.lit(True).alias("in_silver"), "total_cost_usd"),
            gold.select("month", "shipments", "total_spend_usd"),
        ]
    )
    return combined.groupBy("month").agg(
        F.count("rejected").alias("raw_rows"),
        F.count_if("rejected").alias("rejected_rows"),
        F.expr("count_if(NOT rejected) - count(winner) AS superseded_rows"),
        F.count("in_silver").alias("silver_rows"),
        F.expr("coalesce(sum(total_cost_usd), 0) AS silver_spend_usd"),
        F.expr("coalesce(sum(shipments), 0) AS gold_shipments"),
        F.expr("coalesce(sum(total_spend_usd), 0) AS gold_spend_usd"),
    )


def layer_reconciliation(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Account for every raw shipment row as rejected, superseded or kept, and reconcile gold.

    Silver and gold totals come from the stored tables, which are built only if missing.
    Gold must match silver's shipment count and spend in every month. Rejected and superseded
    counts come from the raw table alone, so a month reconciles only if silver holds exactly the
    latest valid raw snapshots. Lost rows and the net effect of merged updates both appear as
    discrepancies.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver = get_or_create_silver(inputs, store).read()
    gold_table = store.table(CUSTOMER.table)
    if not gold_table.exists:
        gold_table = rebuild_gold(CUSTOMER, inputs, store)
    return reconcile(
        inputs["raw_shipments"], read_ports(inputs, store), silver, gold_table.read()
    )


def warehouse_reconciliation(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Compare each warehouse table with its gold table, value by value.

    This catches errors that control totals can miss: a stale load, a duplicate masking a missing
    row, or a timestamp set to null by a lenient cast. Tables are built only if missing.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)

    def reconcile_table(layout: TableLayout) -> DataFrame:
        gold_table = store.table(layout.table)
        warehouse_table = store.warehouse.table(layout.table)
        if not gold_table.exists:
            gold_table = rebuild_gold(layout, inputs, store)
        if not warehouse_table.exists:
            warehouse_table = load_stage(
                store, export_stage(store, layout.stage, gold_table.read()), layout
            )
        comparison = compare_tables(
            gold_table.read(), warehouse_table.read(), layout.keys
        )
        return with_labels(comparison, table_name=layout.table)

    report = union_by_name(
        run_concurrently(*[partial(reconcile_table, layout) for layout in LAYOUTS])
    )
    return report.withColumnsRenamed(
        {"original_rows": "gold_rows", "copied_rows": "loaded_rows"}
    )
