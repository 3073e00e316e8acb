"""Quarantine rejected rows with their failure reasons, and replay them once they are valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.rules import quarantine, flag_violations
from quayflow.plans.incremental.changes import upsert_newer_snapshots
from quayflow.plans.layers.silver import (
    ADDED_PORTS,
    clean_shipments,
    build_cleaning_rules,
    read_ports,
    get_or_create_silver,
    with_added_ports,
)
from quayflow.runtime import run_concurrently
from quayflow.schemas import SHIPMENT_COLUMNS
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import Table

QUARANTINE = "quarantine_shipments"


def _overwrite_quarantine(
    table: Table, snapshots: DataFrame, ports: DataFrame
) -> Table:
    return table.replace(quarantine(snapshots, build_cleaning_rules(ports)))


def silver_rejects(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the quarantine with the rejected raw shipments and all their failure reasons."""
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    ports = read_ports(inputs, store)
    return _overwrite_quarantine(
        store.table(QUARANTINE), inputs["raw_shipments"], ports
    ).read()


def quarantine_replay(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Revalidate quarantined rows against the extended port lookup and upsert those that pass.

    Returns the rows that changed silver, marked ``insert`` or ``update``. A replayed snapshot that
    is older than the one in silver is ignored. Silver is committed before rows are removed from
    the quarantine, so a failure in between loses no data. The added ports are persisted first, and
    every later job in the namespace uses them for validation and region lookups.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    known_ports = read_ports(inputs, store)
    quarantine_table = store.table(QUARANTINE)
    run_concurrently(
        lambda: get_or_create_silver(inputs, store),
        lambda: quarantine_table.exists
        or _overwrite_quarantine(
            quarantine_table, inputs["raw_shipments"], known_ports
        ),
    )

    store.table(ADDED_PORTS).replace(with_added_ports(inputs["port_additions"], store))
    ports = with_added_ports(known_ports, store)
    snapshots = quarantine_table.read().select(*SHIPMENT_COLUMNS)
    changes = upsert_newer_snapshots(store, clean_shipments(snapshots, ports))
    _overwrite_quarantine(quarantine_table, snapshots, ports)
    return changes


def orphan_events(spark: SparkSession, source: str) -> DataFrame:
    """Find shipments with events but no silver row, and classify them as rejected or unknown.

    Both sides are aggregated to one row per ID before the join to avoid skew from a placeholder ID.
    """
    inputs = Inputs(spark, source)
    event_summary = (
        inputs["raw_events"]
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    rejection_status = (
        flag_violations(
            inputs["raw_shipments"], build_cleaning_rules(read_ports(inputs))
        )
        .groupBy("shipment_id")
        .agg(F.bool_and("rejected").alias("all_rejected"))
    )
    return (
        event_summary.join(rejection_status, "shipment_id", "left")
        .where("all_rejected IS NOT FALSE")
        .selectExpr(
            "shipment_id",
            "if(all_rejected, 'rejected', 'unknown') AS cause",
            "event_count",
            "first_event_ts",
            "last_event_ts",
        )
    )
