"""Streaming jobs that consume tracking scan events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between, timestamp_ntz_literal
from quayflow.layouts import EVENT
from quayflow.operators.joins import join_dimension, join_null_safe, filter_in_lookup
from quayflow.operators.merge import with_previous
from quayflow.plans.layers.gold import EVENT_ORDER, as_event_status
from quayflow.plans.layers.silver import SHIPMENT_KEY, read_ports
from quayflow.runtime import cached
from quayflow.schemas import EVENTS
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import DELETED_COLUMN, CommitMetadata, Table
from quayflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

OVERDUE_THRESHOLD = timedelta(hours=720)

LIVE_EVENT_STATUS = "live_event_status"
SEEN_SCANS = "seen_port_scans"
PORT_ACTIVITY = "port_activity"
AT_SEA = "shipments_at_sea"
OVERDUE = "overdue_shipments"

_ACTIVITY_KEY = ("port_code", "event_date")
# Maps each port activity metric to the SQL predicate for the rows it counts.
_ACTIVITY_COUNTS = {
    "event_count": "true",
    "arrivals": "event_type = 'Arrived'",
    "departures": "event_type = 'Departed'",
    "exceptions": "event_type = 'Exception'",
}


def stream_latest_event_status(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest tracking event per shipment, ignoring older scans that arrive late.

    The streaming aggregation determines the latest event, so upserts never read the target table.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    status_table = store.table(LIVE_EVENT_STATUS).create(EVENT.ddl, EVENT.keys)
    latest_events = (
        inputs.stream("raw_events", pace.max_files)
        .groupBy(*EVENT.keys)
        .agg(F.max(F.struct(*EVENT_ORDER)).alias("latest"))
        .select(*EVENT.keys, "latest.*")
    )

    def process_batch(batch: MicroBatch) -> None:
        status_table.upsert(batch.rows, notes=batch.notes)

    run_stream(
        "stream_latest_event_status",
        as_event_status(latest_events),
        store,
        pace,
        process_batch,
    )
    return status_table.read()


def stream_port_activity(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count scans, arrivals, departures and exceptions per known port and day.

    To deduplicate redelivered scans however late they arrive, every counted scan is stored in a
    table partitioned by day. The counts are committed before the scans, so a restart between the
    two commits identifies the same scans as new.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    seen_table = store.table(SEEN_SCANS).create(
        f"{EVENTS.toNullable().toDDL()}, event_date date"
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in _ACTIVITY_COUNTS)
    activity_table = store.table(PORT_ACTIVITY).create(
        f"port_code string, event_date date, region string, {counts_ddl}", _ACTIVITY_KEY
    )
    dated_events = (
        inputs.stream("raw_events", pace.max_files)
        .where("event_ts IS NOT NULL")
        .withColumn("event_date", F.to_date("event_ts"))
    )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(seen_table):
            return
        ports = read_ports(inputs, store)
        scans = filter_in_lookup(
            batch.rows, "event_location_port", ports.select("port_code")
        )
        with cached(_filter_unseen_scans(scans, seen_table)) as new_scans:
            if batch.is_new_to(activity_table):
                _upsert_port_activity(activity_table, new_scans, ports, batch.notes)
            uncommitted = seen_table.draft(
                new_scans.hint("rebalance", "event_date"), "event_date"
            )
        seen_table.append(uncommitted, batch.notes)

    run_stream("stream_port_activity", dated_events, store, pace, process_batch)
    return activity_table.read()


def _filter_unseen_scans(scans: DataFrame, seen_table: Table) -> DataFrame:
    distinct_scans = scans.distinct()
    if not seen_table.folders:
        return distinct_scans
    # Duplicates share the original's timestamp, so only this batch's date partitions are read.
    event_dates = [
        row.event_date for row in scans.select("event_date").distinct().collect()
    ]
    seen_scans = seen_table.read_partitions(event_dates)
    return join_null_safe(distinct_scans, seen_scans, scans.columns, "left_anti")


def _upsert_port_activity(
    activity_table: Table, scans: DataFrame, ports: DataFrame, notes: CommitMetadata
) -> None:
    counts = scans.groupBy(
        F.col("event_location_port").alias("port_code"), "event_date"
    ).agg(
        *[
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _ACTIVITY_COUNTS.items()
        ]
    )
    regions = ports.select("port_code", "region").distinct()
    enriched_counts = join_dimension(counts, regions, ["port_code"])
    running_totals = with_previous(
        enriched_counts, activity_table.read(), _ACTIVITY_KEY
    ).selectExpr(
        *_ACTIVITY_KEY,
        "region",
        *[
            f"{name} + coalesce(previous.{name}, 0) AS {name}"
            for name in _ACTIVITY_COUNTS
        ],
    )
    activity_table.upsert(running_totals, notes)


def summarize_voyages(events: DataFrame) -> DataFrame:
    """Return the latest scan, departure, and arrival or delivery timestamps per shipment."""
    return events.groupBy(*SHIPMENT_KEY).agg(
        F.max("event_ts").alias("scanned_ts"),
        F.expr("max(if(event_type = 'Departed', event_ts, NULL)) AS departed_ts"),
        F.expr(
            "max(if(event_type IN ('Arrived', 'Delivered'), event_ts, NULL)) AS landed_ts"
        ),
    )


def stream_overdue_shipments(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    overdue_after: timedelta = OVERDUE_THRESHOLD,
) -> DataFrame:
    """Track shipments that departed more than ``overdue_after`` ago and have not arrived since.

    The clock is the stream's maximum event time, never processing time. As it advances, shipments
    can become overdue without a new scan, so a second table tracks all shipments at sea. An arrival
    deletes its shipment from both tables, however late it is received. Only changed shipments are
    written, and ``hours_at_sea`` is derived from the stored clock at read time.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    departure_ddl = "shipment_id string, departed_ts timestamp_ntz"
    at_sea_table = store.table(AT_SEA).create(departure_ddl, SHIPMENT_KEY)
    overdue_table = store.table(OVERDUE).create(departure_ddl, SHIPMENT_KEY)
    is_at_sea = F.expr(
        "departed_ts IS NOT NULL AND (landed_ts IS NULL OR landed_ts < departed_ts)"
    )

    def is_overdue(as_of_ts: str | None) -> Column:
        return (
            F.col("departed_ts")
            < timestamp_ntz_literal(as_of_ts) - F.lit(overdue_after)
        ).eqNullSafe(True)

    def mark_deleted_unless(voyages: DataFrame, condition: Column) -> DataFrame:
        return voyages.select(*at_sea_table.columns, (~condition).alias(DELETED_COLUMN))

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updated_voyages:
            previous_max_ts = overdue_table.notes.get("clock")
            (batch_max_ts,) = updated_voyages.agg(F.max("scanned_ts")).first()
            timestamps = [
                previous_max_ts,
                batch_max_ts and batch_max_ts.isoformat(timespec="microseconds"),
            ]
            max_event_ts = max(filter(None, timestamps), default=None)
            newly_overdue = at_sea_table.read().where(
                is_overdue(max_event_ts) & ~is_overdue(previous_max_ts)
            )
            overdue_not_in_batch = newly_overdue.join(
                updated_voyages, list(SHIPMENT_KEY), "left_anti"
            )
            changes = mark_deleted_unless(
                updated_voyages, is_at_sea & is_overdue(max_event_ts)
            ).unionByName(overdue_not_in_batch, True)
            at_sea_table.upsert(mark_deleted_unless(updated_voyages, is_at_sea))
            overdue_table.upsert(changes, {"clock": max_event_ts})

    voyages = summarize_voyages(inputs.stream("raw_events", pace.max_files))
    run_stream("stream_overdue_shipments", voyages, store, pace, process_batch)
    hours_at_sea = hours_between(
        "departed_ts", timestamp_ntz_literal(overdue_table.notes.get("clock"))
    )
    return overdue_table.read().withColumn("hours_at_sea", hours_at_sea)
