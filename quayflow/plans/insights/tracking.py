"""Shipment status, milestone and port dwell time reports based on tracking events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between, truncate_to_month
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.sequences import ROWS_PER_WINDOW, sequence_rows
from quayflow.plans.layers.gold import EVENT_ORDER
from quayflow.plans.layers.silver import SHIPMENT_KEY, read_silver
from quayflow.sources.inputs import Inputs

# Milestones in expected order, each mapped to its event type and timestamp aggregate function.
MILESTONES = {
    "booked_ts": ("Booked", "min"),
    "loaded_ts": ("Loaded", "min"),
    "departed_ts": ("Departed", "min"),
    "arrived_ts": ("Arrived", "max"),
    "delivered_ts": ("Delivered", "max"),
}

STALLED_THRESHOLD = timedelta(days=30)


def shipment_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Join each silver shipment to its latest tracking event.

    ``status_behind`` flags shipments whose latest event is Delivered but whose status is not.
    """
    inputs = Inputs(spark, source)
    event_cols = [name for name in EVENT_ORDER if name != "event_notes"]
    latest_events = get_latest_per_key(inputs["raw_events"], SHIPMENT_KEY, event_cols)
    return (
        read_silver(inputs)
        .join(latest_events, "shipment_id", "left")
        .selectExpr(
            "shipment_id",
            "customer_id",
            "status",
            "planned_arrival_ts",
            *[f"{name} AS latest_{name}" for name in event_cols],
            "event_type <=> 'Delivered' AND NOT status <=> 'Delivered' AS status_behind",
        )
    )


def stalled_shipments(
    spark: SparkSession, source: str, stalled_after: timedelta = STALLED_THRESHOLD
) -> DataFrame:
    """List Planned or In Transit shipments that are overdue by more than ``stalled_after``.

    They lower the delivery rate until someone closes them. ``finding`` gives a triage category:
    ``record_behind`` if the latest event is a delivery, ``never_scanned`` if no event has a
    timestamp, otherwise ``trail_ends``. The as-of time is silver's latest ``updated_at``, not the
    system clock.
    """
    as_of_ts = read_silver(Inputs(spark, source)).agg(F.max("updated_at")).scalar()
    return (
        shipment_tracking(spark, source)
        .where("status IN ('Planned', 'In Transit')")
        .where(F.col("planned_arrival_ts") < as_of_ts - F.lit(stalled_after))
        .withColumns(
            {
                "hours_overdue": hours_between("planned_arrival_ts", as_of_ts),
                "finding": F.when(F.col("status_behind"), "record_behind")
                .when(F.isnull("latest_event_ts"), "never_scanned")
                .otherwise("trail_ends"),
            }
        )
        .drop("status_behind")
    )


def event_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate events and pivot them into one row of milestone timestamps per shipment.

    ``out_of_order`` flags shipments whose milestones did not occur in the expected order.
    """
    milestone_exprs = [
        F.expr(f"{agg_func}(if(event_type = '{event_type}', event_ts, NULL)) AS {name}")
        for name, (event_type, agg_func) in MILESTONES.items()
    ]
    timestamps = F.array_compact(F.array(*MILESTONES))
    return (
        Inputs(spark, source)["raw_events"]
        .distinct()
        .groupBy("shipment_id")
        .agg(
            *milestone_exprs,
            F.count("*").alias("event_count"),
            F.expr("count_if(event_type = 'Exception') AS exception_count"),
        )
        .withColumn("out_of_order", timestamps != F.sort_array(timestamps))
    )


def compute_port_stays(
    events: DataFrame, rows_per_task: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Return one row per stay: an Arrived event directly followed by Departed at the same port.

    On tied timestamps the arrival sorts before the departure, giving a stay of 0 hours.
    """
    port_events = events.where(
        "event_type IN ('Arrived', 'Departed') "
        "AND event_ts IS NOT NULL AND event_location_port IS NOT NULL"
    ).selectExpr(
        "shipment_id",
        "event_location_port AS port_code",
        "event_ts",
        "event_type = 'Departed' AS departs",
    )
    ordered_events = sequence_rows(
        port_events,
        ["shipment_id", "port_code"],
        ["event_ts", "departs"],
        rows_per_task=rows_per_task,
    )
    return ordered_events.where("NOT departs AND following.departs").select(
        "shipment_id",
        "port_code",
        F.col("event_ts").alias("arrived_ts"),
        hours_between("event_ts", "following.event_ts").alias("dwell_hours"),
    )


def port_dwell(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate cargo dwell time (arrival to departure) by port and month."""
    return (
        compute_port_stays(Inputs(spark, source)["raw_events"])
        .groupBy("port_code", truncate_to_month("arrived_ts").alias("month"))
        .agg(
            F.count("*").alias("stays"),
            F.avg("dwell_hours").alias("avg_dwell_hours"),
            F.max("dwell_hours").alias("max_dwell_hours"),
        )
    )
