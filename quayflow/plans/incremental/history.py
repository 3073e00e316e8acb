"""Shipment history derived from snapshots: SCD Type 2 versions, month-end statuses and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between, truncate_to_month
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.sequences import ROWS_PER_WINDOW, sequence_rows
from quayflow.plans.incremental.batches import union_valid_snapshots
from quayflow.plans.incremental.changes import LATEST_SNAPSHOT_POLICY
from quayflow.plans.layers.silver import (
    SHIPMENT_KEY,
    read_ports,
    build_silver_from_raw,
    filter_valid_snapshots,
)
from quayflow.runtime import materialize
from quayflow.schemas import SHIPMENT_COLUMNS
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace

HISTORY_TABLE = "shipment_history"
# Terminal statuses, which a shipment should never transition out of.
FINAL_STATUSES = ("Delivered", "Cancelled")


def read_valid_snapshots(inputs: Inputs) -> DataFrame:
    """Read all valid snapshots from the raw table and the update batches."""
    raw = inputs["raw_shipments"]
    updates = inputs["shipment_updates"]
    return union_valid_snapshots(raw, updates, read_ports(inputs))


def build_version_history(
    snapshots: DataFrame, rows_per_task: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Assign version numbers and validity intervals to each shipment's snapshots.

    Redelivered snapshots are deduplicated, keeping the one from the latest batch.
    """
    ordered_snapshots = sequence_rows(
        snapshots,
        SHIPMENT_KEY,
        ["updated_at"],
        prefer=["batch_date"],
        rows_per_task=rows_per_task,
    )
    return ordered_snapshots.selectExpr(
        *SHIPMENT_COLUMNS,
        "int(position) AS version",
        "following.updated_at AS valid_to",
        "following IS NULL AS is_current",
    )


def shipment_history(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table with every valid version of each shipment.

    Late-arriving rows are ordered by ``updated_at``, so validity intervals have no gaps or overlaps.
    """
    table = Namespace(spark, namespace).table(HISTORY_TABLE)
    return table.replace(
        build_version_history(read_valid_snapshots(Inputs(spark, source)))
    ).read()


def status_at_month_end(spark: SparkSession, source: str) -> DataFrame:
    """Count shipments by status at the end of each month.

    A shipment's last status is forward-filled through months without snapshots. To avoid one row
    per shipment per month, shipments are first counted by status and month range, and only that
    small aggregate is exploded into months.
    """
    snapshots = read_valid_snapshots(Inputs(spark, source)).withColumn(
        "since", truncate_to_month("updated_at")
    )
    month_end_snapshots = get_latest_per_key(
        snapshots, [*SHIPMENT_KEY, "since"], LATEST_SNAPSHOT_POLICY.order
    )
    # Each window partition has at most one row per month, even for heavily skewed shipment keys.
    next_month = F.lead("since").over(
        Window.partitionBy(*SHIPMENT_KEY).orderBy("since")
    )
    interval_counts = materialize(
        month_end_snapshots.withColumn("until", F.add_months(next_month, -1))
        .groupBy("status", "since", "until")
        .count()
    )
    last_month = interval_counts.agg(F.max("since")).scalar()
    return (
        interval_counts.withColumn("until", F.coalesce("until", last_month))
        .withColumn(
            "month", F.expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
        )
        .groupBy("month", "status")
        .agg(F.sum("count").alias("shipments"))
    )


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count status transitions and compute the average hours between their snapshots.

    A transition is a pair of consecutive shipment versions with different statuses.
    ``reopens`` flags a transition out of a terminal status, which indicates a source system error.
    """
    snapshots = read_valid_snapshots(Inputs(spark, source))
    ordered_snapshots = sequence_rows(
        snapshots, SHIPMENT_KEY, ["updated_at"], prefer=["batch_date"], carry=["status"]
    )
    return (
        ordered_snapshots.where(
            "following IS NOT NULL AND status IS DISTINCT FROM following.status"
        )
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("following.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours_between("updated_at", "following.updated_at")).alias(
                "avg_hours"
            ),
        )
        .withColumn(
            "reopens", F.col("from_status").isin(*FINAL_STATUSES).eqNullSafe(True)
        )
    )


def customer_month_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Return before and after shipment counts and spend for customer-months changed by updates.

    Costs are summed as two-place decimals, so floating-point error cannot cause a difference.
    Null and non-finite costs count as 0.
    """
    inputs = Inputs(spark, source)
    spend_struct = F.struct(
        "updated_at",
        "customer_id",
        truncate_to_month("planned_departure_ts").alias("month"),
        F.expr("try_cast(total_cost_usd AS decimal(38,2)) AS cost"),
    )
    updates = filter_valid_snapshots(inputs["shipment_updates"], read_ports(inputs))
    baseline = build_silver_from_raw(inputs).select(
        *SHIPMENT_KEY, spend_struct.alias("old")
    )
    latest_updates = get_latest_per_key(
        updates, SHIPMENT_KEY, LATEST_SNAPSHOT_POLICY.order
    )
    latest_updates = latest_updates.select(*SHIPMENT_KEY, spend_struct.alias("new"))
    before_after_rows = baseline.join(
        latest_updates, list(SHIPMENT_KEY), "full"
    ).selectExpr(
        "stack(2, false, old, true, if(new.updated_at < old.updated_at, old, coalesce(new, old))) "
        "AS (is_after, entry)"
    )
    return (
        before_after_rows.where("entry IS NOT NULL")
        .select("is_after", "entry.*")
        .groupBy("customer_id", "month")
        .agg(
            F.expr("count_if(NOT is_after) AS shipments_before"),
            F.expr("count_if(is_after) AS shipments_after"),
            F.expr(
                "coalesce(sum(cost) FILTER (WHERE NOT is_after), 0) AS spend_before_usd"
            ),
            F.expr("coalesce(sum(cost) FILTER (WHERE is_after), 0) AS spend_after_usd"),
        )
        .where(
            "shipments_before != shipments_after OR spend_before_usd != spend_after_usd"
        )
    )
