"""Consistency checks for errors that pass the cleaning rules and silently distort the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.operators.joins import join_dimension
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.merge import changed_columns
from quayflow.operators.reports import union_by_name
from quayflow.operators.rules import ConditionRule, LookupRule, Rule, build_rule_report
from quayflow.plans.layers.silver import SHIPMENT_KEY, read_silver
from quayflow.schemas import SHIPMENT_COLUMNS
from quayflow.sources.inputs import Inputs

# Allowed values for the categorical shipment columns.
ALLOWED_VALUES = {
    "service_level": ("Standard", "Express"),
    "container_type": ("20GP", "40GP", "40HC"),
    "status": ("Planned", "In Transit", "Delivered", "Delayed", "Cancelled"),
}

# A comparison passes if any operand is null; ``dq_required_nulls`` counts those nulls.
CROSS_FIELD_CHECKS = (
    ConditionRule(
        "cost_adds_up",
        "wrong_total",
        "(abs(total_cost_usd - base_cost_usd - fuel_surcharge_usd) < 0.015) IS NOT FALSE",
    ),
    ConditionRule(
        "plan_in_order",
        "planned_backwards",
        "(planned_departure_ts <= planned_arrival_ts) IS NOT FALSE",
    ),
    ConditionRule(
        "voyage_in_order",
        "sailed_backwards",
        "(actual_departure_ts <= actual_arrival_ts) IS NOT FALSE",
    ),
    ConditionRule(
        "delivery_has_voyage",
        "delivered_without_voyage",
        "status IS DISTINCT FROM 'Delivered' "
        "OR (actual_departure_ts IS NOT NULL AND actual_arrival_ts IS NOT NULL)",
    ),
)


def build_consistency_rules(customers: DataFrame) -> list[Rule]:
    """Build the rules that silver shipments should satisfy but cleaning does not enforce."""
    allowed_value_rules = [
        ConditionRule(f"{column}_allowed", f"odd_{column}", f"{column} IN {values}")
        for column, values in ALLOWED_VALUES.items()
    ]
    customer_ids = customers.select("customer_id")
    return [
        *allowed_value_rules,
        *CROSS_FIELD_CHECKS,
        LookupRule("customer_known", "unknown_customer", "customer_id", customer_ids),
    ]


def dq_consistency_report(spark: SparkSession, source: str) -> DataFrame:
    """Count silver shipments with invalid codes, totals or timestamps, or an unknown customer.

    These rows still feed the KPIs: a misspelled service level splits a lane, a misspelled status
    lowers the delivery rate, and an arrival before departure shortens the mean transit time.
    """
    inputs = Inputs(spark, source)
    return build_rule_report(
        read_silver(inputs), build_consistency_rules(inputs["raw_customers"])
    )


def dq_unknown_customers(spark: SparkSession, source: str) -> DataFrame:
    """Summarize shipments and spend for each customer ID in silver that has no customer record.

    Their KPI rows have no name, segment or industry. Null customer IDs are grouped into one row.
    """
    inputs = Inputs(spark, source)
    customer_totals = (
        read_silver(inputs)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("shipments"),
            F.sum("total_cost_usd").alias("total_spend_usd"),
            F.min("planned_departure_ts").alias("first_departure_ts"),
            F.max("planned_departure_ts").alias("last_departure_ts"),
        )
    )
    known_ids = inputs["raw_customers"].select("customer_id").distinct()
    # Spark would push an anti join below the aggregation, where the largest customer is a hot key.
    flagged = customer_totals.join(
        known_ids.withColumn("known", F.lit(True)), "customer_id", "left"
    )
    return flagged.where("known IS NULL").drop("known")


def dq_conflicting_resends(spark: SparkSession, source: str) -> DataFrame:
    """List snapshots that were redelivered with the same ``updated_at`` but different values.

    The timestamps tie, so merges keep the version from the later batch. Each row lists the columns
    that differ from the previous delivery, whose batch date is null if it came from the raw table.
    """
    inputs = Inputs(spark, source)
    snapshot_key = [*SHIPMENT_KEY, "updated_at"]
    updates = inputs["shipment_updates"].where("shipment_id IS NOT NULL")
    update_keys = updates.select(*snapshot_key).distinct()
    originals = join_dimension(
        inputs["raw_shipments"], update_keys, snapshot_key, "left_semi"
    )
    deliveries = get_latest_per_key(
        union_by_name([updates, originals]), [*snapshot_key, "batch_date"], snapshot_key
    )
    # Each window partition holds at most one row per batch.
    batch_window = Window.partitionBy(*snapshot_key).orderBy(
        F.asc_nulls_first("batch_date")
    )
    return (
        deliveries.withColumn("previous", F.lag(F.struct("*")).over(batch_window))
        .select(
            *snapshot_key,
            "batch_date",
            F.col("previous.batch_date").alias("previous_batch_date"),
            changed_columns(SHIPMENT_COLUMNS).alias("changed_columns"),
        )
        .where("changed_columns != ''")
    )
