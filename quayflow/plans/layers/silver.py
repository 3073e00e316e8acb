"""Silver layer: the latest valid record per shipment and customer, and deduplicated valid events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between
from quayflow.operators.joins import broadcast_if_small, join_dimension
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.rules import (
    ConditionRule,
    LookupRule,
    Rule,
    filter_valid,
    quarantine,
)
from quayflow.runtime import run_concurrently
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace, find_table
from quayflow.sources.tables import Table

SILVER_SHIPMENTS = "silver_shipments"
SILVER_CUSTOMERS = "silver_customers"
SILVER_EVENTS = "silver_events"
EVENT_QUARANTINE = "quarantine_events"
ADDED_PORTS = "added_ports"
SHIPMENT_KEY = ("shipment_id",)
CUSTOMER_KEY = ("customer_id",)
CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "industry")

ID_PRESENT = ConditionRule("id_present", "null_id", "shipment_id IS NOT NULL")
# Spark already treats NaN as greater than zero. The explicit isnan prevents predicate pushdown to
# Parquet, whose min/max statistics exclude NaN and could skip a row group that contains one.
WEIGHT_POSITIVE = ConditionRule(
    "weight_positive",
    "bad_weight",
    "weight_kg IS NOT NULL AND (weight_kg > 0 OR isnan(weight_kg))",
)


def build_cleaning_rules(ports: DataFrame) -> list[Rule]:
    """Build the silver validation rules for shipment snapshots. Port codes must match exactly."""
    port_codes = ports.select("port_code")
    return [
        WEIGHT_POSITIVE,
        LookupRule("origin_known", "unknown_origin", "origin_port", port_codes),
        LookupRule("dest_known", "unknown_dest", "dest_port", port_codes),
    ]


def build_update_rules(ports: DataFrame) -> list[Rule]:
    """Build the cleaning rules for update batches, adding a not-null check on the shipment ID."""
    return [ID_PRESENT, *build_cleaning_rules(ports)]


def filter_valid_snapshots(snapshots: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the snapshots with an ID, a positive weight and known origin and destination ports."""
    return filter_valid(snapshots, build_update_rules(ports))


def clean_shipments(snapshots: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the latest valid snapshot for each shipment.

    Validation runs before deduplication, so an older valid snapshot is kept over a newer invalid one.
    """
    return get_latest_per_key(
        filter_valid_snapshots(snapshots, ports), SHIPMENT_KEY, ["updated_at"]
    )


def current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer, without filling nulls from older records."""
    return get_latest_per_key(customers, ["customer_id"], ["created_at"])


def append_missing_ports(ports: DataFrame, additions: DataFrame) -> DataFrame:
    """Append the rows of ``additions`` whose port code is not already in ``ports``."""
    return ports.unionByName(additions.join(ports, "port_code", "left_anti"))


def with_added_ports(ports: DataFrame, *stores: Namespace | None) -> DataFrame:
    """Extend ``ports`` with any ports that a quarantine replay saved in one of ``stores``."""
    added_table = find_table(ADDED_PORTS, *stores)
    return append_missing_ports(ports, added_table.read()) if added_table else ports


def read_ports(inputs: Inputs, store: Namespace | None = None) -> DataFrame:
    """Read the ports for validation and lookups, including any added in a lake or ``store``."""
    return with_added_ports(inputs["raw_ports"], inputs.lake, store)


def build_silver_from_raw(inputs: Inputs, store: Namespace | None = None) -> DataFrame:
    """Derive the silver shipments lazily from the raw tables, so column pruning still applies."""
    return clean_shipments(inputs["raw_shipments"], read_ports(inputs, store))


def rebuild_silver(inputs: Inputs, store: Namespace) -> Table:
    """Rebuild the namespace's silver shipments table from the raw tables."""
    return store.table(SILVER_SHIPMENTS).replace(
        build_silver_from_raw(inputs, store), SHIPMENT_KEY
    )


def get_or_create_silver(inputs: Inputs, store: Namespace) -> Table:
    """Return the namespace's silver shipments table, building it from the raw tables if missing."""
    silver = store.table(SILVER_SHIPMENTS)
    return silver if silver.exists else rebuild_silver(inputs, store)


def read_silver(inputs: Inputs, store: Namespace | None = None) -> DataFrame:
    """Read the silver shipments used by KPIs, reports and models.

    An existing table in a lake source or ``store`` is preferred, since it includes merged updates
    and is already clean. Otherwise, the shipments are derived from the raw tables.
    """
    table = find_table(SILVER_SHIPMENTS, inputs.lake, store)
    return table.read() if table else build_silver_from_raw(inputs, store)


def read_customers(inputs: Inputs, store: Namespace | None = None) -> DataFrame:
    """Read the silver customers, with the same fallback to raw data as :func:`read_silver`."""
    table = find_table(SILVER_CUSTOMERS, inputs.lake, store)
    return table.read() if table else current_customers(inputs["raw_customers"])


def shipment_measures() -> dict[str, Column]:
    """Return expressions for the per-shipment measures that the KPIs aggregate.

    Transit time and the on-time flag are null until a shipment arrives, so their averages and
    rates cover arrived shipments only.
    """
    return {
        "transit_hours": hours_between("actual_departure_ts", "actual_arrival_ts"),
        "on_time_flag": F.expr("int(actual_arrival_ts <= planned_arrival_ts)"),
        "delivered_flag": F.expr("int(status <=> 'Delivered')"),
        "shipment_cost_usd": F.col("total_cost_usd"),
        "shipment_date": F.to_date("planned_departure_ts"),
    }


def with_regions(
    rows: DataFrame, ports: DataFrame, ends: Sequence[str] = ("origin", "dest")
) -> DataFrame:
    """Add ``origin_region``, ``dest_region`` or both by joining the port dimension."""
    regions = ports.select("port_code", "region").distinct()
    for prefix in ends:
        rows = join_dimension(
            rows, regions.toDF(f"{prefix}_port", f"{prefix}_region"), [f"{prefix}_port"]
        )
    return rows


def with_customer_attributes(groups: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join the attributes of silver ``customers``, leaving nulls for unknown customers.

    ``groups`` is already aggregated to a few rows per customer, so the join key is not skewed.
    """
    attributes = broadcast_if_small(
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    )
    return groups.join(attributes, "customer_id", "left")


def enrich(shipments: DataFrame, ports: DataFrame, customers: DataFrame) -> DataFrame:
    """Add regions, customer attributes and measures to silver shipments."""
    attributes = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    joined_df = join_dimension(
        with_regions(shipments, ports), attributes, ["customer_id"]
    )
    return joined_df.withColumns(shipment_measures())


def silver_shipments(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the silver shipments table with each shipment's latest valid snapshot."""
    return rebuild_silver(Inputs(spark, source), Namespace(spark, namespace)).read()


def silver_customers(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the silver customers table with each customer's latest record."""
    customers = current_customers(Inputs(spark, source)["raw_customers"])
    table = Namespace(spark, namespace).table(SILVER_CUSTOMERS)
    return table.replace(customers, CUSTOMER_KEY).read()


def build_event_rules(ports: DataFrame) -> list[Rule]:
    """Build the silver validation rules for scan events. Unknown shipment IDs are allowed."""
    return [
        ConditionRule("time_present", "null_time", "event_ts IS NOT NULL"),
        ConditionRule("type_present", "null_type", "event_type IS NOT NULL"),
        LookupRule(
            "port_known",
            "unknown_port",
            "event_location_port",
            ports.select("port_code"),
        ),
    ]


def silver_events(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the silver events table with deduplicated events and quarantine invalid ones.

    An event needs a timestamp, a type and a known port. ``deliveries`` counts its identical raw rows.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    events = inputs["raw_events"]
    rules = build_event_rules(read_ports(inputs, store))
    deduplicated_df = (
        filter_valid(events, rules)
        .groupBy(*events.columns)
        .agg(F.count("*").alias("deliveries"))
    )
    silver, _ = run_concurrently(
        lambda: store.table(SILVER_EVENTS).replace(deduplicated_df),
        lambda: store.table(EVENT_QUARANTINE).replace(quarantine(events, rules)),
    )
    return silver.read()


def enrich_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Read the silver shipments and add regions, customer attributes and KPI measures."""
    inputs = Inputs(spark, source)
    return enrich(read_silver(inputs), read_ports(inputs), read_customers(inputs))
