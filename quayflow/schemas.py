"""Declared schemas of the input tables.

Non-nullable fields are *required*. File reads don't enforce nullability, so the
``dq_required_nulls`` job reports violations. All timestamps are timezone-naive (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def _required(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=True)


SHIPMENTS = StructType(
    [
        _required("shipment_id"),
        _required("customer_id"),
        _required("origin_port"),
        _required("dest_port"),
        _required("service_level"),
        _required("container_type"),
        _required("weight_kg", DoubleType()),
        _required("distance_km", IntegerType()),
        _required("base_cost_usd", DoubleType()),
        _required("fuel_surcharge_usd", DoubleType()),
        _required("total_cost_usd", DoubleType()),
        _required("planned_departure_ts", TIMESTAMP),
        _optional("actual_departure_ts", TIMESTAMP),
        _required("planned_arrival_ts", TIMESTAMP),
        _optional("actual_arrival_ts", TIMESTAMP),
        _required("status"),
        _required("updated_at", TIMESTAMP),
    ]
)
SHIPMENT_COLUMNS = tuple(SHIPMENTS.names)

SHIPMENT_UPDATES = StructType([*SHIPMENTS, _required("batch_date", DateType())])

CUSTOMERS = StructType(
    [
        _required("customer_id"),
        _required("customer_name"),
        _required("country"),
        _required("industry"),
        _required("segment"),
        _required("created_at", TIMESTAMP),
    ]
)

CUSTOMER_UPDATES = StructType([*CUSTOMERS, _required("batch_date", DateType())])

PORTS = StructType(
    [
        _required("port_code"),
        _required("port_name"),
        _required("country"),
        _required("region"),
    ]
)

EVENTS = StructType(
    [
        _required("shipment_id"),
        _required("event_ts", TIMESTAMP),
        _required("event_type"),
        _required("event_location_port"),
        _optional("event_notes"),
    ]
)

LANDING_LINES = StructType(
    [
        _required("line_id", LongType()),
        _required("dataset"),
        _required("file_name"),
        _required("line_no", IntegerType()),
        _optional("line_text"),
    ]
)

STAGE_RECORDS = StructType(
    [
        _required("record_id", LongType()),
        _required("stage_name"),
        _required("file_name"),
        _required("uploaded_at", TIMESTAMP),
        _optional("payload"),
    ]
)

RAW_TABLES = {
    "raw_shipments": SHIPMENTS,
    "raw_customers": CUSTOMERS,
    "raw_events": EVENTS,
    "raw_ports": PORTS,
}

INPUT_TABLES = {
    **RAW_TABLES,
    "shipment_updates": SHIPMENT_UPDATES,
    "customer_updates": CUSTOMER_UPDATES,
    "port_additions": PORTS,
    "landing_lines": LANDING_LINES,
    "stage_records": STAGE_RECORDS,
}

# Maps each bronze table to its raw source table.
BRONZE_TABLES = {
    "bronze_shipments": "raw_shipments",
    "bronze_customers": "raw_customers",
    "bronze_events": "raw_events",
    "bronze_ports": "raw_ports",
}

# Name of the table holding the staged records that passed the load gate.
RELEASED_RECORDS = "gate_released"
