"""Schemas of the three KPI datasets across the gold, staging and warehouse layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from quayflow.functions.conversions import to_day, to_number, to_time, to_whole_number


@dataclass(frozen=True)
class FieldType:
    """A warehouse data type with its staged JSON type and string parser.

    A failed conversion is an error unless the type is ``lenient``, in which case it loads as null.
    """

    data_type: str
    json_type: str
    from_text: Callable[[Column], Column]
    lenient: bool = False


TEXT = FieldType("string", "text", lambda text: text)
COUNT = FieldType("decimal(38,0)", "number", to_whole_number)
NUMBER = FieldType("double", "number", to_number)
DATE = FieldType("date", "text", to_day)
LENIENT_TIMESTAMP = FieldType("timestamp_ntz", "text", to_time, lenient=True)


@dataclass(frozen=True)
class TableLayout:
    """A dataset's stage name, table name, key columns and fields in table order."""

    stage: str
    table: str
    keys: tuple[str, ...]
    fields: Mapping[str, FieldType]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        """The warehouse schema as a DDL string, as used in CREATE TABLE."""
        return ", ".join(
            f"{name} {field.data_type}" for name, field in self.fields.items()
        )


LANE = TableLayout(
    stage="lane",
    table="gold_lane_kpis",
    keys=("origin_port", "dest_port", "service_level"),
    fields={
        "origin_port": TEXT,
        "origin_region": TEXT,
        "dest_port": TEXT,
        "dest_region": TEXT,
        "service_level": TEXT,
        "shipments": COUNT,
        "avg_transit_hours": NUMBER,
        "on_time_rate": NUMBER,
        "total_spend_usd": NUMBER,
    },
)

CUSTOMER = TableLayout(
    stage="customer",
    table="gold_customer_monthly_kpis",
    keys=("customer_id", "month"),
    fields={
        "customer_id": TEXT,
        "customer_name": TEXT,
        "segment": TEXT,
        "industry": TEXT,
        "month": DATE,
        "shipments": COUNT,
        "total_spend_usd": NUMBER,
        "avg_shipment_cost_usd": NUMBER,
        "on_time_rate": NUMBER,
        "delivered_rate": NUMBER,
    },
)

EVENT = TableLayout(
    stage="event",
    table="gold_latest_shipment_event_status",
    keys=("shipment_id",),
    fields={
        "shipment_id": TEXT,
        "latest_event_ts": LENIENT_TIMESTAMP,
        "latest_event_type": TEXT,
        "latest_event_location_port": TEXT,
        "latest_event_notes": TEXT,
    },
)

LAYOUTS = (LANE, CUSTOMER, EVENT)
