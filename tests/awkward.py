"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed lines and payloads.
"""

from __future__ import annotations

import json
from typing import Any

from tests.support import parse_ts, make_event, make_port, make_shipment, update

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_NOTES = [
    "",
    " ",
    "  padded ",
    "NULL",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "#hash",
    "封印確認 🚢",
    "￮",
    "long " * 5_000,
]


def raw_shipments() -> list[dict[str, Any]]:
    return [
        make_shipment("plain"),
        make_shipment("copied"),
        make_shipment("copied"),
        make_shipment("revised", updated_at="2025-03-05", status="Delivered"),
        make_shipment(
            "revised",
            updated_at="2025-01-11",
            status="In Transit",
            actual_arrival_ts=None,
        ),
        make_shipment("spoiled", updated_at="2025-01-01", status="Planned"),
        make_shipment("spoiled", updated_at="2025-02-01", weight_kg=-5.0),
        make_shipment("weightless", weight_kg=0.0),
        make_shipment("unweighed", weight_kg=None),
        make_shipment("nan-weight", weight_kg=NAN),
        make_shipment("all-wrong", weight_kg=-1.0, origin_port=None, dest_port=""),
        make_shipment("lower-port", origin_port="a"),
        make_shipment("padded-port", dest_port="B "),
        make_shipment("new-port", origin_port="D"),
        make_shipment("new-port-later", updated_at="2025-01-01"),
        make_shipment("new-port-later", updated_at="2025-01-02", dest_port="D"),
        make_shipment("new-port-earlier", updated_at="2025-01-02"),
        make_shipment("new-port-earlier", updated_at="2025-01-01", dest_port="D"),
        make_shipment("round-trip", dest_port="A"),
        make_shipment("no-region", origin_port="C", service_level=None),
        make_shipment("no-customer", customer_id=None, planned_departure_ts=None),
        make_shipment("stranger", customer_id="C9", status=None, total_cost_usd=None),
        make_shipment(
            "late", actual_arrival_ts="2025-01-22T01:30:00.000001", status="delivered"
        ),
        make_shipment(
            "on-the-dot", actual_arrival_ts="2025-01-20", service_level="Express"
        ),
        make_shipment(
            "backwards", actual_arrival_ts="2025-01-09", service_level="express"
        ),
        make_shipment(
            "never-sailed", actual_departure_ts=None, planned_arrival_ts=None
        ),
        make_shipment(
            "clock-change",
            customer_id="C2",
            origin_port="B",
            dest_port="C",
            planned_departure_ts="2025-03-31T23:59:59.999999",
            actual_departure_ts="2025-03-09T02:30:00",
            planned_arrival_ts="2025-11-02T01:00:00",
            actual_arrival_ts="2025-11-02T01:30:00",
            updated_at="2025-11-02T01:45:00",
        ),
        make_shipment("nan-cost", customer_id="C3", dest_port="C", total_cost_usd=NAN),
        make_shipment(
            "same-lane", customer_id="C3", dest_port="C", total_cost_usd=0.125
        ),
        make_shipment("mover", customer_id="C4", origin_port="B", dest_port="A"),
        make_shipment("stuck", status="In Transit", actual_arrival_ts=None),
        make_shipment("lost", status="In Transit", actual_arrival_ts=None),
        make_shipment(
            "free",
            customer_id="C2",
            planned_departure_ts="2025-05-01",
            total_cost_usd=0.0,
        ),
    ]


def shipment_updates() -> list[dict[str, Any]]:
    return [
        update(1, "plain", updated_at="2025-12-01", status="Delayed", customer_id=None),
        update(1, "plain", updated_at="2025-12-01", status="Delayed", customer_id=None),
        update(1, "plain", updated_at="2025-11-30", status="Planned"),
        update(1, None, updated_at="2025-12-02"),
        update(1, "nan-weight", weight_kg=NAN),
        update(1, "revised", updated_at="2025-02-01", status="Delayed"),
        update(
            1, "fresh", updated_at="2025-11-01T01:45:00", origin_port="C", dest_port="C"
        ),
        update(
            1,
            "fresher",
            updated_at="2025-11-01T01:45:00.000001",
            total_cost_usd=INFINITY,
        ),
        update(2, "fresh", updated_at="2025-12-10", origin_port="C", dest_port="A"),
        update(2, "plain", updated_at="2025-12-01", total_cost_usd=7.0),
        update(2, "mover", updated_at="2025-12-03", planned_departure_ts="2025-02-01"),
        update(2, "nan-cost", updated_at="2025-12-03", customer_id="C3", dest_port="C"),
        update(2, "copied", updated_at="2025-12-20", weight_kg=None),
        update(2, "round-trip", dest_port="A", container_type=None),
        update(3, None, updated_at="2025-12-04", weight_kg=0.0, dest_port="Z"),
        update(4, "ancient", updated_at="2024-09-01", service_level=None),
        update(4, "weightless", updated_at="2025-12-19T00:00:01"),
    ]


def raw_events() -> list[dict[str, Any]]:
    return [
        *[
            make_event(f"note-{n}", "2025-03-09T02:30:00.000007", notes=x)
            for n, x in enumerate(EDGE_CASE_NOTES)
        ],
        *[
            make_event("notes", "2025-01-01", notes=note)
            for note in [*EDGE_CASE_NOTES, None]
        ],
        make_event("plain", "2025-01-01", "Booked"),
        make_event("plain", "2025-01-10", "Departed", notes="older note"),
        make_event("plain", "2025-01-12T10:00", "Arrived", "C"),
        make_event("plain", "2025-01-12T10:00", "Arrived", "C"),
        make_event("plain", "2025-01-13T11:30", "Departed", "C"),
        make_event("plain", "2025-01-19", "Delivered", "B"),
        make_event("late", "2025-01-22", "Delivered", "B"),
        make_event("late", "2025-01-22", "Arrived", "B", "tie"),
        make_event("late", "2025-01-23", "Loaded", None),
        make_event("stranger", "2025-01-22", "Delivered", "b"),
        make_event("weightless", None, None, None),
        make_event("weightless", None, None, None),
        make_event("weightless", None, "Exception"),
        make_event("quick", "2025-01-31T23:00", "Departed"),
        make_event("quick", "2025-01-31T23:00", "Arrived"),
        make_event("twice", "2025-01-30", "Arrived", "Z"),
        make_event("twice", "2025-01-31", "Arrived", "Z"),
        make_event("twice", "2025-02-02", "Departed", "Z"),
        make_event("twice", "2025-02-03", "Departed", "Z"),
        make_event("stuck", "2025-01-19", "Delivered", "B"),
        make_event("lost", "2025-01-09", "Loaded"),
        make_event("just-due", "2025-03-02T00:00", "Departed"),
        make_event("overdue", "2025-03-01T23:59", "Departed"),
        make_event("overdue", "2025-03-05", "ARRIVED"),
        make_event("clock", "2025-04-01", "Exception", ""),
    ]


def raw_customers() -> list[dict[str, Any]]:
    def make_customer(
        customer_id: str, created_at: str, name: str | None, segment: str | None
    ) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": name,
            "country": "Utopia",
            "industry": "Retail",
            "segment": segment,
            "created_at": parse_ts(created_at),
        }

    return [
        make_customer("C1", "2020-01-01", "Old Name", "SMB"),
        make_customer("C1", "2021-01-01", ' New, "Name"\n', None),
        make_customer("C1", "2021-01-01", ' New, "Name"\n', None),
        make_customer("C2", "2020-01-01", "Twin", "Enterprise"),
        make_customer("C2", "2025-04-01", "Twin", "SMB"),
        make_customer("C3", "2020-01-01", "Twin", "SMB"),
        make_customer("C4", "2025-06-01", "Recorded Late", "SMB"),
        make_customer("C5", "2020-01-01", None, "SMB"),
    ]


def customer_updates() -> list[dict[str, Any]]:
    def make_update(
        day: int, customer_id: str | None, created_at: str, name: str | None
    ) -> dict:
        overrides = {
            "customer_id": customer_id,
            "customer_name": name,
            "created_at": parse_ts(created_at),
        }
        return {
            **raw_customers()[0],
            **overrides,
            "batch_date": parse_ts(f"2026-01-0{day}").date(),
        }

    return [
        make_update(1, "C1", "2019-01-01", "Older Than Known"),
        make_update(1, "C2", "2025-04-01", "Tied"),
        make_update(1, "C9", "2026-01-01", "Newcomer"),
        make_update(1, "C9", "2026-01-01", "Newcomer"),
        make_update(1, "C3", "2025-12-01", "Renamed"),
        make_update(2, "C2", "2025-04-01", "Resent"),
        make_update(2, "C3", "2025-12-02", "Renamed Again"),
        make_update(2, "C3", "2025-12-03", None),
        make_update(3, None, "2026-01-01", "Nobody"),
    ]


def landing_lines() -> list[dict[str, Any]]:
    timestamps = "2025-03-09T02:30:00.000Z,,2025-03-20T00:00:00,"
    lines_by_dataset = {
        "shipments": [
            "the header",
            f'S1,C1,A,"B ",Standard,"",NaN,500,90.5,-1,100,{timestamps},Planned,2025-01-01T00:00:00',
            f"S2,,A,B,Standard,40GP,12.5 kg,500,1.2.3,10,100,{timestamps},Planned,2025-01-01T00:00:00",
            f"S3,C1,A,B,Standard,40GP,1,500.5,90,10,100,{timestamps},Planned,2025-01-01T00:00:00",
            f"S4,C1,A,B,Standard,40GP,1,9999999999,9,1,12d,{timestamps},Planned,2025-02-30T00:00:00",
            f"S5,C1,A,B,Standard,40GP,1,500,90,10,100,{timestamps},Planned,2025-01-01T00:00:00,extra",
            "S6,C1,A",
            "," * 16,
            "",
            "  ",
            None,
        ],
        "events": [
            "shipment_id,event_ts,event_type,event_location_port,event_notes",
            r'S1,2025-03-09T02:30:00,Arrived,A,"a \"b\", c\\"',
            'S1,2025-03-09T02:30:00.250Z,Arrived, A ,""',
            'S1,"",Arrived,A,NULL',
            'S1,"",Arrived,A,NULL',
            '#S1,,,,"two\nlines 封印"',
            "S1,31/02/2025 10:00,Arrived,A,",
            "S1,2025,Arrived,A,",
            "S1,2025-03-09T02:30:00,Arrived,A,,",
            "shipment_id,event_ts,event_type,event_location_port,event_notes",
        ],
        "invoices": ["the header", "1,2,3"],
    }
    numbered_lines = [
        {
            "dataset": dataset,
            "file_name": f"{dataset}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for dataset, lines in lines_by_dataset.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(numbered_lines)]


def lane_payload(*omitted_fields: str, **overrides: Any) -> str:
    fields = {
        "origin_port": "A",
        "origin_region": "EMEA",
        "dest_port": "B",
        "dest_region": "APAC",
        "service_level": "Standard",
        "shipments": 3,
        "avg_transit_hours": 1e-05,
        "on_time_rate": None,
        "total_spend_usd": 10.5,
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if name not in omitted_fields}
    )


def make_stage_records(
    payloads_by_file: dict[tuple[str, str], list[str | None]], first_id: int = 0
) -> list[dict]:
    """Build stage records from payloads keyed by (stage, file name), with uploads two days apart."""
    records = [
        {
            "stage_name": stage,
            "file_name": file_name,
            "uploaded_at": parse_ts(f"2026-01-{1 + 2 * (file_index % 9):02}T23:30"),
            "payload": payload,
        }
        for file_index, ((stage, file_name), payloads) in enumerate(
            payloads_by_file.items()
        )
        for payload in payloads
    ]
    return [
        {"record_id": n, **record} for n, record in enumerate(records, start=first_id)
    ]


def stage_records() -> list[dict[str, Any]]:
    def customer_payload(month: Any) -> str:
        return json.dumps(
            {"customer_id": "C1", "month": month, "delivered_rate": "1.0"}
        )

    def event_payload(event_ts: Any) -> str:
        fields = {
            "shipment_id": "S1",
            "latest_event_ts": event_ts,
            "latest_event_notes": " ",
        }
        return json.dumps(fields)

    return make_stage_records(
        {
            ("lane", "good"): [
                lane_payload(),
                lane_payload(dest_port="C", shipments=2.5),
            ],
            ("lane", "grown"): [lane_payload(co2_tonnes=1.5, source_branch=None)],
            ("lane", "unapproved"): [
                lane_payload(),
                lane_payload(dest_port="C", reefer=None),
            ],
            ("lane", "texts"): [lane_payload(shipments="-2.5", total_spend_usd="8.25")],
            ("lane", "capitals"): [lane_payload("on_time_rate", ON_TIME_RATE=7)],
            ("lane", "untexts"): [
                lane_payload(origin_port=12.0, dest_region={"a": [1, True]})
            ],
            ("lane", "repeats"): [
                lane_payload(on_time_rate=1.01),
                lane_payload(),
                lane_payload(),
            ],
            ("lane", "keyless"): [
                lane_payload(dest_port=None),
                lane_payload("dest_port"),
                "{}",
            ],
            ("lane", "comma"): [
                lane_payload(),
                lane_payload(dest_port="C", shipments="1,204"),
            ],
            ("lane", "blank"): [lane_payload(total_spend_usd="")],
            ("lane", "boolean"): [lane_payload(on_time_rate=True)],
            ("lane", "not-a-number"): [lane_payload(avg_transit_hours="NaN")],
            ("lane", "cut"): [lane_payload(), lane_payload()[:-1]],
            ("lane", "no-objects"): [
                None,
                "",
                "null",
                "[]",
                "12",
                f"[{lane_payload()}]",
            ],
            ("lane", "trailing"): [
                lane_payload() + " x",
                lane_payload() + "," + lane_payload(),
            ],
            ("customer", "good"): [
                customer_payload("2024-02-29"),
                customer_payload("2024-03-10 02:30:00.123456"),
                customer_payload("2024-04-30T23:59:59"),
                customer_payload(None),
            ],
            ("customer", "impossible"): [
                customer_payload("2024-01-01"),
                customer_payload("2023-02-29"),
            ],
            ("customer", "partial"): [customer_payload("2024-01")],
            ("customer", "blank"): [customer_payload("")],
            ("event", "good"): [
                event_payload("2024-03-10 02:30:00.000001"),
                event_payload("2024-03-10"),
                event_payload(1710037800000001),
                event_payload("1710037800000001"),
                event_payload(1710037800),
                event_payload("2024-02-30 00:00:00"),
                event_payload("2024-03-10T02:30:00Z"),
                event_payload(""),
                '{"shipmen',
            ],
            ("other", "good"): ['{"shipment_id": "S1"}', None],
        }
    )


def build_edge_case_tables() -> dict[str, list[dict[str, Any]]]:
    return {
        "raw_shipments": raw_shipments(),
        "shipment_updates": shipment_updates(),
        "raw_events": raw_events(),
        "raw_customers": raw_customers(),
        "customer_updates": customer_updates(),
        "raw_ports": [
            make_port("A"),
            make_port("A"),
            make_port("B", "APAC"),
            make_port("C", None),
            make_port("U", "AMER"),
        ],
        "port_additions": [make_port("D"), make_port("D"), make_port("A")],
        "landing_lines": landing_lines(),
        "stage_records": stage_records(),
    }
