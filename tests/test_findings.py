"""Check reports against hand-calculated expected results."""

from __future__ import annotations

from datetime import date

from quayflow.plans.incremental.history import status_transitions
from quayflow.plans.incremental.merges import merge_upsert
from quayflow.plans.insights.customers import segment_monthly_kpis
from quayflow.plans.insights.tracking import stalled_shipments
from quayflow.plans.layers.bronze import bronze_ingest
from quayflow.plans.quality.checks import dq_port_remedies
from quayflow.plans.quality.consistency import (
    dq_conflicting_resends,
    dq_consistency_report,
    dq_unknown_customers,
)
from quayflow.plans.quality.reconciliation import layer_reconciliation
from quayflow.sources.namespace import Namespace
from tests.awkward import raw_customers
from tests.support import (
    make_event,
    make_port,
    collect_sorted_rows,
    make_shipment,
    update,
    write_inputs,
)


def test_stalled_shipments_use_as_of_time_from_merged_silver(
    spark, tmp_path, namespace
):
    source = write_inputs(
        tmp_path,
        raw_shipments=[
            make_shipment(shipment_id, status="Planned")
            for shipment_id in ("arrived", "lost", "unseen")
        ],
        raw_events=[
            make_event("arrived", "2025-01-19", "Delivered"),
            make_event("lost", "2025-01-12"),
        ],
        shipment_updates=[update(1, "later", updated_at="2025-03-01")],
    )
    bronze_ingest(spark, source, namespace)
    assert stalled_shipments(spark, f"lake:{namespace}").isEmpty()
    merge_upsert(spark, source, namespace)
    stalled_df = stalled_shipments(spark, f"lake:{namespace}")
    assert collect_sorted_rows(
        stalled_df, "shipment_id", "finding", "hours_overdue"
    ) == [
        ("arrived", "record_behind", 960.0),
        ("lost", "trail_ends", 960.0),
        ("unseen", "never_scanned", 960.0),
    ]


def test_reconciliation_detects_missing_silver_row(spark, tmp_path, namespace):
    snapshots = [
        make_shipment("S1"),
        make_shipment("S1"),
        make_shipment("S2"),
        make_shipment("S3", weight_kg=0.0),
    ]
    source = write_inputs(tmp_path, raw_shipments=snapshots)

    def get_row_counts():
        count_columns = "raw_rows", "rejected_rows", "superseded_rows", "silver_rows"
        return collect_sorted_rows(
            layer_reconciliation(spark, source, namespace), *count_columns
        )

    assert get_row_counts() == [(4, 1, 1, 2)]
    silver_table = Namespace(spark, namespace).table("silver_shipments")
    silver_table.replace(
        silver_table.read().where("shipment_id = 'S1'"), silver_table.keys
    )
    assert get_row_counts() == [(4, 1, 1, 1)]


def test_counts_status_transitions_and_flags_reopened_shipments(spark, tmp_path):
    statuses = {1: "Planned", 2: "Planned", 4: "Delivered", 5: "Delayed"}
    snapshots = [
        make_shipment(status=status, updated_at=f"2025-01-0{day}")
        for day, status in statuses.items()
    ]
    assert collect_sorted_rows(
        status_transitions(spark, write_inputs(tmp_path, raw_shipments=snapshots))
    ) == [
        ("Delivered", "Delayed", 1, 24.0, True),
        ("Planned", "Delivered", 1, 48.0, False),
    ]


def test_monthly_kpis_use_point_in_time_segment(spark, tmp_path):
    days = "2025-03-10", "2025-04-10"
    shipments = [
        make_shipment(day, customer_id="C2", planned_departure_ts=day) for day in days
    ]
    source = write_inputs(
        tmp_path, raw_shipments=shipments, raw_customers=raw_customers()
    )
    assert collect_sorted_rows(segment_monthly_kpis(spark, source)) == [
        (date(2025, 3, 1), "Enterprise", 1, 1, 100.0, 1),
        (date(2025, 4, 1), "SMB", 1, 1, 100.0, 0),
    ]


def test_suggests_remediation_for_each_invalid_port_code(spark, tmp_path):
    snapshots = [
        make_shipment(code, dest_port=code) for code in (" b", " b", "D", "Z", "")
    ]
    source = write_inputs(
        tmp_path, raw_shipments=snapshots, port_additions=[make_port("D")]
    )
    assert collect_sorted_rows(dq_port_remedies(spark, source)) == [
        ("", "ask_sender", None, 1),
        (" b", "respell", "B", 2),
        ("D", "replay", "D", 1),
        ("Z", "list_port", None, 1),
    ]


def test_resend_conflicts_only_when_values_differ(spark, tmp_path):
    resends = [update(1), update(2, weight_kg=5.0, status="Delayed")]
    source = write_inputs(
        tmp_path, raw_shipments=[make_shipment()], shipment_updates=resends
    )
    assert collect_sorted_rows(
        dq_conflicting_resends(spark, source).drop("updated_at")
    ) == [("S1", date(2026, 1, 2), date(2026, 1, 1), "weight_kg,status")]


def test_detects_unknown_customers_and_incorrect_totals(spark, tmp_path):
    snapshots = [
        make_shipment("S1"),
        make_shipment("S2", customer_id="C0", total_cost_usd=5.0),
    ]
    source = write_inputs(
        tmp_path, raw_shipments=snapshots, raw_customers=raw_customers()
    )
    unknown_df = dq_unknown_customers(spark, source)
    assert collect_sorted_rows(
        unknown_df, "customer_id", "shipments", "total_spend_usd"
    ) == [("C0", 1, 5.0)]
    failures = collect_sorted_rows(
        dq_consistency_report(spark, source).where("failure_rate > 0")
    )
    rules = ["cost_adds_up", "customer_known", "row_valid"]
    assert [(row[0], row[-1]) for row in failures] == [(rule, 0.5) for rule in rules]
