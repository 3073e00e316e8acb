from __future__ import annotations

from datetime import date

import pytest

from quayflow.layouts import CUSTOMER, LANE
from quayflow.plans.incremental.corrections import (
    batch_rollback,
    customer_change_propagation,
)
from quayflow.plans.incremental.merges import merge_upsert
from quayflow.plans.layers.refresh import incremental_refresh
from quayflow.plans.layers.silver import silver_shipments
from quayflow.sources.namespace import Namespace
from tests.awkward import customer_updates, raw_customers
from tests.support import (
    add_file,
    collect_sorted_rows,
    make_shipment,
    list_table_commits,
    update,
    write_inputs,
)


def test_interrupted_rollback_resumes_and_persists_after_rebuild(
    spark, tmp_path, namespace, stop_before
):
    source = write_inputs(
        tmp_path,
        raw_shipments=[make_shipment("raw"), make_shipment("overwritten")],
        shipment_updates=[
            update(1, "earlier", total_cost_usd=1.0),
            *[
                update(2, shipment_id, dest_port="C")
                for shipment_id in ("raw", "overwritten", "earlier", "new")
            ],
            update(3, "overwritten", total_cost_usd=3.0),
        ],
    )

    def roll_back_batch(day):
        changes_df = batch_rollback(spark, source, namespace, date(2026, 1, day))
        return collect_sorted_rows(changes_df, "shipment_id", "dest_port", "action")

    stop_before(LANE.table, commit=2)
    with pytest.raises(RuntimeError, match="stopped"):
        roll_back_batch(2)
    assert roll_back_batch(2) == [
        ("earlier", "B", "restore"),
        ("new", "C", "delete"),
        ("raw", "B", "restore"),
    ]
    for layout in (LANE, CUSTOMER):
        kpis_df = Namespace(spark, namespace).table(layout.table).read()
        assert collect_sorted_rows(kpis_df, "shipments", "total_spend_usd") == [
            (3, 104.0)
        ]

    commits_after_rollback = list_table_commits(namespace)
    add_file(source, "shipment_updates", [update(2, "late")])
    assert roll_back_batch(2) == roll_back_batch(9) == []
    assert list_table_commits(namespace) == commits_after_rollback
    assert roll_back_batch(3) == [("overwritten", "B", "restore")]

    silver_shipments(spark, source, namespace)
    rebuilt_df = merge_upsert(spark, source, namespace)
    assert collect_sorted_rows(rebuilt_df, "dest_port", "total_cost_usd") == [
        ("B", 1.0),
        *[("B", 100.0)] * 2,
    ]


def test_customer_changes_persist_after_interruption_and_refresh(
    spark, tmp_path, namespace, stop_before
):
    source = write_inputs(
        tmp_path,
        raw_shipments=[
            make_shipment(customer_id, customer_id=customer_id)
            for customer_id in ("C1", "C2", "C3", "C9")
        ],
        shipment_updates=[update(1, "C3", customer_id="C3")],
        raw_customers=raw_customers(),
        customer_updates=customer_updates(),
    )
    expected_names = [
        ("C1", ' New, "Name"\n'),
        ("C2", "Resent"),
        ("C3", None),
        ("C9", "Newcomer"),
    ]
    stop_before(CUSTOMER.table, commit=2)
    with pytest.raises(RuntimeError, match="stopped"):
        customer_change_propagation(spark, source, namespace)
    kpis_df = customer_change_propagation(spark, source, namespace)
    assert (
        collect_sorted_rows(kpis_df, "customer_id", "customer_name") == expected_names
    )

    add_file(source, "shipment_updates", [update(2, "C2", customer_id="C2")])
    Namespace(spark, namespace).table("bronze_ports").create(
        "port_code string, region string"
    )
    incremental_refresh(spark, source, namespace)
    warehouse_df = Namespace(spark, namespace).warehouse.table(CUSTOMER.table).read()
    assert (
        collect_sorted_rows(warehouse_df, "customer_id", "customer_name")
        == expected_names
    )
