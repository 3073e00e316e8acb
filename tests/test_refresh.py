from __future__ import annotations

import logging

import pytest

from quayflow.layouts import CUSTOMER, EVENT, LANE
from quayflow.plans.incremental.expected_sql import OVERWRITTEN_SHIPMENTS
from quayflow.plans.layers import expected_sql
from quayflow.plans.layers.refresh import full_refresh, incremental_refresh
from quayflow.plans.warehouse.expected_sql import (
    WAREHOUSE_CUSTOMER_MONTHS,
    WAREHOUSE_LANES,
)
from quayflow.sources.namespace import Namespace
from tests.awkward import raw_customers
from tests.support import (
    add_file,
    assert_matches_sql,
    make_port,
    collect_sorted_rows,
    make_shipment,
    list_table_commits,
    update,
    write_inputs,
)


def test_full_refresh_resumes_after_failure(
    spark, awkward, namespace, stop_before, caplog
):
    store = Namespace(spark, namespace)
    stop_before(f"stages/tables/{LANE.stage}")
    with pytest.raises(RuntimeError, match="stopped"):
        full_refresh(spark, awkward, namespace)
    assert not store.warehouse.table(LANE.table).exists
    commits_before_retry = list_table_commits(namespace)

    with caplog.at_level(logging.INFO, logger="quayflow"):
        report_df = full_refresh(spark, awkward, namespace)
    retried_tables = [
        path.parents[1].name
        for path in list_table_commits(namespace)
        if path not in commits_before_retry
    ]
    assert sorted(retried_tables) == [LANE.table, LANE.stage]
    assert "'invalid_weights': 0, 'duplicate_ids': 0" in caplog.text
    assert_matches_sql(report_df, awkward, expected_sql.REFRESHED_ROW_COUNTS)
    for layout, sql in [
        (LANE, WAREHOUSE_LANES),
        (CUSTOMER, WAREHOUSE_CUSTOMER_MONTHS),
        (EVENT, expected_sql.LATEST_EVENT_STATUS),
    ]:
        assert_matches_sql(store.warehouse.table(layout.table).read(), awkward, sql)


def test_full_refresh_starts_from_scratch_after_completed_run(
    spark, tmp_path, namespace
):
    source = write_inputs(tmp_path, raw_shipments=[make_shipment("S1")])
    full_refresh(spark, source, namespace)
    add_file(source, "raw_shipments", [make_shipment("S2", dest_port="C")])
    report_df = full_refresh(spark, source, namespace)
    assert_matches_sql(report_df, source, expected_sql.REFRESHED_ROW_COUNTS)


def test_incremental_refresh_applies_each_batch_once(
    spark, tmp_path, namespace, stop_before
):
    source = write_inputs(
        tmp_path,
        raw_shipments=[make_shipment("S1"), make_shipment("S2")],
        shipment_updates=[
            update(1, "S1", dest_port="C"),
            update(2, "S3", total_cost_usd=None),
        ],
    )
    store = Namespace(spark, namespace)
    stop_before("silver_shipments", commit=3)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental_refresh(spark, source, namespace)
    assert list(store.table("silver_shipments").notes["batches"]) == ["2026-01-01"]

    add_file(source, "shipment_updates", [update(3, "S1", customer_id="C2")])
    assert collect_sorted_rows(incremental_refresh(spark, source, namespace)) == [
        (CUSTOMER.table, 1, 2, 3, 200.0),
        (LANE.table, 2, 1, 3, 200.0),
        ("silver_shipments", 2, 3, 3, 200.0),
    ]
    silver_table = store.table("silver_shipments")
    assert silver_table.version == 4
    assert_matches_sql(silver_table.read(), source, OVERWRITTEN_SHIPMENTS)

    commits_before_rerun = list_table_commits(namespace)
    report_df = incremental_refresh(spark, source, namespace)
    assert list_table_commits(namespace) == commits_before_rerun
    assert report_df.where("rows_before != rows_after").isEmpty()


def test_incremental_refresh_enriches_batch_with_new_ports_and_customers(
    spark, tmp_path, namespace
):
    source = write_inputs(tmp_path)
    incremental_refresh(spark, source, namespace, database="named")
    add_file(source, "raw_ports", [make_port("D", "AMER")])
    add_file(source, "raw_customers", raw_customers())
    add_file(source, "shipment_updates", [update(1, customer_id="C3", dest_port="D")])
    incremental_refresh(spark, source, namespace)
    for database in ("named", "named_warehouse"):
        assert collect_sorted_rows(
            spark.table(f"{database}.{LANE.table}"), "dest_region"
        ) == [("AMER",)]
        assert collect_sorted_rows(
            spark.table(f"{database}.{CUSTOMER.table}"), "customer_name"
        ) == [("Twin",)]
