from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from quayflow.layouts import CUSTOMER, EVENT, LANE, NUMBER
from quayflow.plans.layers.expected_sql import UPDATED_SILVER_CTES, lane_kpis_sql
from quayflow.plans.quality.reconciliation import warehouse_reconciliation
from quayflow.plans.warehouse import branch_loads, exchange, monitoring
from quayflow.plans.warehouse.expected_sql import INGESTION_AUDIT
from quayflow.sources.namespace import Namespace
from tests.awkward import lane_payload, make_stage_records
from tests.support import (
    add_file,
    assert_matches_sql,
    parse_ts,
    create_df,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture
def store(spark, namespace):
    return Namespace(spark, namespace)


def load(store, layout, ddl, rows):
    stage_dir = exchange.export_stage(
        store, layout.stage, create_df(store.spark, ddl, rows)
    )
    return exchange.load_stage(store, stage_dir, layout).read()


def test_fields_are_matched_by_exact_name_and_cast(store):
    ddl = "extra int, shipments string, month string, customer_id int, SEGMENT string"
    loaded_df = load(
        store, CUSTOMER, ddl, [(0, "2.5", "2024-03-01 00:00:00", 7, "SMB")]
    )
    assert collect_sorted_rows(loaded_df) == [
        ("7", None, None, None, date(2024, 3, 1), Decimal(3), *[None] * 4)
    ]


def test_invalid_month_fails_load_and_preserves_existing_table(store):
    load(store, CUSTOMER, "month string", [("2024-03-01",), (None,)])
    with pytest.raises(Exception, match="Staged month is no date: 2024-02-30"):
        load(store, CUSTOMER, "month string", [("2024-04-01",), ("2024-02-30",)])
    existing_df = store.warehouse.table(CUSTOMER.table).read()
    assert collect_sorted_rows(existing_df, "month") == [(None,), (date(2024, 3, 1),)]


def test_unparseable_timestamp_loads_as_null(store):
    timestamp_rows = [("2024-03-10 02:30:00",), ("1710037800000000",), ("soon",)]
    loaded_df = load(store, EVENT, "latest_event_ts string", timestamp_rows)
    assert collect_sorted_rows(loaded_df, "latest_event_ts") == [
        (None,),
        *[(parse_ts("2024-03-10T02:30"),)] * 2,
    ]


def test_stage_excludes_files_from_previous_exports(spark, store):
    first_export_dir = exchange.export_stage(
        store, "lane", spark.range(0, 4, numPartitions=4)
    )
    second_export_dir = exchange.export_stage(store, "lane", spark.range(1))
    assert store.stages.table("lane").folders == [second_export_dir]
    assert not Path(first_export_dir).is_relative_to(second_export_dir)
    assert exchange.read_stage(spark, second_export_dir).count() == 1


def test_applying_lane_changes_matches_full_reload(spark, awkward, namespace, store):
    changes_df = exchange.warehouse_lane_changes(spark, awkward, namespace)
    assert collect_sorted_rows(changes_df.where("action = 'delete'"), *LANE.keys) == [
        ("B", "A", "Standard")
    ]
    exchange.apply_changes(store.warehouse.table(LANE.table), changes_df, LANE, {})
    assert exchange.warehouse_lane_changes(spark, awkward, namespace).isEmpty()
    full_reload_sql = (
        f"WITH {UPDATED_SILVER_CTES} SELECT * REPLACE (shipments::DECIMAL(38, 0) AS shipments) "
        f"FROM ({lane_kpis_sql('newest')})"
    )
    assert_matches_sql(
        store.warehouse.table(LANE.table).read(), awkward, full_reload_sql
    )


def test_rejected_files_are_reported_with_a_reason(spark, awkward, namespace, store):
    loaded_df = branch_loads.stage_load_lane(spark, awkward, namespace)
    assert collect_sorted_rows(
        loaded_df.where("origin_port != 'A'"), "origin_port", "dest_region"
    ) == [("12.0", '{"a":[1,true]}')]
    errors_df = store.warehouse.table("branch_lane_kpis_faults").read()
    assert collect_sorted_rows(errors_df, "file_name", "faulty_records", "reason") == [
        ("blank", 1, "total_spend_usd is no double: "),
        ("boolean", 1, "on_time_rate is no double: true"),
        ("comma", 1, "shipments is no decimal(38,0): 1,204"),
        ("cut", 1, branch_loads.NOT_JSON_OBJECT_ERROR),
        ("no-objects", 6, branch_loads.NOT_JSON_OBJECT_ERROR),
        ("not-a-number", 1, "avg_transit_hours is no double: NaN"),
        ("trailing", 2, branch_loads.NOT_JSON_OBJECT_ERROR),
    ]


def test_malformed_event_payloads_are_counted(spark, awkward, namespace, store):
    assert branch_loads.stage_load_latest_event(spark, awkward, namespace).count() == 8
    errors_df = store.warehouse.table(
        "branch_latest_shipment_event_status_faults"
    ).read()
    assert collect_sorted_rows(errors_df, "file_name", "faulty_records") == [
        ("good", 1)
    ]


def test_schema_evolution_adds_approved_columns_and_loads_each_file_once(
    spark, tmp_path, namespace, store
):
    files = {
        ("lane", "plain"): [lane_payload()],
        ("lane", "grown"): [lane_payload(co2_tonnes=2)],
    }
    source = write_inputs(tmp_path, stage_records=make_stage_records(files))
    initial_df = branch_loads.schema_evolution_load(
        spark, source, namespace, additions={}
    )
    assert initial_df.columns == ["record_id", *LANE.columns]
    errors_df = store.warehouse.table(f"{branch_loads.EVOLVING_LANES}_faults").read()
    assert collect_sorted_rows(errors_df, "file_name", "reason") == [
        ("grown", "not approved: co2_tonnes")
    ]

    add_file(
        source,
        "stage_records",
        make_stage_records({("lane", "later"): [lane_payload()]}, first_id=2),
    )
    evolved_df = branch_loads.schema_evolution_load(
        spark, source, namespace, {"co2_tonnes": NUMBER}
    )
    assert collect_sorted_rows(evolved_df, "record_id", "co2_tonnes") == [
        (0, None),
        (1, 2.0),
        (2, None),
    ]


def test_load_gate_releases_or_quarantines_entire_files(
    spark, awkward, namespace, store
):
    validation_df = monitoring.load_gate(spark, awkward, namespace)
    for table_name, condition in [
        ("gate_released", "passed"),
        ("gate_held", "NOT passed"),
    ]:
        counts_df = store.table(table_name).read().groupBy(*monitoring.FILE_KEY).count()
        assert collect_sorted_rows(counts_df) == collect_sorted_rows(
            validation_df.where(condition), *monitoring.FILE_KEY, "records"
        )


def test_load_audit_is_idempotent(spark, awkward, namespace):
    monitoring.load_audit(spark, awkward, namespace)
    assert_matches_sql(
        monitoring.load_audit(spark, awkward, namespace), awkward, INGESTION_AUDIT
    )
