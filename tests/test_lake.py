"""Test jobs run sequentially in one namespace, each reading the previous job's output."""

from __future__ import annotations

import pytest

from quayflow.plans.incremental.landed import merge_landed_shipments
from quayflow.plans.incremental.merges import merge_upsert
from quayflow.plans.insights.lanes import worst_lanes
from quayflow.plans.layers.bronze import bronze_ingest
from quayflow.plans.layers.silver import silver_shipments
from quayflow.plans.warehouse.branch_loads import stage_load_lane
from quayflow.plans.warehouse.exchange import export_gold_stages, warehouse_lane
from quayflow.plans.warehouse.monitoring import load_gate
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from tests.awkward import lane_payload, make_stage_records
from tests.support import collect_sorted_rows, make_shipment, update, write_inputs


def test_lake_load_reads_only_files_that_passed_validation(spark, tmp_path, namespace):
    files = {
        ("lane", "sound"): [lane_payload()],
        ("lane", "odd"): [lane_payload(shipments=-4)],
    }
    load_gate(
        spark,
        write_inputs(tmp_path, stage_records=make_stage_records(files)),
        namespace,
    )
    assert collect_sorted_rows(
        stage_load_lane(spark, f"lake:{namespace}", namespace), "shipments"
    ) == [(3,)]


def test_control_totals_record_folder_and_row_count_per_stage(
    spark, awkward, namespace
):
    export_gold_stages(spark, awkward, namespace)
    totals_df = Namespace(spark, namespace).table("stage_control_totals").read()
    stages = collect_sorted_rows(totals_df, "folder", "row_count")
    assert len(stages) == 3
    assert all(spark.read.parquet(folder).count() == count for folder, count in stages)


def test_lake_source_raises_on_unavailable_inputs(spark, namespace):
    inputs = Inputs(spark, f"lake:{namespace}")
    with pytest.raises(LookupError, match="has no shipment_updates"):
        inputs["shipment_updates"]
    with pytest.raises(LookupError, match="no table at .*bronze_ports"):
        inputs["raw_ports"]
    with pytest.raises(ValueError, match="no stream"):
        inputs.stream("raw_events")


def test_landed_merge_reconciles_counts_and_is_idempotent(spark, tmp_path, namespace):
    def make_csv_line(shipment_id, day, status="Planned", weight="1"):
        return (
            f"{shipment_id},C1,A,B,,,{weight},5,,,,,,,,{status},2025-01-{day}T00:00:00"
        )

    csv_lines = [
        "the header",
        make_csv_line("stored", 22, status="Delayed"),
        make_csv_line("level", 21),
        make_csv_line("tied", 10),
        make_csv_line("tied", 10, status="Cancelled"),
        make_csv_line("tied", 11, weight="0"),
        make_csv_line("", 11),
        # Intentionally malformed synthetic record.
        make_csv_line("tied", 12, weight="heavy"),
    ]
    landing_lines = [
        {
            "line_id": n,
            "dataset": "shipments",
            "file_name": "f",
            "line_no": n,
            "line_text": text,
        }
        for n, text in enumerate(csv_lines, start=1)
    ]
    existing_shipments = [make_shipment("stored"), make_shipment("level")]
    source = write_inputs(
        tmp_path, raw_shipments=existing_shipments, landing_lines=landing_lines
    )
    assert collect_sorted_rows(merge_landed_shipments(spark, source, namespace)) == [
        ("f", 7, 1, 2, 2, 1, 1)
    ]
    assert collect_sorted_rows(merge_landed_shipments(spark, source, namespace)) == [
        ("f", 7, 1, 2, 4, 0, 0)
    ]
    silver_df = Namespace(spark, namespace).table("silver_shipments").read()
    assert collect_sorted_rows(silver_df, "shipment_id", "status") == [
        ("level", "Delivered"),
        ("stored", "Delayed"),
        ("tied", "Cancelled"),
    ]
