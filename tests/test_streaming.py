"""Streaming results must match the reference SQL regardless of ordering, batching or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayflow.plans.incremental.expected_sql import LATEST_SHIPMENTS
from quayflow.plans.incremental.merges import merge_newer_only
from quayflow.plans.layers.expected_sql import LATEST_EVENT_STATUS
from quayflow.plans.layers.silver import silver_shipments
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import Table
from quayflow.streaming import events, landing, shipments
from quayflow.streaming.runner import ROCKSDB_STATE_STORE_CONF, TriggerConfig
from tests.awkward import raw_customers
from tests.support import (
    add_file,
    assert_matches_sql,
    make_event,
    collect_sorted_rows,
    make_shipment,
    update,
    write_inputs,
)


def test_overdue_alert_fires_as_event_time_advances_and_clears_on_late_arrival(
    spark, tmp_path, namespace
):
    source = write_inputs(
        tmp_path / "source", raw_events=[make_event("S1", "2025-01-01", "Departed")]
    )

    def collect_alerts():
        overdue_df = events.stream_overdue_shipments(spark, source, namespace)
        return collect_sorted_rows(overdue_df, "shipment_id", "hours_at_sea")

    assert collect_alerts() == []
    add_file(source, "raw_events", [make_event("S2", "2025-02-01", "Booked")])
    assert collect_alerts() == [("S1", 744.0)]
    add_file(source, "raw_events", [make_event("S1", "2025-01-20", "Arrived")])
    assert collect_alerts() == []


def test_micro_batch_writes_only_affected_shipments(spark, tmp_path, namespace):
    departure_events = [
        make_event(f"S{n}", "2025-01-01", "Departed") for n in range(20)
    ]
    source = write_inputs(
        tmp_path / "source",
        raw_events=[*departure_events, make_event("S0", "2025-03-01")],
    )
    add_file(source, "raw_events", [make_event("S1", "2025-03-02")])
    overdue_df = events.stream_overdue_shipments(
        spark, source, namespace, TriggerConfig(max_files=1)
    )
    assert overdue_df.count() == 18
    for name in (events.AT_SEA, events.OVERDUE):
        written_df = spark.read.parquet(f"{namespace}/tables/{name}/v3-*")
        assert collect_sorted_rows(written_df, "shipment_id") == [("S1",)]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, awkward, namespace
):
    events.stream_latest_event_status(spark, awkward, namespace)
    checkpoint_dir = Path(
        Namespace(spark, namespace).checkpoint("stream_latest_event_status")
    )
    assert list(checkpoint_dir.glob("state/**/*.changelog"))
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF)


def test_stream_reprocesses_input_when_silver_is_rebuilt(spark, awkward, namespace):
    shipments.stream_upsert(spark, awkward, namespace)
    silver_shipments(spark, awkward, namespace)
    silver_df = shipments.stream_upsert(spark, awkward, namespace)
    assert_matches_sql(silver_df, awkward, LATEST_SHIPMENTS)


def test_micro_batches_do_not_scan_silver_even_after_compaction(
    spark, tmp_path, namespace, monkeypatch
):
    source = write_inputs(
        tmp_path / "source",
        raw_shipments=[make_shipment("S1"), make_shipment("S2"), make_shipment("S3")],
        shipment_updates=[update(1, "S1", updated_at="2025-03-01")],
    )

    def run_stream():
        with monkeypatch.context() as patch:
            patch.delattr(Table, "base_matching")
            return shipments.stream_upsert(spark, source, namespace)

    run_stream()
    add_file(source, "shipment_updates", [update(2, "S2", updated_at="2025-03-01")])
    merge_newer_only(spark, source, namespace)
    run_stream()
    Namespace(spark, namespace).table("silver_shipments").compact()
    late_updates = [
        update(3, f"S{n}", updated_at="2025-02-01", status="Delayed")
        for n in range(1, 5)
    ]
    add_file(source, "shipment_updates", late_updates)
    assert collect_sorted_rows(
        run_stream().where("status = 'Delayed'"), "shipment_id"
    ) == [("S3",), ("S4",)]


def test_stream_recovers_when_compaction_runs_between_failure_and_retry(
    spark, tmp_path, namespace, stop_before, bucketed
):
    source = write_inputs(
        tmp_path / "source",
        raw_shipments=[make_shipment("S1")],
        shipment_updates=[update(1, "S1", updated_at="2025-03-01")],
    )
    shipments.stream_upsert(spark, source, namespace)
    add_file(source, "shipment_updates", [update(2, "S1", updated_at="2025-02-01")])
    stop_before("silver_shipments")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        shipments.stream_upsert(spark, source, namespace)
    Namespace(spark, namespace).table("silver_shipments").compact()
    assert_matches_sql(
        shipments.stream_upsert(spark, source, namespace), source, LATEST_SHIPMENTS
    )


def test_customer_update_propagates_to_months_without_new_shipments(
    spark, tmp_path, namespace
):
    first_record, *later_records = raw_customers()
    source = write_inputs(
        tmp_path, raw_shipments=[make_shipment("S1")], raw_customers=[first_record]
    )

    def collect_customer_kpis():
        kpis_df = shipments.stream_customer_monthly_kpis(spark, source, namespace)
        return collect_sorted_rows(kpis_df, "customer_name", "segment", "shipments")

    assert collect_customer_kpis() == [("Old Name", "SMB", 1)]
    add_file(source, "raw_customers", later_records)
    assert collect_customer_kpis() == [(' New, "Name"\n', None, 1)]
