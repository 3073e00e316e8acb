from __future__ import annotations

from datetime import date

import pytest

from quayflow.operators.merge import MergeSourceError
from quayflow.plans.incremental import expected_sql
from quayflow.plans.incremental.batches import filter_batches
from quayflow.plans.incremental.changes import MergePolicyError
from quayflow.plans.incremental.high_water import incremental_load
from quayflow.plans.incremental.history import (
    read_valid_snapshots,
    build_version_history,
)
from quayflow.plans.incremental.live_kpis import lane_kpis_incremental
from quayflow.plans.incremental.merges import (
    merge_change_log,
    merge_idempotent,
    merge_newer_only,
    merge_upsert,
)
from quayflow.plans.layers.silver import silver_shipments, get_or_create_silver
from quayflow.plans.quality.rejects import quarantine_replay
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import Table
from tests.support import (
    add_file,
    assert_matches_sql,
    parse_ts,
    collect_sorted_rows,
    make_shipment,
    list_table_commits,
    update,
    write_inputs,
)


@pytest.fixture
def source(tmp_path):
    """Write inputs where S1 changes lane in batch 1 and an older S1 snapshot arrives in batch 2."""
    return write_inputs(
        tmp_path / "source",
        raw_shipments=[
            make_shipment("S1", updated_at="2025-06-01"),
            make_shipment("S2", dest_port="C"),
        ],
        shipment_updates=[
            update(1, "S1", updated_at="2025-07-01", dest_port="C", total_cost_usd=0.1),
            update(2, "S1", updated_at="2025-06-30T12:00", status="Planned"),
            update(2, "S3", updated_at="2025-06-30", origin_port="B"),
        ],
    )


def test_only_conditional_merge_keeps_newer_snapshot(spark, source):
    def get_s1_status(job):
        return collect_sorted_rows(
            job(spark, source).where("shipment_id = 'S1'"), "status"
        )

    assert get_s1_status(merge_upsert) == [("Planned",)]
    assert get_s1_status(merge_newer_only) == [("Delivered",)]


def test_merge_rejects_raw_batch_with_duplicate_or_null_ids(spark, awkward, namespace):
    inputs = Inputs(spark, awkward)
    silver_table = get_or_create_silver(inputs, Namespace(spark, namespace))
    with pytest.raises(
        MergeSourceError, match="1 rows without shipment_id and 1 repeated"
    ):
        silver_table.merge(filter_batches(inputs["shipment_updates"], date(2026, 1, 1)))
    assert len(list_table_commits(namespace)) == 1


def test_high_water_mark_advances_atomically_with_merge(
    spark, source, namespace, stop_before
):
    stop_before("silver_shipments", commit=3)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental_load(spark, source, namespace)
    store = Namespace(spark, namespace)
    assert store.table("silver_shipments").notes["mark"] == "2025-07-01T00:00:00"

    add_file(
        source, "shipment_updates", [update(3, "S4", updated_at="2025-06-30T00:00:01")]
    )
    assert collect_sorted_rows(
        incremental_load(spark, source, namespace), "shipment_id", "updated_at"
    ) == [
        ("S1", parse_ts("2025-07-01")),
        ("S2", parse_ts("2025-01-21")),
        ("S4", parse_ts("2025-06-30T00:00:01")),
    ]


def test_incremental_kpis_are_recomputed_when_silver_is_rebuilt(
    spark, source, namespace
):
    lane_kpis_incremental(spark, source, namespace)
    add_file(source, "raw_shipments", [make_shipment("S9", origin_port="C")])
    silver_shipments(spark, source, namespace)
    kpis_df = lane_kpis_incremental(spark, source, namespace)
    assert_matches_sql(kpis_df, source, expected_sql.LATEST_LANE_KPIS)


@pytest.mark.parametrize(
    "first, second",
    [(merge_upsert, merge_newer_only), (incremental_load, merge_change_log)],
)
def test_rejects_conflicting_merge_policy(spark, source, namespace, first, second):
    first(spark, source, namespace)
    with pytest.raises(MergePolicyError, match="later batch wins"):
        second(spark, source, namespace)


@pytest.mark.parametrize(
    "job, sql",
    [
        (merge_upsert, expected_sql.OVERWRITTEN_SHIPMENTS),
        (merge_newer_only, expected_sql.LATEST_SHIPMENTS),
    ],
    ids=["later batch wins", "newest wins"],
)
def test_late_file_for_applied_batch_is_merged_in_batch_order(
    spark, source, namespace, job, sql
):
    job(spark, source, namespace)
    late_updates = [
        update(1, "S3", updated_at="2025-06-30", status="Delayed"),
        update(1, "S4"),
    ]
    add_file(source, "shipment_updates", late_updates)
    assert_matches_sql(job(spark, source, namespace), source, sql)


@pytest.mark.parametrize(
    "job", [merge_newer_only, incremental_load, lane_kpis_incremental]
)
def test_silver_lookup_runs_once_for_all_batches(spark, source, monkeypatch, job):
    scanned_tables = []
    original_lookup = Table.base_matching
    monkeypatch.setattr(
        Table,
        "base_matching",
        lambda self, ids: scanned_tables.append(self) or original_lookup(self, ids),
    )
    job(spark, source)
    assert sum(table.path.endswith("silver_shipments") for table in scanned_tables) == 1


def test_idempotency_report_detects_merge_that_duplicates_rows(
    spark, source, monkeypatch
):
    def read_without_deduplication(table):
        return table._scan(
            [*table._manifest.base, *table._manifest.patches], table.schema
        )

    monkeypatch.setattr(Table, "read_with_bookkeeping", read_without_deduplication)
    assert collect_sorted_rows(merge_idempotent(spark, source), "target_rows") == [
        (3,),
        (4,),
        (6,),
        (8,),
    ]


def test_incremental_kpis_add_and_retract_extreme_costs_without_precision_loss(
    spark, tmp_path
):
    updates = [
        update(1, "S1", total_cost_usd=1e30),
        update(1, "S3", total_cost_usd=-1e300, dest_port="C"),
        update(2, "S1", total_cost_usd=0.25),
        update(2, "S4", dest_port="C"),
    ]
    source = write_inputs(
        tmp_path, raw_shipments=[make_shipment("S2")], shipment_updates=updates
    )
    kpis_df = lane_kpis_incremental(spark, source)
    assert collect_sorted_rows(kpis_df, "dest_port", "total_spend_usd") == [
        ("B", 100.25),
        ("C", -1e300),
    ]


def test_version_history_is_unchanged_when_hot_key_is_split(spark, sample):
    history_df = build_version_history(
        read_valid_snapshots(Inputs(spark, sample)), rows_per_task=2
    )
    assert_matches_sql(history_df, sample, expected_sql.SHIPMENT_VERSIONS)
