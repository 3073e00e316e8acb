"""Query plan tests for performance at scale: scan pruning, shuffle counts and data skew."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from quayflow import runtime
from quayflow.jobs import JOB_GROUPS, discover_jobs
from quayflow.operators.joins import join_skewed
from quayflow.operators.sequences import sequence_rows
from quayflow.plans.layers.silver import enrich_shipments, build_silver_from_raw
from quayflow.sources.inputs import Inputs
from tests.support import get_plan_operators, get_query_plan, collect_sorted_rows

REPORTS = {
    name: job
    for area in ("Layers", "Incremental loads", "Data quality", "Warehouse", "Reports")
    for name, job in discover_jobs(*JOB_GROUPS[area]).items()
    if "namespace" not in inspect.signature(job).parameters
}


def test_silver_uses_one_shuffle_between_window_group_limits(spark, tiny):
    silver_df = build_silver_from_raw(Inputs(spark, tiny))
    operators = [
        name
        for name in get_plan_operators(silver_df)
        if name in ("Exchange", "WindowGroupLimit")
    ]
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    assert re.search(
        r"PushedFilters: .*IsNotNull\(weight_kg\)", get_query_plan(silver_df)
    )


def test_large_dimensions_are_not_broadcast(spark, tiny, no_broadcast):
    enriched_df = enrich_shipments(spark, tiny)
    assert "BroadcastExchange" not in get_plan_operators(enriched_df)
    assert get_query_plan(enriched_df).count("raw_shipments.parquet") == 1


def test_salted_join_broadcasts_only_hot_keys(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = spark.range(300).selectExpr("if(id % 3 = 0, 7, id) AS key")
    dimension_df = spark.range(300).selectExpr("id AS key", "-id AS attribute")
    plan = get_query_plan(join_skewed(fact_df, dimension_df, ["key"], rows_per_task=50))
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert broadcast_inputs and all("_tasks" in columns for columns in broadcast_inputs)


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_no_cross_joins_or_python_udfs(spark, awkward, name):
    operators = " ".join(get_plan_operators(REPORTS[name](spark, awkward)))
    assert not re.findall("Cartesian|NestedLoop|Python|Pandas", operators)


def test_input_is_repartitioned_only_when_parallelism_is_low(spark, tiny, monkeypatch):
    records_df = Inputs(spark, tiny)["stage_records"]
    partition_ids_df = (
        runtime.repartition_for_parallelism(records_df, "record_id")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > spark.sparkContext.defaultParallelism / 2
    monkeypatch.setattr(runtime, "ROW_GROUP_BYTES", 1)
    assert "Exchange" not in get_plan_operators(
        runtime.repartition_for_parallelism(records_df, "record_id")
    )


@pytest.mark.parametrize(
    "seconds",
    ["id / 1e6", "id * 60", "if(id = 0, 2e11, id * 60)"],
    ids=["one burst", "weeks", "weeks and a wrong clock"],
)
def test_sequence_rows_splits_hot_key_across_partitions(spark, setting, seconds):
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(40_000).selectExpr(
        "'hot' AS key",
        f"timestamp_ntz '2025-01-01' + INTERVAL 1 SECOND * ({seconds}) AS time",
    )
    sequenced_df = sequence_rows(skewed_df, ["key"], ["time"])
    partition_stats_df = sequenced_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("position")
    )
    _, row_counts, position_sums = zip(*collect_sorted_rows(partition_stats_df))
    assert max(row_counts) < 10_000
    assert sum(position_sums) == sum(range(40_001))


def test_sequence_rows_uses_one_shuffle_and_one_sort_without_skew(spark, tiny):
    snapshots_df = Inputs(spark, tiny)["shipment_updates"]
    sequenced_df = sequence_rows(
        snapshots_df, ["shipment_id"], ["updated_at"], prefer=["batch_date"]
    )
    expensive_operators = [
        name
        for name in get_plan_operators(sequenced_df)
        if name in ("Scan", "Exchange", "Sort")
    ]
    assert expensive_operators == ["Scan", "Exchange", "Sort"]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = runtime.materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_materialize_with_cleanup_removes_only_its_own_intermediates(spark):
    existing_df = runtime.materialize(spark.range(2))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(
            runtime.materialize(existing_df.selectExpr("id + 1 AS id"))
        )
        return intermediate_dfs[0]

    assert collect_sorted_rows(runtime.materialize_with_cleanup(spark, build)) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(existing_df) == [(0,), (1,)]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        intermediate_dfs[0].collect()
