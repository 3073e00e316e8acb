"""Merge branch offices' CSV shipment records from the landing zone into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.reports import union_by_name
from quayflow.operators.rules import flag_violations
from quayflow.plans.incremental.changes import upsert_newer_snapshots
from quayflow.plans.layers.bronze import parse_landed
from quayflow.plans.layers.silver import (
    SHIPMENT_KEY,
    read_ports,
    get_or_create_silver,
    build_update_rules,
)
from quayflow.runtime import run_concurrently, materialize
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace


def classify_landed_records(lines: DataFrame, ports: DataFrame) -> DataFrame:
    """Parse landed shipment lines and add an ``outcome`` column: malformed, rejected or valid."""
    parsed_records = parse_landed(lines, "shipments", keep=["file_name", "line_id"])
    outcome = (
        F.when(F.isnotnull("corrupt_line"), "malformed")
        .when(F.col("rejected"), "rejected")
        .otherwise("valid")
    )
    flagged_records = flag_violations(parsed_records, build_update_rules(ports))
    return flagged_records.select(
        *parsed_records.columns, outcome.alias("outcome")
    ).drop("corrupt_line")


def merge_landed_shipments(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Merge landed shipment lines into silver and return outcome counts per file.

    Each record is counted once: as ``malformed``, ``rejected`` by the validation rules,
    ``inserted``, ``updated``, or ``superseded`` by another line or an existing silver row. Among
    lines with the same shipment and timestamp, the one with the highest ``line_id`` is kept.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    _, records = run_concurrently(
        lambda: get_or_create_silver(inputs, store),
        lambda: materialize(
            classify_landed_records(inputs["landing_lines"], read_ports(inputs, store))
        ),
    )
    valid_records = records.where("outcome = 'valid'")
    latest_records = get_latest_per_key(
        valid_records, SHIPMENT_KEY, ["updated_at", "line_id"]
    )
    source_files = latest_records.select(*SHIPMENT_KEY, "file_name")
    upserted_records = upsert_newer_snapshots(store, latest_records).join(
        source_files, list(SHIPMENT_KEY)
    )
    return (
        union_by_name(
            [
                records.select("file_name", "outcome"),
                upserted_records.select("file_name", "action"),
            ]
        )
        .groupBy("file_name")
        .agg(
            F.count("outcome").alias("records"),
            F.expr("count_if(outcome = 'malformed') AS malformed"),
            F.expr("count_if(outcome = 'rejected') AS rejected"),
            F.expr("count_if(outcome = 'valid') - count(action) AS superseded"),
            F.expr("count_if(action = 'insert') AS inserted"),
            F.expr("count_if(action = 'update') AS updated"),
        )
    )
