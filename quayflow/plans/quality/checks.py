"""Data quality reports for the raw and silver tables. Failed checks never stop a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.joins import flag_in_lookup, filter_not_in_lookup
from quayflow.operators.profiles import (
    compute_column_counts,
    profile_columns,
    find_frequent_values,
)
from quayflow.operators.reports import with_labels, union_by_name
from quayflow.operators.rules import build_rule_report
from quayflow.plans.layers.silver import (
    build_cleaning_rules,
    read_ports,
    get_or_create_silver,
)
from quayflow.schemas import RAW_TABLES
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace

# Port code columns and grouping/join key columns, by table.
PORT_COLUMNS = {
    "raw_shipments": ["origin_port", "dest_port"],
    "raw_events": ["event_location_port"],
}
KEY_COLUMNS = {
    "raw_shipments": ["customer_id", "origin_port", "dest_port"],
    "raw_events": ["shipment_id", "event_location_port"],
}


def weight_and_duplicate_counts(shipments: DataFrame) -> DataFrame:
    """Return one row with counts of total rows, non-positive weights and duplicated IDs."""
    counts_by_id = shipments.groupBy("shipment_id").agg(
        F.count("*").alias("copies"), F.expr("count_if(weight_kg <= 0) AS weightless")
    )
    return counts_by_id.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(weightless), 0) AS invalid_weights",
        "count_if(copies > 1) AS duplicate_ids",
    )


def quality_checks(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Count non-positive weights and duplicate IDs in bronze and in the stored silver table.

    Both counts should be 0 for silver. The silver table is built first if the namespace has none.
    """
    inputs = Inputs(spark, source)
    layers = {
        "bronze": inputs["raw_shipments"],
        "silver": get_or_create_silver(inputs, Namespace(spark, namespace)).read(),
    }
    return union_by_name(
        with_labels(weight_and_duplicate_counts(df), layer=layer)
        for layer, df in layers.items()
    )


def dq_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many raw shipment rows fail each cleaning rule. A row may fail several."""
    inputs = Inputs(spark, source)
    return build_rule_report(
        inputs["raw_shipments"],
        build_cleaning_rules(read_ports(inputs)),
        one_row_per_shipment=F.expr("count(*) - count(DISTINCT shipment_id)"),
    )


def dq_required_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each required raw column, since file reads do not enforce nullability."""
    inputs = Inputs(spark, source)

    def count_required_nulls(table_name: str) -> DataFrame:
        required = [
            field.name for field in RAW_TABLES[table_name] if not field.nullable
        ]
        counts = compute_column_counts(
            inputs[table_name].select(*required), count_chars=False
        )
        return with_labels(counts, table_name=table_name)

    return union_by_name(map(count_required_nulls, RAW_TABLES)).selectExpr(
        "table_name",
        "column_name",
        "row_count AS checked",
        "null_count",
        "null_count = 0 AS passed",
    )


def dq_duplicate_ids(spark: SparkSession, source: str) -> DataFrame:
    """List IDs with multiple raw rows, counting distinct snapshots and redeliveries separately."""
    shipments = Inputs(spark, source)["raw_shipments"]
    return (
        shipments.groupBy("shipment_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("updated_at").alias("snapshots"),
            F.expr("count(*) - count(DISTINCT updated_at) AS exact_copies"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .where("row_count > 1")
    )


def find_unknown_port_references(inputs: Inputs) -> DataFrame:
    """Return one row per raw port reference that is null or missing from the port lookup."""
    port_references = union_by_name(
        inputs[table].unpivot("shipment_id", columns, "column_name", "port_code")
        for table, columns in PORT_COLUMNS.items()
    )
    return filter_not_in_lookup(
        port_references, "port_code", read_ports(inputs).select("port_code")
    )


def dq_unknown_ports(spark: SparkSession, source: str) -> DataFrame:
    """Count the affected rows and shipments for each column and unknown port code."""
    return (
        find_unknown_port_references(Inputs(spark, source))
        .groupBy("column_name", "port_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("shipment_id").alias("shipments"),
        )
    )


def dq_port_remedies(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a fix for each unknown port code and count the affected rows.

    The remedy is ``respell`` if trimming and uppercasing give a known or newly added code,
    ``replay`` if the exact code has been added, ``ask_sender`` if it is blank, and ``list_port``
    otherwise.
    """
    inputs = Inputs(spark, source)
    known_codes = read_ports(inputs).union(inputs["port_additions"]).select("port_code")
    unknown_codes = (
        find_unknown_port_references(inputs)
        .groupBy("port_code")
        .agg(F.count("*").alias("row_count"))
        .withColumn("tidied", F.upper(F.trim("port_code")))
    )
    return flag_in_lookup(unknown_codes, "tidied", known_codes, "known").selectExpr(
        "port_code",
        """CASE WHEN known AND tidied = port_code THEN 'replay'
                WHEN known THEN 'respell'
                WHEN tidied != '' THEN 'list_port'
                ELSE 'ask_sender' END AS remedy""",
        "if(known, tidied, NULL) AS suggested_code",
        "row_count",
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the cardinality and range of each raw shipment column to detect a broken feed."""
    return profile_columns(Inputs(spark, source)["raw_shipments"])


def heavy_keys(spark: SparkSession, source: str, min_share: float = 0.015) -> DataFrame:
    """Find hot keys among the customers, ports and shipment IDs in the raw feeds.

    These keys, such as a placeholder shipment ID, would cause data skew in a naive join.
    """
    inputs = Inputs(spark, source)
    return union_by_name(
        find_frequent_values(inputs[table], columns, min_share)
        for table, columns in KEY_COLUMNS.items()
    )
