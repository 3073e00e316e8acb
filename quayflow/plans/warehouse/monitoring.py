"""Stage monitoring: a pre-load quality gate, an ingestion audit, and schema drift detection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.conversions import to_number
from quayflow.functions.payloads import infer_json_field_types
from quayflow.layouts import LAYOUTS, TableLayout
from quayflow.operators.joins import join_dimension
from quayflow.plans.warehouse.branch_loads import (
    member,
    read_staged_records,
    with_json_members,
    with_expensive_column,
)
from quayflow.runtime import run_concurrently, repartition_for_parallelism
from quayflow.schemas import RELEASED_RECORDS
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace

FILE_KEY = ("stage_name", "file_name")
AUDIT_KEY = ("stage_name", "upload_date")

# Inclusive (min, max) bounds for each staged measure.
PLAUSIBLE_RANGES = {
    "shipments": (1, float("inf")),
    "total_spend_usd": (0, float("inf")),
    "on_time_rate": (0, 1),
    "delivered_rate": (0, 1),
}


def case_by_stage(build_expr: Callable[[TableLayout], Column]) -> Column:
    """Return ``build_expr(layout)`` for each record's stage, or null if it has no layout."""
    return F.coalesce(
        *[
            F.when(F.col("stage_name") == layout.stage, build_expr(layout))
            for layout in LAYOUTS
        ]
    )


def gate_verdicts(records: DataFrame) -> DataFrame:
    """Count null keys, duplicate keys and out-of-range records per file, and flag pass or fail."""
    key = case_by_stage(lambda layout: F.array(*map(member, layout.keys)))
    is_out_of_range = F.greatest(
        *[
            ~to_number(member(name)).between(*bounds)
            for name, bounds in PLAUSIBLE_RANGES.items()
        ]
    )
    key_counts_df = (
        with_json_members(records)
        .groupBy(*FILE_KEY, key.alias("key"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_out_of_range).alias("out_of_range"),
        )
        .withColumn("whole", F.expr("forall(key, part -> part IS NOT NULL)"))
    )
    return (
        key_counts_df.groupBy(*FILE_KEY)
        .agg(
            F.sum("records").alias("records"),
            F.expr("sum(if(whole, 0, records)) AS null_keys"),
            F.expr("count_if(whole AND records > 1) AS duplicate_keys"),
            F.sum("out_of_range").alias("out_of_range"),
        )
        .withColumn("passed", F.expr("null_keys + duplicate_keys + out_of_range = 0"))
    )


def load_gate(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Validate the keys and value ranges of staged files, and release only those that pass.

    The per-file results are stored and returned. Records from passing files are written to
    ``gate_released`` and all records from failing files to ``gate_held``. Stage loads that use the
    namespace as their ``lake:`` source read only the released records.
    """
    records = read_staged_records(Inputs(spark, source), *LAYOUTS)
    store = Namespace(spark, namespace)
    results_df = store.table("gate_verdicts").replace(gate_verdicts(records)).read()
    failed_files_df = results_df.where("NOT passed").select(*FILE_KEY)

    def route_records(table_name: str, join_type: str) -> None:
        store.table(table_name).replace(
            join_dimension(records, failed_files_df, FILE_KEY, join_type)
        )

    run_concurrently(
        lambda: route_records(RELEASED_RECORDS, "left_anti"),
        lambda: route_records("gate_held", "left_semi"),
    )
    return results_df


def ingestion_audit(records: DataFrame) -> DataFrame:
    """Summarize ingestion by stage and upload date.

    Reports file, record and unparseable record counts, the range of the leading key, and the days
    since the previous upload.
    """
    leading_key = case_by_stage(lambda layout: member(layout.keys[0]))
    daily_stats_df = (
        with_json_members(records)
        .withColumns({"upload_date": F.to_date("uploaded_at"), "key": leading_key})
        .groupBy(*AUDIT_KEY)
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count("*").alias("records"),
            F.expr("count_if(members IS NULL) AS unreadable"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
    previous_date = F.lag("upload_date").over(
        Window.partitionBy("stage_name").orderBy("upload_date")
    )
    return daily_stats_df.withColumn(
        "days_since_previous", F.datediff("upload_date", previous_date)
    )


def load_audit(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Upsert daily ingestion statistics for each stage into the audit table.

    Rows are keyed by stage and upload date, so a rerun updates them and earlier dates are retained
    after their files are removed from the stage.
    """
    audit_df = ingestion_audit(Inputs(spark, source)["stage_records"])
    table = (
        Namespace(spark, namespace)
        .table("load_audit")
        .create(audit_df.schema, AUDIT_KEY)
    )
    return table.upsert(audit_df).read()


def _expected_types(layout: TableLayout) -> Column:
    json_types = [field_type.json_type for field_type in layout.fields.values()]
    return F.map_from_arrays(F.lit(layout.columns), F.lit(json_types))


def schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report missing fields, added fields and JSON type changes for each staged file.

    A file has few distinct record schemas, so records are counted by schema first and only the
    distinct schemas are compared with the layouts.
    """
    records = repartition_for_parallelism(
        read_staged_records(Inputs(spark, source), *LAYOUTS), "record_id"
    )
    schema_counts_df = (
        with_expensive_column(
            records, "types", infer_json_field_types(F.col("payload"))
        )
        .where("types IS NOT NULL")
        .selectExpr(*FILE_KEY, "map_keys(types) AS names", "map_values(types) AS kinds")
        .groupBy(*FILE_KEY, "names", "kinds")
        .count()
    )
    # A duplicate field name within a record counts once, using the type of its first occurrence.
    fields_df = schema_counts_df.withColumn(
        "expected", case_by_stage(_expected_types)
    ).selectExpr("*", "explode(array_union(map_keys(expected), names)) AS field_name")
    drift_type = F.expr("""CASE
        WHEN NOT array_contains(names, field_name) THEN 'missing'
        WHEN NOT map_contains_key(expected, field_name) THEN 'added'
        WHEN kinds[array_position(names, field_name) - 1] NOT IN ('null', expected[field_name])
            THEN 'retyped' END""")
    return (
        fields_df.withColumn("drift", drift_type)
        .where("drift IS NOT NULL")
        .groupBy(*FILE_KEY, "field_name", "drift")
        .agg(F.sum("count").alias("records"))
    )
