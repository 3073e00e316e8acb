"""Load the untyped records that branch offices stage for the warehouse.

One invalid record rejects its whole file, so that the office can correct and resend the file
without duplicating the other records. Payloads are parsed once. Errors are aggregated to one row
per file and persisted before the load, which then joins against that report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.payloads import infer_json_field_types, parse_json_fields
from quayflow.layouts import CUSTOMER, EVENT, LANE, NUMBER, TEXT, FieldType, TableLayout
from quayflow.operators.joins import filter_not_in_lookup
from quayflow.runtime import cached, run_concurrently, repartition_for_parallelism
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import Table

LINEAGE_COLUMNS = ("file_name", "record_id")
NOT_JSON_OBJECT_ERROR = "payload is no JSON object"
APPROVED_LANE_ADDITIONS = {"co2_tonnes": NUMBER, "source_branch": TEXT}
EVOLVING_LANES = "branch_lane_kpis_evolving"


def read_staged_records(inputs: Inputs, *layouts: TableLayout) -> DataFrame:
    """Read the staged records that belong to any of ``layouts``."""
    stages = [layout.stage for layout in layouts]
    return inputs["stage_records"].where(F.col("stage_name").isin(stages))


def with_expensive_column(
    records: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is expensive to compute.

    Exploding a one-element array prevents Spark from inlining the expression into every filter and
    projection that uses the column.
    """
    return records.withColumn(name, F.explode(F.array(expression)))


def with_json_members(records: DataFrame) -> DataFrame:
    """Parse the payload into a ``members`` string map, or null if it is not a JSON object."""
    return with_expensive_column(
        repartition_for_parallelism(records, "record_id"),
        "members",
        parse_json_fields(F.col("payload")),
    )


def member(name: str) -> Column:
    """Return a JSON field as a string, or null if it is missing or null.

    Requires the ``members`` column from :func:`with_json_members`.
    """
    return F.try_element_at("members", F.lit(name))


def cast_fields(fields: Mapping[str, FieldType]) -> dict[str, Column]:
    """Cast the fields parsed by :func:`with_json_members` to their warehouse types."""
    return {
        name: field_type.from_text(member(name)) for name, field_type in fields.items()
    }


def get_conversion_error(fields: Mapping[str, FieldType]) -> Column:
    """Return a record's first parse or cast error, or null if there is none.

    Requires the ``members`` column and the typed field columns.
    """
    error = F.when(F.isnull("members"), NOT_JSON_OBJECT_ERROR)
    for name, field_type in fields.items():
        if field_type is not TEXT and not field_type.lenient:
            text = member(name)
            message = F.concat(F.lit(f"{name} is no {field_type.data_type}: "), text)
            error = error.when(text.isNotNull() & F.isnull(name), message)
    return error


def get_schema_error(
    required: Mapping[str, FieldType], optional: Mapping[str, FieldType]
) -> Column:
    """Return the first schema violation in a record's ``types`` column, or null if it is valid."""
    allowed = {**required, **optional}
    field_names = F.map_keys("types")
    type_mismatches = [
        F.when(
            ~F.try_element_at("types", F.lit(name)).isin("null", field_type.json_type),
            name,
        )
        for name, field_type in allowed.items()
    ]
    violations = {
        "missing": F.array_except(F.lit(list(required)), field_names),
        "not approved": F.array_except(field_names, F.lit(list(allowed))),
        "retyped": F.array_compact(F.array(*type_mismatches)),
    }
    error = F.when(F.isnull("types"), NOT_JSON_OBJECT_ERROR)
    for label, invalid_fields in violations.items():
        message = F.concat(F.lit(f"{label}: "), F.array_join(invalid_fields, ","))
        error = error.when(F.size(invalid_fields) > 0, message)
    return error


def convert_records(
    records: DataFrame, fields: Mapping[str, FieldType], *extra_errors: Column
) -> DataFrame:
    """Return the lineage columns, typed ``fields`` and rejection ``reason`` for each record.

    Requires the ``members`` column from :func:`with_json_members`.
    """
    reason = F.coalesce(*extra_errors, get_conversion_error(fields)).alias("reason")
    return records.withColumns(cast_fields(fields)).select(
        *LINEAGE_COLUMNS, *fields, reason
    )


def summarize_errors_by_file(converted: DataFrame) -> DataFrame:
    """Return the invalid record count and first error for each file that has errors."""
    return (
        converted.where("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("faulty_records"),
            F.min("record_id").alias("first_record_id"),
            F.min_by("reason", "record_id").alias("reason"),
        )
    )


def reject_invalid_files(converted: DataFrame, error_table: Table) -> DataFrame:
    """Report files with invalid records in ``error_table`` and return the other files' records."""
    rejected_files = (
        error_table.replace(summarize_errors_by_file(converted))
        .read()
        .select("file_name")
    )
    return filter_not_in_lookup(converted, "file_name", rejected_files).drop("reason")


def _get_branch_tables(store: Namespace, name: str) -> tuple[Table, Table]:
    return store.warehouse.table(name), store.warehouse.table(f"{name}_faults")


def _get_branch_table_name(layout: TableLayout) -> str:
    return "branch_" + layout.table.removeprefix("gold_")


def _load_valid_files(
    spark: SparkSession, source: str, namespace: str | None, layout: TableLayout
) -> DataFrame:
    records = with_json_members(read_staged_records(Inputs(spark, source), layout))
    table, error_table = _get_branch_tables(
        Namespace(spark, namespace), _get_branch_table_name(layout)
    )
    with cached(convert_records(records, layout.fields)) as converted:
        return table.replace(
            reject_invalid_files(converted, error_table).drop("file_name")
        ).read()


def stage_load_lane(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the branch lane table with the records from valid staged files.

    Missing fields load as null. A file with a malformed record or an invalid numeric value is
    rejected, and listed with its reason in the table ``branch_lane_kpis_faults``.
    """
    return _load_valid_files(spark, source, namespace, LANE)


def stage_load_customer_month(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the branch customer-month table with the records from valid staged files.

    Files are rejected as in :func:`stage_load_lane`, and also if a month is not a valid date.
    """
    return _load_valid_files(spark, source, namespace, CUSTOMER)


def stage_load_latest_event(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Overwrite the branch event-status table, loading unparseable timestamps as null.

    Files are never rejected. Payloads that are not JSON objects are skipped, and counted per file
    in the table ``branch_latest_shipment_event_status_faults``.
    """
    records = with_json_members(read_staged_records(Inputs(spark, source), EVENT))
    table, error_table = _get_branch_tables(
        Namespace(spark, namespace), _get_branch_table_name(EVENT)
    )
    with cached(convert_records(records, EVENT.fields)) as converted:
        run_concurrently(
            lambda: table.replace(
                converted.where("reason IS NULL").drop("file_name", "reason")
            ),
            lambda: error_table.replace(summarize_errors_by_file(converted)),
        )
    return table.read()


def schema_evolution_load(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    additions: Mapping[str, FieldType] = APPROVED_LANE_ADDITIONS,
) -> DataFrame:
    """Append new lane files, limiting schema evolution to the approved ``additions``.

    A file with a missing field, unapproved field or type mismatch is rejected and reported. It is
    revalidated on every run, so it can load once its new field is approved. Each stored row records
    its source file, so no file is loaded twice. New columns are null for previously loaded rows.
    """
    table, error_table = _get_branch_tables(Namespace(spark, namespace), EVOLVING_LANES)
    table.create(f"file_name string, record_id bigint, {LANE.ddl}")
    fields = {**LANE.fields, **additions}

    records = read_staged_records(Inputs(spark, source), LANE)
    new_records = filter_not_in_lookup(
        records, "file_name", table.read().select("file_name").distinct()
    )
    parsed = with_expensive_column(
        with_json_members(new_records),
        "types",
        infer_json_field_types(F.col("payload")),
    )
    with cached(
        convert_records(parsed, fields, get_schema_error(LANE.fields, additions))
    ) as converted:
        table.append(reject_invalid_files(converted, error_table))
    return table.read().drop("file_name")
