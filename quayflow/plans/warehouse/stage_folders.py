"""Load externally populated Parquet stages whose files have different schemas.

Spark applies a single schema to each read, so tasks first inspect every file's footer. Files are
grouped by the schema of the expected columns, and each group is read and cast separately.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quayflow.layouts import LAYOUTS, TableLayout
from quayflow.operators.joins import filter_not_in_lookup
from quayflow.operators.reports import empty_frame, with_labels, union_by_name
from quayflow.plans.warehouse.exchange import build_casts_and_errors
from quayflow.runtime import run_concurrently, new_temp_path, add_package_to_worker_path
from quayflow.sources.files import Folder, resolve_filesystem
from quayflow.sources.namespace import Namespace


def read_mixed_schema_stage(
    spark: SparkSession, folder: str, layout: TableLayout
) -> DataFrame:
    """Read all staged records as ``file_name``, the typed fields, and any rejection ``reason``."""
    schema = f"file_name string, {layout.ddl}, reason string"
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"There is no stage at {folder}.")
    # A file may have column names that differ only by case. Only the exact match is used.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    case_sensitive_spark.conf.set("spark.sql.session.timeZone", "UTC")
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    dfs = [empty_frame(case_sensitive_spark, schema)]
    for schema_json, paths in _group_files_by_schema(spark, folder, layout):
        staged_df = case_sensitive_spark.read.schema(
            StructType.fromJson(json.loads(schema_json))
        ).parquet(*paths)
        casts, errors = build_casts_and_errors(staged_df, layout)
        reason = F.coalesce(F.lit(None).cast("string"), *errors.values()).alias(
            "reason"
        )
        dfs.append(
            staged_df.select(file_name.alias("file_name"), *casts.values(), reason)
        )
    temp_path = new_temp_path(spark)
    union_by_name(dfs).write.parquet(temp_path)
    return spark.read.schema(schema).parquet(temp_path)


def load_mixed_stage(store: Namespace, folder: str, layout: TableLayout) -> DataFrame:
    """Overwrite a warehouse table from files without cast errors and return per-file statistics."""
    records_df = read_mixed_schema_stage(store.spark, folder, layout)
    errors_by_file = records_df.dropna(subset="reason").groupBy("file_name")
    errors_by_file = errors_by_file.agg(
        F.count("*").alias("faulty_records"), F.min("reason").alias("reason")
    )
    rejected_files_df = (
        store.warehouse.table(f"refused_{layout.stage}_files")
        .replace(errors_by_file)
        .read()
    )
    accepted_df = filter_not_in_lookup(
        records_df, "file_name", rejected_files_df.select("file_name")
    )
    table = store.warehouse.table(layout.table)
    table.replace(
        accepted_df.select(*layout.columns, F.col("file_name").alias("_file_name"))
    )

    loaded_df = table.read_with_bookkeeping().withColumnRenamed(
        "_file_name", "file_name"
    )
    null_count = sum(F.isnull(name).cast("bigint") for name in layout.columns)
    measures = [
        F.sum(name).alias(name)
        for name in ("shipments", "total_spend_usd")
        if name in layout.fields
    ]
    for name in {"month", "latest_event_ts"} & set(layout.fields):
        timestamp = F.col(name).cast("timestamp_ntz")
        measures += [
            F.min(timestamp).alias("first_time"),
            F.max(timestamp).alias("last_time"),
        ]
    file_stats_df = (
        union_by_name(
            [records_df.select("file_name"), loaded_df.withColumn("nulls", null_count)]
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("nulls")).alias("records"),
            F.count("nulls").alias("loaded"),
            F.zeroifnull(F.sum("nulls")).alias("null_values"),
            *measures,
        )
    )
    return with_labels(file_stats_df, stage_name=layout.stage)


def load_parquet_stages(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Load the three warehouse tables from existing Parquet stages and return per-file statistics.

    ``source`` is a folder containing the ``lane``, ``customer`` and ``event`` stages, which are
    never modified. Columns match by exact name; missing columns and unparseable event timestamps
    load as null. A file with a number or month that fails to cast is rejected and listed with a
    reason in ``refused_<stage>_files``. A failed load leaves the existing table unchanged.
    """
    store = Namespace(spark, namespace)
    load_steps = [
        partial(load_mixed_stage, store, f"{source}/{layout.stage}", layout)
        for layout in LAYOUTS
    ]
    return union_by_name(run_concurrently(*load_steps))


def _group_files_by_schema(
    spark: SparkSession, folder: str, layout: TableLayout
) -> list[tuple[str, list]]:
    """Return (schema JSON, glob-escaped paths) for each distinct schema of the layout's fields."""
    expected_columns = set(layout.columns)

    def read_file_schemas(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            schemas = []
            for location in batch["path"].to_pylist():
                filesystem, path = resolve_filesystem(location)
                fields = [
                    field
                    for field in pq.read_schema(path, filesystem=filesystem)
                    if field.name in expected_columns
                ]
                fields.sort(key=lambda field: field.name)
                schemas.append(
                    from_arrow_schema(pa.schema(fields), True).toNullable().json()
                )
            yield batch.append_column("columns", pa.array(schemas, pa.string()))

    add_package_to_worker_path(spark)
    files_df = spark.read.format("binaryFile").load(folder).select("path")
    escaped_path = F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0")
    file_schemas_df = files_df.mapInArrow(
        read_file_schemas, "path string, columns string"
    )
    return (
        file_schemas_df.groupBy("columns").agg(F.collect_list(escaped_path)).collect()
    )
