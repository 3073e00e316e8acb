"""Streaming ingestion of CSV lines from the landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.reports import with_labels, union_by_name
from quayflow.plans.layers.bronze import (
    LANDED_DATASETS,
    parse_landed,
    split_malformed_records,
)
from quayflow.runtime import cached, run_concurrently
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)


def stream_bronze_ingest(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each landed line exactly once to its dataset's bronze or quarantine table.

    Returns the loaded and quarantined line counts per file, computed from the stored tables.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    bronze_tables, quarantine_tables = {}, {}
    for dataset, schema in LANDED_DATASETS.items():
        schema_ddl = f"file_name string, {schema.toNullable().toDDL()}"
        bronze_tables[dataset] = store.table(f"bronze_streamed_{dataset}").create(
            schema_ddl
        )
        quarantine_tables[dataset] = store.table(
            f"quarantine_streamed_{dataset}"
        ).create(f"{schema_ddl}, corrupt_line string")

    def ingest_dataset(batch: MicroBatch, dataset: str) -> None:
        with cached(parse_landed(batch.rows, dataset)) as parsed_df:
            valid_df, malformed_df = split_malformed_records(parsed_df)
            run_concurrently(
                lambda: batch.append_once(bronze_tables[dataset], valid_df),
                lambda: batch.append_once(quarantine_tables[dataset], malformed_df),
            )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            *[partial(ingest_dataset, batch, dataset) for dataset in LANDED_DATASETS]
        )

    landing_stream = inputs.stream("landing_lines", pace.max_files)
    run_stream("stream_bronze_ingest", landing_stream, store, pace, process_batch)
    line_outcomes = union_by_name(
        with_labels(table.read().select("file_name"), dataset=dataset, outcome=outcome)
        for outcome, tables in (
            ("loaded", bronze_tables),
            ("quarantined", quarantine_tables),
        )
        for dataset, table in tables.items()
    )
    return line_outcomes.groupBy("dataset", "file_name").agg(
        F.expr("count_if(outcome = 'loaded') AS loaded"),
        F.expr("count_if(outcome = 'quarantined') AS quarantined"),
    )
