"""Bronze layer: unmodified copies of the raw input, and the upstream CSV landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.operators.profiles import compute_column_counts
from quayflow.operators.reports import with_labels, union_by_name
from quayflow.runtime import cached, run_concurrently, repartition_for_parallelism
from quayflow.schemas import BRONZE_TABLES, EVENTS, SHIPMENTS
from quayflow.sources.inputs import Inputs
from quayflow.sources.landing import (
    LANDING_FOLDERS,
    resolve_landing_path,
    parse_lines,
    read_landing,
    write_landing,
)
from quayflow.sources.namespace import Namespace

# Schemas of the datasets that branch offices deliver as CSV lines.
LANDED_DATASETS = {"shipments": SHIPMENTS, "events": EVENTS}


def parse_landed(
    lines: DataFrame, dataset: str, keep: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Parse the landed CSV ``lines`` for one dataset, skipping headers and blank lines."""
    data_lines = lines.where(F.col("dataset") == dataset).where(
        r"line_no != 1 AND line_text RLIKE '\\S'"
    )
    return parse_lines(
        repartition_for_parallelism(data_lines, "line_id"),
        LANDED_DATASETS[dataset],
        keep,
    )


def split_malformed_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into well-formed and malformed. Only malformed rows keep ``corrupt_line``."""
    well_formed = parsed.where("corrupt_line IS NULL").drop("corrupt_line")
    return well_formed, parsed.where("corrupt_line IS NOT NULL")


def bronze_ingest(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Copy the four raw tables into bronze and profile every column written.

    Nothing is cleaned, so downstream layers can always be rebuilt from bronze. The report is
    computed from the stored copies and counts rows, nulls and, for string columns, characters.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)

    def ingest_table(name: str) -> DataFrame:
        bronze_table = store.table(name).replace(inputs[BRONZE_TABLES[name]])
        return with_labels(compute_column_counts(bronze_table.read()), table_name=name)

    return union_by_name(
        run_concurrently(*[partial(ingest_table, name) for name in BRONZE_TABLES])
    )


def preview_shipments(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the most recently updated raw shipment rows as a preview of the input."""
    shipments = Inputs(spark, source)["raw_shipments"]
    return shipments.orderBy(F.desc("updated_at"), "shipment_id").limit(rows)


def landing_csv_export(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write the four raw tables to CSV landing folders, then read back and return the events.

    Events contain free text, so their round trip reveals any data loss caused by CSV quoting.
    """
    inputs = Inputs(spark, source)
    landing_root = Namespace(spark, namespace).landing
    write_landing(
        spark,
        landing_root,
        {folder: inputs[name] for name, folder in LANDING_FOLDERS.items()},
    )
    events_path = resolve_landing_path(
        spark, landing_root, LANDING_FOLDERS["raw_events"]
    )
    return read_landing(spark, events_path, EVENTS).select(*EVENTS.names)


def landing_read_shipments(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Load landed shipment lines into bronze, quarantining the malformed ones.

    Returns both loaded and quarantined rows; ``corrupt_line`` is set on the quarantined rows.
    """
    return _load_landed(spark, source, namespace, "shipments")


def landing_read_events(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Load landed event lines into bronze, quarantining the malformed ones.

    Returns both loaded and quarantined rows; ``corrupt_line`` is set on the quarantined rows.
    """
    return _load_landed(spark, source, namespace, "events")


def _load_landed(
    spark: SparkSession, source: str, namespace: str | None, dataset: str
) -> DataFrame:
    store = Namespace(spark, namespace)
    with cached(
        parse_landed(Inputs(spark, source)["landing_lines"], dataset)
    ) as parsed:
        well_formed, malformed = split_malformed_records(parsed)
        tables = run_concurrently(
            lambda: store.table(f"bronze_landed_{dataset}").replace(well_formed),
            lambda: store.table(f"quarantine_landed_{dataset}").replace(malformed),
        )
    return union_by_name(table.read() for table in tables)
