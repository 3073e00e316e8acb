"""Load the gold tables into the warehouse through Parquet stages.

The lake and warehouse share only files. Each export writes to a new, empty folder that becomes the
stage once it is complete, so a stage never contains files from an earlier or partial export.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.layouts import CUSTOMER, EVENT, LANE, LAYOUTS, TableLayout
from quayflow.operators.joins import broadcast_if_small, join_null_safe
from quayflow.operators.reports import with_labels, union_by_name
from quayflow.plans.incremental.batches import (
    merge_pending,
    get_silver_and_pending_batches,
)
from quayflow.plans.incremental.changes import (
    LATEST_SNAPSHOT_POLICY,
    compute_net_changes,
    to_signed_deltas,
)
from quayflow.plans.layers.gold import (
    gold_rows,
    lane_aggregates,
    lane_kpis,
    rebuild_gold,
    with_measures,
)
from quayflow.plans.layers.silver import read_ports, with_regions
from quayflow.runtime import run_concurrently, materialize
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace, find_table
from quayflow.sources.tables import DELETED_COLUMN, CommitMetadata, Table

LANE_CHANGES_STAGE = "lane_changes"
CONTROL_TOTALS = "stage_control_totals"


def export_stage(store: Namespace, stage: str, rows: DataFrame) -> str:
    """Overwrite a stage with ``rows`` and return the folder that holds its files."""
    (folder,) = store.stages.table(stage).replace(rows).folders
    return folder


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet files of one export using their embedded schema."""
    return spark.read.parquet(folder)


def build_casts_and_errors(
    staged: DataFrame, layout: TableLayout
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build casts to the layout's warehouse types, and an error expression for each that can fail.

    Fields are matched by exact name, and missing fields become null. An error expression is null
    unless its cast fails. Lenient types never produce errors.
    """
    staged_types = dict(staged.dtypes)
    casts = {}
    errors = {}
    for name, field_type in layout.fields.items():
        staged_type = staged_types.get(name)
        text = F.col(name).cast("string")
        if staged_type is None:
            value = F.lit(None).cast(field_type.data_type)
        elif staged_type == field_type.data_type or (
            staged_type == "bigint" and field_type.json_type == "number"
        ):
            value = F.col(name).cast(field_type.data_type)
        elif field_type.lenient and staged_type == "double":
            integer_value = F.when(F.col(name) % 1 == 0, F.col(name).try_cast("bigint"))
            value = field_type.from_text(integer_value.cast("string"))
        else:
            value = field_type.from_text(text)
            if not field_type.lenient:
                message = F.concat(
                    F.lit(f"{name} is no {field_type.data_type}: "), text
                )
                errors[name] = F.when(value.isNull(), message)
        casts[name] = value.alias(name)
    return casts, errors


def cast_to_layout(
    staged: DataFrame, layout: TableLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast ``staged`` using :func:`build_casts_and_errors`, passing through the ``keep`` columns.

    A failed cast raises an error in the job that evaluates it, unless the field type is lenient.
    """
    casts, errors = build_casts_and_errors(staged, layout)
    for name, error in errors.items():
        failure = F.raise_error(F.concat(F.lit("Staged "), error))
        casts[name] = F.when(error.isNull(), casts[name]).otherwise(failure).alias(name)
    return staged.select(*casts.values(), *keep)


def load_stage(
    store: Namespace,
    folder: str,
    layout: TableLayout,
    notes: CommitMetadata | None = None,
) -> Table:
    """Create or replace a warehouse table from staged files. A failed load leaves it unchanged."""
    typed = cast_to_layout(read_stage(store.spark, folder), layout)
    return store.warehouse.table(layout.table).replace(typed, layout.keys, notes)


def compute_control_totals(staged: DataFrame) -> DataFrame:
    """Return one row with row and column counts, plus shipment and spend totals where present."""
    totals = {
        "shipments": F.coalesce(F.sum("shipments"), F.lit(0)),
        "total_spend_usd": F.sum("total_spend_usd"),
    }
    return staged.agg(
        F.count("*").alias("row_count"),
        F.lit(len(staged.columns)).alias("column_count"),
        *[
            total.alias(name)
            for name, total in totals.items()
            if name in staged.columns
        ],
    )


def export_gold_stages(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Build the three gold tables, export each to its stage, and store control totals.

    The totals are computed from the exported files so that the warehouse can validate its load.
    The control totals table also records the ``folder`` to read each stage from.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)

    def export_table(layout: TableLayout) -> DataFrame:
        folder = export_stage(
            store, layout.stage, rebuild_gold(layout, inputs, store).read()
        )
        staged = read_stage(spark, folder)
        return with_labels(
            compute_control_totals(staged), stage_name=layout.stage, folder=folder
        )

    totals = union_by_name(
        run_concurrently(*[partial(export_table, layout) for layout in LAYOUTS])
    )
    return store.table(CONTROL_TOTALS).replace(totals).read().drop("folder")


def warehouse_lane(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Stage the lane KPIs and load them into the typed warehouse table."""
    return _load_gold_to_warehouse(spark, source, namespace, LANE)


def warehouse_customer_month(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Load the monthly customer KPIs into the warehouse. An invalid month fails the load."""
    return _load_gold_to_warehouse(spark, source, namespace, CUSTOMER)


def warehouse_latest_event(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Load each shipment's latest event into the warehouse. Unparseable timestamps become null."""
    return _load_gold_to_warehouse(spark, source, namespace, EVENT)


def _load_gold_to_warehouse(
    spark: SparkSession, source: str, namespace: str | None, layout: TableLayout
) -> DataFrame:
    """Export and load the stored gold table, computing its rows on the fly if it does not exist."""
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    gold_table = find_table(layout.table, inputs.lake, store)
    rows = gold_table.read() if gold_table else gold_rows(layout, inputs, store)
    return load_stage(store, export_stage(store, layout.stage, rows), layout).read()


def lane_changes(
    shipments: DataFrame, changes: DataFrame, ports: DataFrame
) -> DataFrame:
    """Recompute the KPIs for the previous and current lanes of changed shipments.

    Each affected lane is aggregated over all its current ``shipments``. Its ``action`` is
    ``delete`` if none remain, and ``upsert`` otherwise.
    """
    affected_lanes = materialize(
        to_signed_deltas(compute_net_changes(changes)).select(*LANE.keys).distinct()
    )
    lane_shipments = join_null_safe(
        shipments, broadcast_if_small(affected_lanes), LANE.keys, "left_semi"
    )
    aggregated = (
        with_measures(lane_shipments).groupBy(*LANE.keys).agg(*lane_aggregates())
    )
    updated_kpis = join_null_safe(affected_lanes, aggregated, LANE.keys, "left").fillna(
        {"shipments": 0}
    )
    return with_regions(updated_kpis, ports).selectExpr(
        *LANE.columns, "if(shipments = 0, 'delete', 'upsert') AS action"
    )


def apply_changes(
    table: Table, staged: DataFrame, layout: TableLayout, notes: CommitMetadata
) -> Table:
    """Apply staged upserts and deletes. Both are idempotent, so they are safe to reapply."""
    typed = cast_to_layout(staged, layout, keep=["action"])
    flagged = typed.withColumn(DELETED_COLUMN, F.expr("action = 'delete'")).drop(
        "action"
    )
    return table.upsert(flagged, notes=notes)


def warehouse_lane_changes(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Merge the pending batches and sync only the affected lanes to the warehouse.

    The warehouse table's commit metadata records the last synced silver position. A full load runs
    if there is no position to resume from. Returns the staged upserts and deletes.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver, pending_batches = get_silver_and_pending_batches(inputs, store)
    ports, lane_table = read_ports(inputs, store), store.warehouse.table(LANE.table)
    start_position = silver.position
    shipments = silver.table.read()

    def ensure_initial_load() -> Table:
        if lane_table.notes.get("silver", [0])[0] == start_position[0]:
            return lane_table
        folder = export_stage(store, LANE.stage, lane_kpis(shipments, ports))
        return load_stage(store, folder, LANE, {"silver": start_position})

    lane_table, _ = run_concurrently(
        ensure_initial_load,
        lambda: merge_pending(silver, pending_batches, LATEST_SNAPSHOT_POLICY),
    )
    changes = lane_changes(
        silver.table.read(), silver.changes_after(lane_table.notes["silver"]), ports
    )
    staged = read_stage(spark, export_stage(store, LANE_CHANGES_STAGE, changes))
    apply_changes(lane_table, staged, LANE, {"silver": silver.position})
    return staged
