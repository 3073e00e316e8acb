"""Entry points that run the pipeline end to end.

Each table records its upstream versions in the same commit as its data. A step is skipped when that
metadata is current, so a restart resumes at the first unfinished step and needs no other state.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.layouts import CUSTOMER, EVENT, LANE, LAYOUTS, TableLayout
from quayflow.operators.merge import with_previous
from quayflow.operators.reports import with_labels, union_by_name
from quayflow.plans.incremental.batches import (
    merge_pending,
    get_silver_and_pending_batches,
)
from quayflow.plans.incremental.changes import LATEST_BATCH_POLICY, SilverMergeTarget
from quayflow.plans.incremental.live_kpis import (
    IncrementalKpiTable,
    get_incremental_customer_kpis,
    get_incremental_lane_kpis,
)
from quayflow.plans.layers.gold import latest_event_status
from quayflow.plans.layers.silver import (
    CUSTOMER_KEY,
    SHIPMENT_KEY,
    SILVER_CUSTOMERS,
    SILVER_SHIPMENTS,
    clean_shipments,
    current_customers,
    with_added_ports,
)
from quayflow.plans.quality.checks import weight_and_duplicate_counts
from quayflow.plans.warehouse.exchange import cast_to_layout
from quayflow.runtime import run_concurrently, materialize
from quayflow.schemas import BRONZE_TABLES
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import Table

logger = logging.getLogger(__name__)

QUALITY_REPORT = "silver_quality_report"


def refresh_derived_table(
    table: Table,
    transform: Callable[..., DataFrame],
    *upstream: Table,
    keys: Sequence[str] = (),
) -> Table:
    """Overwrite ``table`` with ``transform`` applied to the upstream tables, unless up to date."""
    upstream_versions = [parent.changed_at for parent in upstream]
    if table.notes.get("built_from") != upstream_versions:
        df = transform(*[parent.read() for parent in upstream])
        table.replace(df, keys, {"built_from": upstream_versions})
    return table


def sync_to_warehouse(store: Namespace, layout: TableLayout, gold: Table) -> DataFrame:
    """Refresh the staging and warehouse tables from ``gold`` and return the warehouse rows."""
    stage = refresh_derived_table(store.stages.table(layout.stage), lambda df: df, gold)
    cast_columns = partial(cast_to_layout, layout=layout)
    return refresh_derived_table(
        store.warehouse.table(layout.table), cast_columns, stage, keys=layout.keys
    ).read()


def full_refresh(
    spark: SparkSession, source: str, namespace: str | None = None, database: str = ""
) -> DataFrame:
    """Rebuild the bronze, silver, gold, staging and warehouse tables, and report row counts.

    The weight and duplicate checks on silver are logged and stored but don't fail the run. If the
    previous run from the same source was interrupted, this one resumes it. With a ``database``, the
    tables are published there for SQL access, and the warehouse tables in ``<database>_warehouse``.
    """
    inputs = Inputs(spark, source)
    store = _ensure_published(Namespace(spark, namespace), database)
    journal = store.journal("full_refresh")
    entry_number = journal.last_number()
    run = journal.read(entry_number)
    if run.get("finished") is not False or run["source"] != inputs.source:
        entry_number, run = entry_number + 1, {
            "id": uuid.uuid4().hex,
            "source": inputs.source,
        }
        journal.write(entry_number, {**run, "finished": False})

    def ingest(name: str) -> Table:
        table = store.table(name)
        if table.notes.get("run") != run["id"]:
            table.replace(inputs[BRONZE_TABLES[name]], notes={"run": run["id"]})
        return table

    def refresh_shipments() -> None:
        bronze_shipments, bronze_ports, bronze_customers = run_concurrently(
            *[
                partial(ingest, f"bronze_{name}")
                for name in ("shipments", "ports", "customers")
            ]
        )
        ports = with_added_ports(bronze_ports.read(), store)
        silver_shipments = store.table(SILVER_SHIPMENTS)
        silver_customers = store.table(SILVER_CUSTOMERS)
        clean = partial(clean_shipments, ports=ports)
        run_concurrently(
            lambda: refresh_derived_table(
                silver_shipments, clean, bronze_shipments, keys=SHIPMENT_KEY
            ),
            lambda: refresh_derived_table(
                silver_customers, current_customers, bronze_customers, keys=CUSTOMER_KEY
            ),
        )
        run_concurrently(
            lambda: _report_quality(store, silver_shipments),
            lambda: _sync_kpis_to_warehouse(store, SilverMergeTarget(store)),
        )

    def refresh_events() -> None:
        bronze_events = ingest("bronze_events")
        sync_to_warehouse(
            store,
            EVENT,
            refresh_derived_table(
                store.table(EVENT.table), latest_event_status, bronze_events
            ),
        )

    run_concurrently(refresh_shipments, refresh_events)
    journal.write(entry_number + 1, {**run, "finished": True})
    return _count_table_rows(store)


def incremental_refresh(
    spark: SparkSession, source: str, namespace: str | None = None, database: str = ""
) -> DataFrame:
    """Merge all pending batches into silver, then sync the shipment KPIs to gold and the warehouse.

    The first run builds the tables from the raw input. Later runs reload the ports and customers,
    since new batches may reference new ones; with nothing pending, no table changes. The report
    shows each table's row count before and after, and its final shipment and spend totals, which
    must reconcile across the three tables. Only KPI rows affected by the batches are recomputed.
    See ``full_refresh`` for ``database``.
    """
    inputs = Inputs(spark, source)
    store = _ensure_published(Namespace(spark, namespace), database)
    is_first_run = not store.table("bronze_ports").exists
    (silver, pending), _ = run_concurrently(
        lambda: get_silver_and_pending_batches(inputs, store),
        lambda: _load_dimensions(inputs, store, False),
    )
    silver.require(LATEST_BATCH_POLICY)
    before = [silver.table.read(), *_sync_kpis_to_warehouse(store, silver)]
    if pending.sizes and not is_first_run:
        _load_dimensions(inputs, store, reread=True)
        run_concurrently(
            *[
                kpi_table.describe_again
                for kpi_table in _get_incremental_kpi_tables(store)
            ]
        )
    merge_pending(silver, pending, LATEST_BATCH_POLICY)
    after = [silver.table.read(), *_sync_kpis_to_warehouse(store, silver)]
    return union_by_name(
        map(
            _compare_table_totals,
            (SILVER_SHIPMENTS, LANE.table, CUSTOMER.table),
            before,
            after,
        )
    )


def publish_named_tables(
    spark: SparkSession, source: str, namespace: str | None = None, database: str = ""
) -> DataFrame:
    """Run a full and an incremental refresh, reporting metrics on the published views after each.

    ``database`` defaults to the namespace's database, or to a new one if it has none.
    """
    store = Namespace(spark, namespace)
    store.publish(database or store.database or f"freight_{uuid.uuid4().hex[:12]}")

    def compute_metrics(phase: str, layer: str, name: str, table: Table) -> DataFrame:
        df = spark.table(table.view)
        counts = F.count("*").alias("row_count"), F.lit(len(df.columns)).alias(
            "column_count"
        )
        totals = [
            F.coalesce(F.sum(column), F.lit(0)).alias(alias)
            for alias, column in _control_total_columns(name).items()
        ]
        return with_labels(
            df.agg(*counts, *totals), phase=phase, layer=layer, table_name=name
        )

    phase_metrics = []
    for phase, refresh in (
        ("full", full_refresh),
        ("incremental", incremental_refresh),
    ):
        refresh(spark, source, store.root)
        phase_metrics.append(
            materialize(
                union_by_name(
                    compute_metrics(phase, *entry)
                    for entry in _iter_layer_tables(store)
                )
            )
        )
    return union_by_name(phase_metrics)


def _ensure_published(store: Namespace, database: str) -> Namespace:
    """Publish if a database is set, restoring views after an interrupted run or in a new catalog."""
    if database or store.database:
        store.publish(database or store.database)
    return store


def _load_dimensions(inputs: Inputs, store: Namespace, reread: bool) -> None:
    """Load ports and customers from the input if their tables are missing or ``reread`` is set.

    An existing customer is only updated by a newer record, so merged changes are not reverted.
    """

    def load_bronze(name: str) -> Table:
        table = store.table(name)
        return (
            table
            if table.exists and not reread
            else table.replace(inputs[BRONZE_TABLES[name]])
        )

    def upsert_customers() -> None:
        table = store.table(SILVER_CUSTOMERS)
        customers = current_customers(load_bronze("bronze_customers").read())
        if not table.exists:
            table.replace(customers, CUSTOMER_KEY)
        elif reread:
            joined_df = with_previous(customers, table.read(), CUSTOMER_KEY)
            upserts_df = joined_df.where(
                "previous IS NULL OR created_at > previous.created_at"
            )
            table.merge(upserts_df.drop("previous"))

    run_concurrently(lambda: load_bronze("bronze_ports"), upsert_customers)


def _get_incremental_kpi_tables(store: Namespace) -> list[IncrementalKpiTable]:
    ports = with_added_ports(store.table("bronze_ports").read(), store)
    customers = store.table(SILVER_CUSTOMERS).read()
    return [
        get_incremental_lane_kpis(store, ports),
        get_incremental_customer_kpis(store, customers),
    ]


def _sync_kpis_to_warehouse(
    store: Namespace, silver: SilverMergeTarget
) -> list[DataFrame]:
    def sync_table(kpi_table: IncrementalKpiTable) -> DataFrame:
        return sync_to_warehouse(store, kpi_table.layout, kpi_table.follow(silver))

    return run_concurrently(
        *[
            partial(sync_table, kpi_table)
            for kpi_table in _get_incremental_kpi_tables(store)
        ]
    )


def _report_quality(store: Namespace, shipments: Table) -> None:
    report = refresh_derived_table(
        store.table(QUALITY_REPORT), weight_and_duplicate_counts, shipments
    )
    counts = report.read().first()
    level = (
        logging.WARNING
        if counts.invalid_weights or counts.duplicate_ids
        else logging.INFO
    )
    logger.log(level, "Checks on %s: %s", SILVER_SHIPMENTS, counts.asDict())


def _iter_layer_tables(store: Namespace) -> Iterator[tuple[str, str, Table]]:
    """Yield ``(layer, name, table)`` for each layer table that a full refresh writes."""
    gold_names = [layout.table for layout in LAYOUTS]
    for layer, layer_store, names in [
        ("bronze", store, BRONZE_TABLES),
        ("silver", store, [SILVER_SHIPMENTS, SILVER_CUSTOMERS]),
        ("gold", store, gold_names),
        ("warehouse", store.warehouse, gold_names),
    ]:
        yield from ((layer, name, layer_store.table(name)) for name in names)


def _count_table_rows(store: Namespace) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    return union_by_name(
        with_labels(table.read().agg(row_count), layer=layer, table_name=name)
        for layer, name, table in _iter_layer_tables(store)
    )


def _control_total_columns(name: str) -> dict[str, Column]:
    """Return the per-row shipment count and spend expressions for table ``name``, if any."""
    if name == SILVER_SHIPMENTS:
        return {
            "shipments": F.lit(1).cast("bigint"),
            "spend_usd": F.col("total_cost_usd"),
        }
    if name in (LANE.table, CUSTOMER.table):
        return {
            "shipments": F.expr("bigint(shipments)"),
            "spend_usd": F.col("total_spend_usd"),
        }
    return {}


def _compare_table_totals(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    after_measures_df = after.select(*_control_total_columns(name).values()).toDF(
        "held", "spend"
    )
    totals_df = union_by_name([before.select(), after_measures_df]).selectExpr(
        "count_if(held IS NULL) AS rows_before",
        "count(held) AS rows_after",
        "coalesce(sum(held), 0) AS shipments_after",
        "coalesce(sum(spend), 0) AS spend_after_usd",
    )
    return with_labels(totals_df, table_name=name)
