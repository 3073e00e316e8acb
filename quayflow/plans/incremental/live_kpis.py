"""KPI tables maintained incrementally by applying signed deltas from silver.

Each row stores the running totals its KPIs are derived from. The cost of an update scales with the
number of changed shipments, and sums are decimals, so any sequence of updates exactly matches a
full rebuild. The table records the silver position it reflects, so retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import seconds_between
from quayflow.layouts import CUSTOMER, LANE, TableLayout
from quayflow.operators.joins import join_null_safe
from quayflow.operators.merge import changed_columns
from quayflow.operators.reports import union_by_name
from quayflow.plans.incremental.batches import (
    iter_batch_merges,
    get_silver_and_pending_batches,
)
from quayflow.plans.incremental.changes import (
    LATEST_SNAPSHOT_POLICY,
    SilverMergeTarget,
    to_signed_deltas,
)
from quayflow.plans.layers.gold import with_measures
from quayflow.plans.layers.silver import (
    CUSTOMER_ATTRIBUTES,
    read_ports,
    with_customer_attributes,
    with_regions,
)
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import (
    DELETED_COLUMN,
    UncommittedWrite,
    CommitMetadata,
    Table,
)

MONEY_TYPE = "decimal(38,10)"
SECONDS_TYPE = "decimal(38,6)"

# NaN, infinite and out-of-range costs cannot be subtracted back out of a sum. They are only
# counted, and their sum is recomputed from silver for the groups that contain any.
_COST_IN_DECIMAL_RANGE = "abs(total_cost_usd) < 1e15"
# Maps each running total to its per-shipment expression and data type.
_TOTALS = {
    "shipments": ("1", "bigint"),
    "_delivered": ("delivered_flag", "bigint"),
    "_arrivals": ("int(on_time_flag IS NOT NULL)", "bigint"),
    "_on_time": ("on_time_flag", "bigint"),
    "_transits": ("int(transit IS NOT NULL)", "bigint"),
    "_transit_seconds": ("transit", SECONDS_TYPE),
    "_priced": ("int(total_cost_usd IS NOT NULL)", "bigint"),
    "_regular_spend": (
        f"if({_COST_IN_DECIMAL_RANGE}, try_cast(total_cost_usd AS {MONEY_TYPE}), NULL)",
        MONEY_TYPE,
    ),
    "_irregular": (f"int(NOT {_COST_IN_DECIMAL_RANGE})", "bigint"),
}
_SPEND_EXPR = "if(_priced > 0, double(_regular_spend) + if(_irregular > 0, irregular_spend, 0), NULL)"
_KPI_EXPRS = {
    "avg_transit_hours": "try_divide(double(_transit_seconds) / 3600, _transits)",
    "on_time_rate": "try_divide(_on_time, _arrivals)",
    "delivered_rate": "try_divide(_delivered, shipments)",
    "total_spend_usd": _SPEND_EXPR,
    "avg_shipment_cost_usd": f"try_divide({_SPEND_EXPR}, _priced)",
}
_DIMENSION_COLUMNS = ("origin_region", "dest_region", *CUSTOMER_ATTRIBUTES)


class IncrementalKpiTable:
    """A gold KPI ``table`` with the given ``layout``. ``enrich`` adds its dimension columns."""

    def __init__(
        self,
        table: Table,
        layout: TableLayout,
        enrich: Callable[[DataFrame], DataFrame],
    ):
        self.table = table
        self.layout = layout
        self._describe = enrich

    def follow(self, silver: SilverMergeTarget) -> Table:
        """Bring the table up to date with ``silver``, however many merges behind it is."""
        checkpoint = self.table.notes.get("silver")
        metadata = {"silver": silver.position}
        if checkpoint == silver.position:
            return self.table
        changes = silver.changes_after(checkpoint)
        if changes is None:
            deltas = self._entries(silver.table.read().withColumn("sign", F.lit(1)))
            return self.table.replace(
                self._with_kpis(self._sum(deltas)), self.layout.keys, metadata
            )
        merge_number = F.lit(silver.merges)
        return self.keep_step(
            silver, [changes.withColumn("merge_number", merge_number)]
        )

    def keep_step(
        self, silver: SilverMergeTarget, commits: Iterable[DataFrame]
    ) -> Table:
        """Upsert the affected KPI rows after each of silver's ``commits``.

        Every item in ``commits`` holds the changes for the whole sequence, so the rows for all
        commits are computed in one pass. The table must be up to date before the first commit.
        """
        staged = has_irregular_costs = None
        for changes in commits:
            if staged is None:
                staged = self._draft(self._running_totals(changes))
                has_irregular_costs = (
                    not self.table.read_draft(staged).where("_irregular > 0").isEmpty()
                )
            partition = staged.part(silver.merges)
            if has_irregular_costs:
                partition = self._draft(
                    self._with_irregular_spend(self.table.read_draft(partition), silver)
                )
            self.table.upsert(partition, {"silver": silver.position})
        return self.table

    def describe_again(
        self, existing: DataFrame | None = None, notes: CommitMetadata | None = None
    ) -> None:
        """Refresh stale dimension columns in the ``existing`` rows (default: the whole table)."""
        if not self.table.exists:
            return
        existing = self.table.read_with_bookkeeping() if existing is None else existing
        dim_cols = [name for name in self.layout.columns if name in _DIMENSION_COLUMNS]
        refreshed = self._describe(
            existing.withColumn("previous", F.struct(*dim_cols)).drop(*dim_cols)
        )
        staged = self.table.draft(
            refreshed.where(changed_columns(dim_cols) != "").drop("previous")
        )
        if notes or not self.table.read_draft(staged).isEmpty():
            self.table.upsert(staged, notes)

    def _entries(self, signed_rows: DataFrame, *keep: str) -> DataFrame:
        """Compute each shipment's contribution to the totals, negated if ``sign`` is negative."""
        transit_seconds = seconds_between("actual_departure_ts", "actual_arrival_ts")
        delta_exprs = [
            f"if(sign > 0, {expr}, -{expr}) AS {name}"
            for name, (expr, _) in _TOTALS.items()
        ]
        irregular_spend = (
            f"if({_COST_IN_DECIMAL_RANGE}, NULL, total_cost_usd) AS irregular_spend"
        )
        shipments = with_measures(signed_rows).withColumn("transit", transit_seconds)
        return shipments.selectExpr(
            *self.layout.keys, *keep, *delta_exprs, irregular_spend
        )

    def _sum(self, entries: DataFrame, *extra_keys: str) -> DataFrame:
        sums = [
            F.expr(f"cast(coalesce(sum({name}), 0) AS {data_type}) AS {name}")
            for name, (_, data_type) in _TOTALS.items()
        ]
        irregular_spend = F.sum("irregular_spend").alias("irregular_spend")
        return entries.groupBy(*self.layout.keys, *extra_keys).agg(
            *sums, irregular_spend
        )

    def _running_totals(self, changes: DataFrame) -> DataFrame:
        """Compute group totals after each merge affecting them. A window has one row per merge."""
        deltas = self._entries(to_signed_deltas(changes), "merge_number")
        per_merge = self._sum(
            union_by_name([deltas, self.table.read_matching(deltas)]), "merge_number"
        )
        window = Window.partitionBy(*self.layout.keys).orderBy(
            F.asc_nulls_first("merge_number")
        )
        running_sums = {name: F.sum(name).over(window) for name in _TOTALS}
        return per_merge.withColumns(running_sums).where("merge_number IS NOT NULL")

    def _with_irregular_spend(
        self, totals: DataFrame, silver: SilverMergeTarget
    ) -> DataFrame:
        keys = self.layout.keys
        out_of_range = with_measures(
            silver.table.read().where(f"NOT {_COST_IN_DECIMAL_RANGE}")
        )
        sums = out_of_range.groupBy(*keys).agg(
            F.sum("total_cost_usd").alias("irregular_spend")
        )
        totals = totals.select(
            *keys, *_TOTALS, F.lit(silver.merges).alias("merge_number")
        )
        return join_null_safe(totals, sums, keys, "left")

    def _draft(self, totals: DataFrame) -> UncommittedWrite:
        kpis = self._with_kpis(totals, "merge_number")
        return self.table.draft(
            kpis.withColumn(DELETED_COLUMN, F.col("shipments") == 0), "merge_number"
        )

    def _with_kpis(self, totals: DataFrame, *keep: str) -> DataFrame:
        kpis = totals.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in _KPI_EXPRS.items()]
        )
        return self._describe(kpis).select(
            *dict.fromkeys([*self.layout.columns, *_TOTALS, *keep])
        )


def get_incremental_lane_kpis(
    store: Namespace, ports: DataFrame
) -> IncrementalKpiTable:
    """Return the namespace's lane KPI table, with regions from ``ports``."""
    return IncrementalKpiTable(
        store.table(LANE.table), LANE, lambda df: with_regions(df, ports)
    )


def get_incremental_customer_kpis(
    store: Namespace, customers: DataFrame
) -> IncrementalKpiTable:
    """Return the namespace's monthly customer KPI table, with attributes from ``customers``."""
    table = store.table(CUSTOMER.table)
    return IncrementalKpiTable(
        table, CUSTOMER, lambda df: with_customer_attributes(df, customers)
    )


def lane_kpis_incremental(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Merge each pending batch into silver, keeping the latest snapshot, and update the lane KPIs.

    A shipment that changes lanes is subtracted from its previous lane, and empty lanes are deleted.
    """
    inputs = Inputs(spark, source)
    store = Namespace(spark, namespace)
    silver, pending = get_silver_and_pending_batches(inputs, store)
    kpis = get_incremental_lane_kpis(store, read_ports(inputs, store))
    kpis.describe_again()
    kpis.follow(silver)
    return kpis.keep_step(
        silver, iter_batch_merges(silver, pending, LATEST_SNAPSHOT_POLICY)
    ).read()
