"""Jobs that merge update batches into the silver table and audit those merges."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.operators.merge import changed_columns, count_key_violations
from quayflow.operators.reports import empty_frame, build_report, union_by_name
from quayflow.plans.incremental.batches import (
    build_batch_metadata,
    filter_batches,
    merge_pending,
    get_silver_and_pending_batches,
)
from quayflow.plans.incremental.changes import (
    LATEST_BATCH_POLICY,
    LATEST_SNAPSHOT_POLICY,
)
from quayflow.plans.layers.silver import SHIPMENT_KEY
from quayflow.runtime import run_concurrently, materialize
from quayflow.schemas import SHIPMENT_COLUMNS
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace

CHANGE_LOG = "shipment_change_log"
CHANGE_LOG_SCHEMA = (
    "batch_date date, shipment_id string, action string, changed_columns string, "
    "old_updated_at timestamp_ntz, new_updated_at timestamp_ntz, went_back boolean"
)
ATTEMPTS_SCHEMA = (
    "batch_date date, attempt int, inserted bigint, changed bigint, unchanged bigint, "
    "target_rows bigint"
)
_ATTEMPT_COUNTS = {
    "inserted": "merge_number IS NOT NULL AND changes IS NULL",
    "changed": "changes != ''",
    "unchanged": "changes = ''",
    "target_rows": "merge_number IS NULL",
}


def merge_upsert(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Upsert each pending batch into silver: overwrite matched shipments and insert new ones.

    The later batch always wins, even with an older snapshot. ``merge_newer_only`` prevents that.
    """
    silver, pending = get_silver_and_pending_batches(
        Inputs(spark, source), Namespace(spark, namespace)
    )
    return merge_pending(silver, pending, LATEST_BATCH_POLICY).table.read()


def merge_newer_only(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Merge each pending batch into silver, never overwriting a snapshot with an older one."""
    silver, pending = get_silver_and_pending_batches(
        Inputs(spark, source), Namespace(spark, namespace)
    )
    return merge_pending(silver, pending, LATEST_SNAPSHOT_POLICY).table.read()


def merge_idempotent(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Apply each pending batch twice to simulate a retry, and report row counts for both attempts.

    Each attempt is compared with the rows stored at that point, and the table is counted after
    its commit. The second attempt therefore shows that repeating a merge is a no-op.
    Merges do not modify silver's base files, so the matching base rows are read only once.
    """
    silver, pending = get_silver_and_pending_batches(
        Inputs(spark, source), Namespace(spark, namespace)
    )
    policy_metadata = silver.require(LATEST_BATCH_POLICY)
    if not pending.sizes:
        return empty_frame(spark, ATTEMPTS_SCHEMA)
    base_rows = materialize(silver.table.base_matching(pending.rows))
    report_rows = []
    metric_tasks = []
    for (day, row_count), attempt in product(pending.sizes.items(), (1, 2)):
        metadata = {
            **policy_metadata,
            **build_batch_metadata(silver.table, {day: row_count}),
        }
        merge_task = partial(
            silver.merge,
            filter_batches(pending.rows, day),
            LATEST_BATCH_POLICY,
            metadata,
            base_rows,
        )
        # Compute the previous attempt's metrics concurrently with this merge.
        changes, *metrics = run_concurrently(merge_task, *metric_tasks)
        report_rows += metrics
        metric_tasks = [
            partial(
                _compute_attempt_metrics, day, attempt, changes, silver.table.read()
            )
        ]
    report_rows += run_concurrently(*metric_tasks)
    return build_report(spark.range(1), report_rows).to(
        StructType.fromDDL(ATTEMPTS_SCHEMA)
    )


def _compute_attempt_metrics(
    day: date, attempt: int, changes: DataFrame, table: DataFrame
) -> dict[str, Column]:
    diffs = changes.select(
        changed_columns(SHIPMENT_COLUMNS).alias("changes"), "merge_number"
    )
    count_exprs = [
        f"count_if({condition}) AS {name}"
        for name, condition in _ATTEMPT_COUNTS.items()
    ]
    counts = (
        union_by_name([diffs, table.select()]).selectExpr(*count_exprs).first().asDict()
    )
    return {
        name: F.lit(x)
        for name, x in {"batch_date": day, "attempt": attempt, **counts}.items()
    }


def merge_source_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate each raw batch as a merge source by checking for null and duplicate keys.

    ``Table.merge`` runs the same check and rejects an invalid batch before writing anything.
    ``conflicting_keys`` counts the duplicate keys whose rows differ in ``updated_at``.
    """
    key_stats = (
        Inputs(spark, source)["shipment_updates"]
        .groupBy("batch_date", *SHIPMENT_KEY)
        .agg(
            F.count("*").alias("count"),
            F.expr("min(updated_at) < max(updated_at) AS conflict"),
        )
    )
    return (
        key_stats.groupBy("batch_date")
        .agg(
            F.sum("count").alias("row_count"),
            *count_key_violations(SHIPMENT_KEY),
            F.expr(
                "count_if(conflict AND shipment_id IS NOT NULL) AS conflicting_keys"
            ),
        )
        .withColumn("accepted", F.expr("null_keys = 0 AND duplicate_keys = 0"))
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Build log entries for the ``changes`` in which a batch inserted or modified a shipment."""
    return changes.select(
        "batch_date",
        "shipment_id",
        F.expr("if(previous IS NULL, 'insert', 'update') AS action"),
        changed_columns(SHIPMENT_COLUMNS).alias("changed_columns"),
        F.col("previous.updated_at").alias("old_updated_at"),
        F.col("updated_at").alias("new_updated_at"),
        F.expr("(updated_at < previous.updated_at) IS TRUE AS went_back"),
    ).where("batch_date IS NOT NULL AND changed_columns IS DISTINCT FROM ''")


def merge_change_log(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Merge the pending batches and log which shipments each one inserted or changed.

    ``went_back`` flags an older snapshot that overwrote a newer one. The log is built from the
    changes stored by each merge and checkpoints its progress, so a retried batch is logged
    exactly once. It is reset whenever silver is rebuilt.
    """
    store = Namespace(spark, namespace)
    silver = merge_pending(
        *get_silver_and_pending_batches(Inputs(spark, source), store),
        LATEST_BATCH_POLICY,
    )
    log = store.table(CHANGE_LOG)
    silver_build, last_logged_merge = log.notes.get("silver", [0, 0])
    if silver_build != silver.table.replaced_at:
        last_logged_merge = 0
        log.clear(
            CHANGE_LOG_SCHEMA,
            notes={"silver": [silver.table.replaced_at, last_logged_merge]},
        )
    if last_logged_merge < silver.merges:
        withdrawals = silver.table.notes.get("withdrawn", {}).values()
        changes = silver.changes_of(
            set(range(last_logged_merge + 1, silver.merges + 1)) - set(withdrawals)
        )
        log.append(
            log.draft(build_change_log(changes), "batch_date"),
            {"silver": silver.position},
        )
    return log.read()
