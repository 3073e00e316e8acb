"""Find the update batches not yet applied to silver and merge them in date order.

Silver's commit metadata lists the applied batches and their row counts. It is committed atomically
with the data, so a restart neither skips nor reprocesses a batch. A batch that receives a
late-arriving file is merged again, which is idempotent for the rows already applied.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.latest import get_latest_per_key
from quayflow.plans.incremental.changes import SilverMergeTarget, MergePolicy
from quayflow.plans.layers.silver import (
    SHIPMENT_KEY,
    SILVER_SHIPMENTS,
    read_ports,
    get_or_create_silver,
    filter_valid_snapshots,
)
from quayflow.runtime import run_concurrently, materialize
from quayflow.sources.inputs import Inputs
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import CommitMetadata, Table

_WITHDRAWN_BATCHES = "withdrawn_batches"


class PendingBatches(NamedTuple):
    """Batches waiting to be merged. ``sizes`` holds their input row counts, oldest first.

    ``rows`` holds each batch's latest valid snapshot per shipment.
    """

    sizes: dict[date, int]
    rows: DataFrame


def find_pending_batches(updates: DataFrame, target: Table) -> dict[date, int]:
    """Return row counts for the batches (at most one per day) not fully applied to ``target``."""
    applied = target.notes.get("batches", {})
    rolled_back = target.notes.get("withdrawn", {})
    return {
        batch_date: row_count
        for batch_date, row_count in sorted(
            updates.groupBy("batch_date").count().collect()
        )
        if row_count > applied.get(str(batch_date), 0)
        and str(batch_date) not in rolled_back
    }


def build_batch_metadata(
    target: Table, row_counts: Mapping[date, int]
) -> CommitMetadata:
    """Build commit metadata that adds ``row_counts`` to the batches applied to ``target``."""
    applied = {
        str(batch_date): row_count for batch_date, row_count in row_counts.items()
    }
    return {"batches": {**target.notes.get("batches", {}), **applied}}


def filter_batches(updates: DataFrame, *batch_dates: date) -> DataFrame:
    """Filter ``updates`` to the given batch dates."""
    return updates.where(F.col("batch_date").isin(list(batch_dates)))


def get_rolled_back_batches(store: Namespace) -> set[str]:
    """Return the dates of rolled-back batches, which stay excluded even if silver is rebuilt."""
    journal = store.journal(_WITHDRAWN_BATCHES)
    return set(journal.read(journal.last_number()).get("dates", []))


def record_rolled_back_batches(store: Namespace, batch_dates: Iterable[str]) -> None:
    """Add ``batch_dates`` to the journal read by :func:`get_rolled_back_batches`."""
    journal = store.journal(_WITHDRAWN_BATCHES)
    recorded_dates = get_rolled_back_batches(store)
    if new_dates := set(batch_dates) - recorded_dates:
        journal.write(
            journal.last_number() + 1, {"dates": sorted(recorded_dates | new_dates)}
        )


def exclude_rolled_back_batches(updates: DataFrame, store: Namespace) -> DataFrame:
    """Filter out rows from the batches listed by :func:`get_rolled_back_batches`."""
    batch_dates = [
        date.fromisoformat(date_str) for date_str in get_rolled_back_batches(store)
    ]
    return (
        updates.where(~F.col("batch_date").isin(batch_dates))
        if batch_dates
        else updates
    )


def get_silver_and_pending_batches(
    inputs: Inputs, store: Namespace
) -> tuple[SilverMergeTarget, PendingBatches]:
    """Return the silver merge target and its pending batches, building silver if it is missing."""
    updates = inputs["shipment_updates"]
    silver_table = store.table(SILVER_SHIPMENTS)

    def load_pending_batches() -> PendingBatches:
        row_counts = find_pending_batches(
            exclude_rolled_back_batches(updates, store), silver_table
        )
        valid_updates = filter_valid_snapshots(
            filter_batches(updates, *row_counts), read_ports(inputs, store)
        )
        latest_updates = get_latest_per_key(
            valid_updates, ["batch_date", *SHIPMENT_KEY], ["updated_at"]
        )
        return PendingBatches(
            row_counts, materialize(latest_updates) if row_counts else latest_updates
        )

    _, pending = run_concurrently(
        lambda: get_or_create_silver(inputs, store), load_pending_batches
    )
    return SilverMergeTarget(store), pending


def iter_batch_merges(
    silver: SilverMergeTarget,
    pending: PendingBatches,
    policy: MergePolicy,
    extra_metadata: Mapping[date, CommitMetadata] | None = None,
) -> Iterator[DataFrame]:
    """Merge each batch in a separate commit that includes its ``extra_metadata``.

    Yields the persisted changes for all pending batches after each commit.
    """
    policy_metadata = silver.require(policy)
    batch_dates = list(pending.sizes)
    if not batch_dates:
        return
    applied_counts, metadata_per_commit = {}, []
    for batch_date in batch_dates:
        applied_counts[batch_date] = pending.sizes[batch_date]
        metadata_per_commit.append(
            {
                **policy_metadata,
                **build_batch_metadata(silver.table, applied_counts),
                **(extra_metadata or {}).get(batch_date, {}),
            }
        )
    merge_number = (
        F.array_position(F.lit(batch_dates), F.col("batch_date")) + silver.merges
    )
    candidates = pending.rows.withColumn("merge_number", merge_number.cast("int"))
    yield from silver.commit_each(
        silver.compare(candidates, policy), metadata_per_commit
    )


def merge_pending(
    silver: SilverMergeTarget,
    pending: PendingBatches,
    policy: MergePolicy,
    extra_metadata: Mapping[date, CommitMetadata] | None = None,
) -> SilverMergeTarget:
    """Merge all pending batches by running :func:`iter_batch_merges` to completion."""
    list(iter_batch_merges(silver, pending, policy, extra_metadata))
    return silver


def union_valid_snapshots(
    raw: DataFrame, updates: DataFrame, ports: DataFrame
) -> DataFrame:
    """Union the valid rows of ``raw`` and ``updates``. ``batch_date`` is null for raw rows."""
    return filter_valid_snapshots(
        raw.unionByName(updates, allowMissingColumns=True), ports
    )
