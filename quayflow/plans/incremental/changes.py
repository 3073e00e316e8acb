"""Merge into silver and record every merge in a change log.

``shipment_changes`` is a regular table with one partition per merge. Each row holds a snapshot
merged into silver and the ``previous`` snapshot it replaced. Downstream tables checkpoint
:attr:`~SilverMergeTarget.position` and then read only later changes, without scanning silver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StructType

from quayflow.operators.merge import resolve_sequential_merges
from quayflow.plans.layers.silver import SHIPMENT_KEY, SILVER_SHIPMENTS
from quayflow.schemas import SHIPMENT_COLUMNS, SHIPMENTS
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import DELETED_COLUMN, UncommittedWrite, CommitMetadata

SHIPMENT_CHANGES = "shipment_changes"
# Silver's metadata column for a row's source batch. Null for rows that did not come from a batch.
BATCH_DATE_COLUMN = "_batch_date"

SNAPSHOT_SCHEMA = SHIPMENTS.toNullable().add("batch_date", DateType())
SILVER_SCHEMA = SHIPMENTS.toNullable().add(BATCH_DATE_COLUMN, DateType())
CHANGE_SCHEMA = (
    StructType(list(SNAPSHOT_SCHEMA))
    .add("previous", SNAPSHOT_SCHEMA)
    .add("deleted", BooleanType())
    .add("merge_number", IntegerType())
)


class MergePolicy(NamedTuple):
    """Conflict resolution rule: keep the snapshot ranked highest by ``order``, with nulls lowest.

    Ties go to the incoming snapshot unless the policy is ``strict``.
    """

    name: str
    order: tuple[str, ...]
    strict: bool = False


LATEST_BATCH_POLICY = MergePolicy("later batch wins", ("batch_date", "updated_at"))
LATEST_SNAPSHOT_POLICY = MergePolicy(
    "newest snapshot wins", ("updated_at", "batch_date")
)
WATERMARK_POLICY = MergePolicy(
    "newest snapshot past the mark wins", LATEST_SNAPSHOT_POLICY.order
)
STRICTLY_NEWER_POLICY = MergePolicy(
    "strictly later snapshot wins", ("updated_at",), strict=True
)


class MergePolicyError(RuntimeError):
    """Silver was updated under a different merge policy, and mixing them would satisfy neither."""


class SilverMergeTarget:
    """A namespace's silver shipments table and its change log."""

    def __init__(self, store: Namespace):
        self.table = store.table(SILVER_SHIPMENTS)
        self.changes = store.table(SHIPMENT_CHANGES)
        self.table.declare()
        self._finish_last_merge()

    @property
    def merges(self) -> int:
        """The number of merges since silver was built."""
        return self.table.notes.get("merges", 0)

    @property
    def position(self) -> list[int]:
        """The current change log position: silver's build identifier and its merge count."""
        return [self.table.replaced_at, self.merges]

    def changes_after(self, position: Sequence[int] | None) -> DataFrame | None:
        """Return the changes since ``position``, or ``None`` if it is unset or from another build."""
        if not position or position[0] != self.table.replaced_at:
            return None
        return self.changes_of(range(position[1] + 1, self.merges + 1))

    def changes_of(self, merge_numbers: Iterable[int]) -> DataFrame:
        """Read the change log partitions for the given ``merge_numbers``."""
        return self.changes.create(CHANGE_SCHEMA).read_partitions(merge_numbers)

    def require(self, policy: MergePolicy) -> CommitMetadata:
        """Check ``policy`` against the update feed's recorded policy and return its metadata."""
        recorded_policy = self.table.notes.get("policy", policy.name)
        if recorded_policy != policy.name:
            raise MergePolicyError(
                f"{self.table.path} takes updates so that the {recorded_policy}, not so that the "
                f"{policy.name}. Rebuild silver or use another namespace."
            )
        return {"policy": policy.name}

    def compare(
        self, candidates: DataFrame, policy: MergePolicy, base: DataFrame | None = None
    ) -> DataFrame:
        """Compute the changes from merging ``candidates``, one per shipment and ``merge_number``.

        Silver is read only once for all of the merges.
        """
        target_rows = self.table.read_matching(candidates, base).withColumnRenamed(
            BATCH_DATE_COLUMN, "batch_date"
        )
        source_rows = candidates.to(
            StructType([*SNAPSHOT_SCHEMA, CHANGE_SCHEMA["merge_number"]])
        )
        upserts = resolve_sequential_merges(
            target_rows.to(SNAPSHOT_SCHEMA),
            source_rows,
            SHIPMENT_KEY,
            policy.order,
            policy.strict,
        )
        return upserts.withColumn("deleted", F.lit(False))

    def commit_each(
        self, changes: DataFrame, metadata_per_commit: Sequence[CommitMetadata]
    ) -> Iterator[DataFrame]:
        """Stage ``changes``, then commit one merge for each entry in ``metadata_per_commit``.

        Yields the persisted changes for all of these merges after each commit.
        """
        staged_changes = self.changes.create(CHANGE_SCHEMA).draft(
            changes, "merge_number"
        )
        persisted_changes = self.changes.read_draft(staged_changes)
        column_mapping = {"batch_date": BATCH_DATE_COLUMN, "deleted": DELETED_COLUMN}
        upserts = persisted_changes.drop("previous").withColumnsRenamed(column_mapping)
        staged_upserts = self.table.draft(upserts, "merge_number")
        for merge_number, metadata in enumerate(metadata_per_commit, self.merges + 1):
            progress = {
                "merges": merge_number,
                "last_changes": staged_changes.part(merge_number).folders,
            }
            self.table.upsert(
                staged_upserts.part(merge_number), {**metadata, **progress}
            )
            self._finish_last_merge()
            yield persisted_changes

    def merge(
        self,
        updates: DataFrame,
        policy: MergePolicy,
        metadata: CommitMetadata,
        base: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``updates`` (one row per shipment) and return the persisted changes."""
        candidates = updates.withColumn("merge_number", F.lit(self.merges + 1))
        (persisted_changes,) = self.commit_each(
            self.compare(candidates, policy, base), [metadata]
        )
        return persisted_changes

    def _finish_last_merge(self) -> None:
        """Append the last merge's changes to the change log if they are missing.

        Silver's commit references the change files, so a crash right after it loses no changes.
        """
        if not self.merges or self.changes.notes.get("silver") == self.position:
            return
        if self.merges == 1 and self.changes.folders:
            self.changes.clear(CHANGE_SCHEMA)
        staged_changes = UncommittedWrite(
            self.table.notes["last_changes"], CHANGE_SCHEMA
        )
        self.changes.append(staged_changes, {"silver": self.position})


def upsert_newer_snapshots(store: Namespace, candidates: DataFrame) -> DataFrame:
    """Upsert the ``candidates`` (one per shipment) that are new or strictly newer than silver's.

    Returns the upserted rows with an ``action`` of ``insert`` or ``update``. A rerun returns no rows.
    """
    changes = SilverMergeTarget(store).merge(candidates, STRICTLY_NEWER_POLICY, {})
    return changes.selectExpr(
        *SHIPMENT_COLUMNS, "if(isnull(previous), 'insert', 'update') action"
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert changes to deltas, with ``sign`` 1 for added snapshots and -1 for removed ones."""
    post_image = F.when(~F.col("deleted"), F.struct(*SNAPSHOT_SCHEMA.names))
    signed_images = F.stack(
        F.lit(2), post_image, F.lit(1), "previous", F.lit(-1)
    ).alias("row", "sign")
    deltas = changes.select("merge_number", signed_images).where("row IS NOT NULL")
    return deltas.select("row.*", "sign", "merge_number")


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse changes to one per shipment, pairing its first pre-image with its last post-image."""
    latest_first_window = Window.partitionBy(*SHIPMENT_KEY).orderBy(
        F.desc("merge_number")
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "previous": F.last("previous").over(unbounded_window),
        "place": F.row_number().over(latest_first_window),
    }
    return changes.withColumns(window_columns).where("place = 1").drop("place")
