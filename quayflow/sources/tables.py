"""Parquet tables with atomic commits.

Spark's built-in catalog can neither merge into a table nor replace one atomically. Each write
therefore goes to a new folder and then commits a small manifest listing the table's folders. A job
that fails before the commit leaves the table unchanged. The manifest also holds commit metadata
(``notes``), such as the last batch applied, so job progress and data stay consistent.

Upserts are merge-on-read: they write only their own rows, as a *patch* that supersedes the *base*
rows with the same key. There is no change history: jobs that need one keep it in a separate table.
Columns whose names start with an underscore are internal and hidden from readers.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quayflow.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    join_null_safe,
)
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.merge import drop_stale_rows, require_unique_keys
from quayflow.operators.reports import empty_frame, union_by_name
from quayflow.sources import buckets
from quayflow.sources.files import Folder, CommitLog
from quayflow.sources.names import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    create_or_replace_view,
)

logger = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]
# Maps each folder to the number of columns the table had when the folder was written.
FolderColumnCounts = dict[str, int]

COMMIT_LOG_FOLDER = "_journal"
# Matches a data folder name and captures the table version it was written for.
VERSION_FOLDER_PATTERN = "v([0-9]+)-[0-9a-f]+"
# Patches are compacted into one when their count exceeds this limit.
MAX_PATCHES = 24

_PARTITION_COLUMN = "part"
_PATCH_COLUMNS = [
    StructField(DELETED_COLUMN, BooleanType()),
    StructField(VERSION_COLUMN, LongType()),
]


@dataclass(frozen=True)
class Manifest:
    """The schema, data folders and commit metadata of one table version."""

    schema: Mapping[str, Any] | None = None
    keys: Sequence[str] = ()
    buckets: int = 0
    base: FolderColumnCounts = field(default_factory=dict)
    patches: FolderColumnCounts = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)
    changed_at: int = 0
    replaced_at: int = 0


class UncommittedWrite(NamedTuple):
    """Rows written to a table's folder but not yet committed."""

    folders: FolderColumnCounts
    schema: StructType

    def part(self, value: object) -> UncommittedWrite:
        """Return this write restricted to the partition ``value``."""
        return UncommittedWrite(_prune_partitions(self.folders, [value]), self.schema)


class Table:
    """A handle on the table at ``path``, optionally exposed to SQL as ``view``.

    The handle sees the version it opened plus its own writes. If another writer has committed
    since, its next write raises ``ConcurrentWriteError``. Returned DataFrames are fixed snapshots.
    """

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        self.spark = spark
        self.path = path
        self.view = view
        self._journal = CommitLog(spark, f"{path}/{COMMIT_LOG_FOLDER}")
        self.version = self._journal.last_number()
        self._manifest = Manifest(**self._journal.read(self.version))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise LookupError(f"There is no table at {self.path}.")
        return StructType.fromJson(self._manifest.schema)

    @property
    def columns(self) -> list[str]:
        """The column names, excluding internal columns."""
        return [name for name in self.schema.names if not name.startswith("_")]

    @property
    def keys(self) -> list[str]:
        return list(self._manifest.keys)

    @property
    def notes(self) -> CommitMetadata:
        return self._manifest.notes

    @property
    def changed_at(self) -> int:
        """The last version that wrote rows, excluding compactions."""
        return self._manifest.changed_at

    @property
    def replaced_at(self) -> int:
        """The last version that created or overwrote the table."""
        return self._manifest.replaced_at

    @property
    def folders(self) -> list[str]:
        """The paths of the base Parquet folders, excluding patches."""
        return [f"{self.path}/{name}" for name in self._manifest.base]

    def read(self) -> DataFrame:
        """Read all rows, excluding internal columns."""
        return self.read_with_bookkeeping().select(*self.columns)

    def read_with_bookkeeping(self) -> DataFrame:
        """Read all rows, including internal columns."""
        patches = self._manifest.patches
        if not patches:
            return self._scan_base()
        patch_df = self._scan_patches(patches)
        latest_df = (
            get_latest_per_key(patch_df, self.keys, [VERSION_COLUMN])
            if len(patches) > 1
            else patch_df
        )
        patched_keys = broadcast_if_small(patch_df.select(*self.keys))
        return self._join_base(patched_keys, "left_anti").union(
            _drop_tombstones(latest_df)
        )

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the rows appended under these partition values, pruning all other folders."""
        return self._scan(_prune_partitions(self._manifest.base, values), self.schema)

    def read_draft(self, uncommitted: UncommittedWrite) -> DataFrame:
        """Read the rows of an uncommitted write."""
        return self._scan(uncommitted.folders, uncommitted.schema)

    def base_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return base rows whose key is in ``lookup_df``. Persist them to reuse across merges."""
        return self._join_base(self._keys_of(lookup_df), "left_semi")

    def read_matching(
        self, lookup_df: DataFrame, base: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows whose key is in ``lookup_df``, including internal columns.

        Pass a ``base`` from :meth:`base_matching` that covers these keys to avoid a table scan.
        """
        keys = self._keys_of(lookup_df)
        matched_dfs = [self.base_matching(lookup_df)] if base is None else []
        unfiltered_dfs = [] if base is None else [base]
        if self._manifest.patches:
            unfiltered_dfs.append(self._scan_patches(self._manifest.patches))
        rows = union_by_name(
            matched_dfs
            + [
                join_null_safe(df, keys, self.keys, "left_semi")
                for df in unfiltered_dfs
            ]
        )
        if not self._manifest.patches:
            return rows
        return _drop_tombstones(get_latest_per_key(rows, self.keys, [VERSION_COLUMN]))

    def create(self, schema: StructType | str, keys: Sequence[str] = ()) -> Table:
        """Create an empty table if it does not exist."""
        return self if self.exists else self.clear(schema, keys)

    def clear(
        self,
        schema: StructType | str,
        keys: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> Table:
        """Replace the table with an empty one that has the given schema."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return self._start({}, parsed_schema, keys, notes)

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> Table:
        """Overwrite the table's rows and commit metadata. Merges require unique ``keys``."""
        return self._start(self._write_base(rows, keys), rows.schema, keys, notes)

    def draft(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> UncommittedWrite:
        """Write ``rows`` for :meth:`append` or :meth:`upsert` to commit, in full or by partition.

        For a keyed table, the partition column gives the upsert sequence number and is dropped.
        """
        helper_columns = (
            [DELETED_COLUMN, partition_by]
            if self.keys and partition_by
            else [DELETED_COLUMN]
        )
        schema = file_schema = self._widened(rows.drop(*helper_columns))
        if self.keys:
            sequence_number = F.col(partition_by) if partition_by else F.lit(0)
            rows = rows.withColumn(
                VERSION_COLUMN, sequence_number + ((self.version + 1) << 32)
            )
            file_schema = StructType([*schema, *_PATCH_COLUMNS])
        if not partition_by:
            return UncommittedWrite(
                self._write(rows.to(file_schema), len(schema)), schema
            )
        with_partition_df = rows.withColumn(_PARTITION_COLUMN, F.col(partition_by))
        rows = with_partition_df.to(
            StructType([*file_schema, with_partition_df.schema[_PARTITION_COLUMN]])
        )
        return UncommittedWrite(
            self._write(rows, len(schema), partitioned=True), schema
        )

    def append(
        self, rows: DataFrame | UncommittedWrite, notes: CommitMetadata | None = None
    ) -> Table:
        """Append rows to a table without keys. New columns are null in existing rows."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; merge into it instead.")
        if not self.exists:
            return self.replace(rows, notes=notes)
        uncommitted = rows if isinstance(rows, UncommittedWrite) else self.draft(rows)
        return self._change(
            uncommitted.schema, notes, base=self._manifest.base | uncommitted.folders
        )

    def merge(
        self,
        source: DataFrame,
        newer_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> Table:
        """Upsert ``source``, replacing rows with a matching key and inserting the rest.

        With ``newer_by``, a source row older than the stored one is ignored. A source with null
        or duplicate keys raises ``MergeSourceError`` before anything is written.
        """
        require_unique_keys(source, self.keys)
        if newer_by:
            source = drop_stale_rows(
                source, self.read_matching(source), self.keys, newer_by
            )
        return self.upsert(source, notes)

    def upsert(
        self, rows: DataFrame | UncommittedWrite, notes: CommitMetadata | None = None
    ) -> Table:
        """Like :meth:`merge`, for rows known to be unique by key. Key matching is null-safe.

        Rows where the optional ``DELETED_COLUMN`` is true are tombstones and delete their key.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to merge on.")
        manifest = self._manifest
        if (
            not isinstance(rows, UncommittedWrite)
            and not manifest.base
            and not manifest.patches
        ):
            schema = self._widened(rows.drop(DELETED_COLUMN))
            initial_df = (
                _drop_tombstones(rows) if DELETED_COLUMN in rows.columns else rows
            ).to(schema)
            return self._change(
                schema, notes, base=self._write_base(initial_df, self.keys)
            )
        uncommitted = rows if isinstance(rows, UncommittedWrite) else self.draft(rows)
        patches = manifest.patches | uncommitted.folders
        if len(patches) > MAX_PATCHES:
            latest_df = get_latest_per_key(
                self._scan_patches(patches, uncommitted.schema),
                self.keys,
                [VERSION_COLUMN],
            )
            patches = self._write(latest_df, len(uncommitted.schema))
        return self._change(uncommitted.schema, notes, patches=patches)

    def compact(self) -> Table:
        """Compact the base and patches into one Parquet folder that any engine can read.

        Appended partitions are left unchanged.
        """
        base = self._manifest.base
        if not self._manifest.patches and (
            len(base) == 1 or any("/" in name for name in base)
        ):
            return self
        compacted_base = self._write_base(self.read_with_bookkeeping(), self.keys)
        return self._commit(base=compacted_base, patches={})

    def declare(self) -> None:
        """Register the table's view and bucketing in the catalog. Called on every commit."""
        manifest = self._manifest
        if manifest.buckets and manifest.base:
            buckets.declare(self.spark, self.folders[0], self.keys, manifest.buckets)
        if self.view:
            location = Folder(self.spark, self.path).location()
            base, patches = (
                _patterns(location, folders)
                for folders in (manifest.base, manifest.patches)
            )
            create_or_replace_view(
                self.spark, self.view, self.schema, self.keys, base, patches
            )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by earlier versions or failed writes, without deleting them."""
        referenced = {
            name.split("/")[0]
            for name in (*self._manifest.base, *self._manifest.patches)
        }
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name not in {COMMIT_LOG_FOLDER, *referenced}
        ]

    def _keys_of(self, lookup_df: DataFrame) -> DataFrame:
        keys = lookup_df.select(*self.keys)
        return F.broadcast(keys) if is_broadcastable(keys) else keys.distinct()

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _scan_base(self) -> DataFrame:
        if self._manifest.buckets and self.folders:
            bucketed_df = buckets.read_bucketed(self.spark, self.folders[0])
            if bucketed_df is not None:
                return bucketed_df.to(self.schema)
        return self._scan(self._manifest.base, self.schema)

    def _scan_patches(
        self, folders: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        return self._scan(
            folders, StructType([*(schema or self.schema), *_PATCH_COLUMNS])
        )

    def _join_base(self, keys: DataFrame, how: str) -> DataFrame:
        base = self._scan_base()
        if not self._manifest.buckets:
            return join_null_safe(base, keys, self.keys, how)
        # Bucketed joins require plain equality, so rows with a null join key are joined separately.
        # File statistics let that second scan skip nearly all data.
        keys_not_null = F.expr(
            " AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)
        )
        non_null_key_df = (
            base.where(keys_not_null).join(keys, self.keys, how).select(*base.columns)
        )
        null_key_df = join_null_safe(
            base.where(~keys_not_null), keys.where(~keys_not_null), self.keys, how
        )
        return non_null_key_df.union(null_key_df)

    def _widened(self, rows: DataFrame) -> StructType:
        schema = self.schema
        for column in rows.schema.toNullable():
            if column.name not in schema.names:
                schema.add(column)
            elif column.dataType != schema[column.name].dataType:
                raise TypeError(
                    f"Column {column.name} of {self.path} is "
                    f"{schema[column.name].dataType.simpleString()}, "
                    f"not {column.dataType.simpleString()}."
                )
        return schema

    def _bucket_count(self, keys: Sequence[str]) -> int:
        if not keys:
            return 0
        return (
            self._manifest.buckets
            if self.keys
            else buckets.get_bucket_count(self.spark)
        )

    def _new_name(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, rows: DataFrame, width: int, partitioned: bool = False
    ) -> FolderColumnCounts:
        name = self._new_name()
        rows.write.parquet(
            f"{self.path}/{name}",
            partitionBy=_PARTITION_COLUMN if partitioned else None,
        )
        if not partitioned:
            return {name: width}
        entries = Folder(self.spark, f"{self.path}/{name}").names()
        return {
            f"{name}/{entry}": width
            for entry in entries
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _write_base(self, rows: DataFrame, keys: Sequence[str]) -> FolderColumnCounts:
        num_buckets = self._bucket_count(keys)
        name = self._new_name()
        if not num_buckets:
            return self._write(rows, len(rows.columns))
        buckets.write_bucketed(rows, f"{self.path}/{name}", keys, num_buckets)
        return {name: len(rows.columns)}

    def _start(
        self,
        base: FolderColumnCounts,
        schema: StructType,
        keys: Sequence[str],
        notes: CommitMetadata | None,
    ) -> Table:
        return self._commit(
            schema=schema.toNullable().jsonValue(),
            keys=list(keys),
            buckets=self._bucket_count(keys),
            base=base,
            patches={},
            notes=dict(notes or {}),
            replaced_at=self.version + 1,
            changed_at=self.version + 1,
        )

    def _change(
        self,
        schema: StructType,
        notes: CommitMetadata | None,
        **folders: FolderColumnCounts,
    ) -> Table:
        notes = {**self.notes, **(notes or {})}
        return self._commit(
            **folders,
            schema=schema.jsonValue(),
            notes=notes,
            changed_at=self.version + 1,
        )

    def _commit(self, **changed: Any) -> Table:
        manifest = dataclasses.replace(self._manifest, **changed)
        old_bucketed_folders = self.folders if self._manifest.buckets else []
        self._journal.write(self.version + 1, dataclasses.asdict(manifest))
        self.version, self._manifest = self.version + 1, manifest
        logger.info("Committed version %d of %s", self.version, self.path)
        self.declare()
        for folder in set(old_bucketed_folders) - set(self.folders):
            buckets.unregister_bucketed_table(self.spark, folder)
        return self


def _prune_partitions(
    folders: FolderColumnCounts, values: Iterable[object]
) -> FolderColumnCounts:
    partition_names = {f"{_PARTITION_COLUMN}={value}" for value in values}
    return {
        name: width
        for name, width in folders.items()
        if name.partition("/")[2] in partition_names
    }


def _patterns(location: str, folders: FolderColumnCounts) -> FolderColumnCounts:
    """Group folders with the same columns into one glob, since SQL infers a schema per path."""
    return {
        f"{location}/{{{','.join(name for name in folders if folders[name] == width)}}}": width
        for width in sorted(set(folders.values()))
    }


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(f"{DELETED_COLUMN} IS NOT TRUE").drop(
        DELETED_COLUMN, VERSION_COLUMN
    )
