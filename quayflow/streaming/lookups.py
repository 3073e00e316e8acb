"""Stateful lookups into a keyed table that avoid a table scan per micro-batch.

The table's base is read as a second streaming source, so it is loaded into Spark's state store
once. Each incoming key then updates its state entry, which is emitted with the micro-batch. No
job's merges modify the base, so the entries stay valid. Compaction writes a new base, which the
stream loads the next time it starts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayflow.operators.reports import union_by_name
from quayflow.runtime import materialize
from quayflow.sources.tables import VERSION_FOLDER_PATTERN, CommitMetadata, Table
from quayflow.streaming.runner import MicroBatch


class BaseTableLookup:
    """Looks up base rows of ``table`` for the streaming ``job``, using a fixed ``schema``."""

    def __init__(self, job: str, table: Table, schema: StructType):
        self._table = table
        self._schema = schema
        self._note = f"{job}-base"
        (self._folder,) = table.folders
        self._version = int(re.search(f"/{VERSION_FOLDER_PATTERN}$", self._folder)[1])

    def attach(self, stream: DataFrame) -> DataFrame:
        """Union ``stream`` with the base rows matching its keys. :meth:`split` separates them."""
        keys = self._table.keys
        version = F.regexp_extract(
            "_metadata.file_path", f"/{VERSION_FOLDER_PATTERN}/[^/]+$", 1
        ).cast("long")
        entry = F.struct(
            version.alias("version"), F.struct(*self._schema.names).alias("row")
        )
        reader = self._table.spark.readStream.schema(self._schema)
        base_df = reader.parquet(f"{self._folder}/*.parquet").select(
            *keys, entry.alias("entry")
        )
        matched_df = (
            union_by_name([stream.select(*keys, F.lit(True).alias("asked")), base_df])
            .groupBy(*keys)
            .agg(F.max("entry").alias("entry"), F.bool_or("asked").alias("asked"))
            .where("asked AND entry IS NOT NULL")
        )
        return union_by_name(
            [stream.select(F.struct("*").alias("arrived")), matched_df.select("entry")]
        )

    def split(
        self, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame | None, CommitMetadata]:
        """Return the incoming rows, a base for ``Table.read_matching``, and the commit metadata.

        Call this for every micro-batch, including replays, because Spark saves state only when the
        batch is read. A batch started before a compaction gets no base and must scan the new one.
        """
        batch_df = materialize(batch.rows)
        incoming_df = batch_df.where("arrived IS NOT NULL").select("arrived.*")
        base_df = batch_df.where(F.col("entry.version") == self._version).select(
            "entry.row.*"
        )
        if self._table.notes.get(self._note) != self._version and base_df.isEmpty():
            return incoming_df, None, batch.notes
        return incoming_df, base_df, {**batch.notes, self._note: self._version}
