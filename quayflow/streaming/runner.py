"""Micro-batch stream execution with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayflow.runtime import default_settings
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import CommitMetadata, Table

# Defaults that the session config can override. Spark's default state store keeps all state on the
# heap, where a row for every shipment would not fit.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``max_files`` limits the input files per micro-batch. With an ``interval`` such as
    ``"1 minute"`` the job keeps running; without one it stops after processing available input.
    """

    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch or, for an aggregated stream, the groups that it updated.

    After a restart, Spark can replay the last micro-batch with the same batch ID (``number``). To
    make a write idempotent, check :meth:`is_new_to` and commit :attr:`notes` with its rows.
    """

    job: str
    number: int
    rows: DataFrame

    @property
    def notes(self) -> CommitMetadata:
        return {self.job: self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.notes.get(self.job, -1) < self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(df, self.notes)


def run_stream(
    job: str,
    stream: DataFrame,
    store: Namespace,
    trigger_config: TriggerConfig,
    process_batch: Callable[[MicroBatch], object],
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from the job's checkpoint.

    The handler of an aggregated stream must read every micro-batch in full, including replays,
    because that is when Spark saves the state.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(MicroBatch(job, batch_id, batch_df))

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", store.checkpoint(job))
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
