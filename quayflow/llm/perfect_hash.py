"""A sharded minimal perfect hash index from SHA-256 digests to document ids.

Each shard is a cascade of bit arrays (Limasset et al., 2017). A digest is assigned to the first
level where it has no collision, and its slot is the number of set bits before its own, so ``n``
digests fill exactly ``n`` slots. Unknown digests also map to a slot, so each slot stores the full
digest to reject false positives.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.batches import (
    Batches,
    rechunk_batches,
    map_batches,
    pack,
    mix64,
    unpack,
)
from quayflow.llm.corpus import get_shuffle_partitions
from quayflow.runtime import add_package_to_worker_path

KEYS_PER_TASK = 500_000

_BITS_PER_KEY = 2
_ENTRY_SCHEMA = "digest binary, winner_id long"
_SHARD_SCHEMA = "shard long, shards long, levels array<long>, bits binary, digests binary, winners binary"


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as the sizes of its ``levels`` and concatenated ``bits``."""

    levels: list[int]
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash for one or more distinct ``keys``, given as rows of 64-bit words."""
        levels = []
        while len(keys):
            size = max(_BITS_PER_KEY * len(keys), 64)
            positions = _positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls([len(level) for level in levels], np.concatenate(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        ranks = np.cumsum(self.bits) - 1
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.levels):
            positions = offset + _positions(keys[pending], level, size)
            is_resolved = self.bits[positions]
            slots[pending[is_resolved]] = ranks[positions[is_resolved]]
            pending = pending[~is_resolved]
            offset = offset + size
        return slots


def build_shards(winners: DataFrame, max_rows: int) -> DataFrame:
    """Index up to ``max_rows`` distinct ``digest`` values with ``winner_id``, one row per shard."""
    num_shards = max(
        math.ceil(max_rows / KEYS_PER_TASK), get_shuffle_partitions(winners)
    )

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _keys(entries["digest"])
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": entries["shard"][:1],
                "shards": [num_shards],
                "levels": [perfect_hash.levels],
                "bits": [np.packbits(perfect_hash.bits).tobytes()],
                "digests": [keys[slot_order].tobytes()],
                "winners": [
                    entries["winner_id"].to_numpy()[slot_order].astype("<i8").tobytes()
                ],
            }
        )

    add_package_to_worker_path(winners.sparkSession)
    sharded = winners.withColumn("shard", _shard_id(num_shards))
    return sharded.groupBy("shard").applyInArrow(
        lambda entries: build_shard(entries), _SHARD_SCHEMA
    )


def lookup_digests(index: DataFrame, digests: DataFrame, max_rows: int) -> DataFrame:
    """Look up at most ``max_rows`` distinct ``digests`` and return matches with ``winner_id``.

    The index is never broadcast. Digests are shuffled to their shard. When they far outnumber its
    entries, they are salted (the ``lane`` column) and the shard is replicated for each salt value.
    """
    first_shard = index.select("shards").first()
    num_shards = first_shard.shards if first_shard else 1
    num_salts = max(math.ceil(max_rows / num_shards / KEYS_PER_TASK), 1)
    salt = F.pmod(F.hash("digest"), F.lit(num_salts)).alias("lane")
    queries = digests.select("digest", _shard_id(num_shards).alias("shard"), salt)
    replicated_index = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    add_package_to_worker_path(index.sparkSession)
    return (
        queries.groupBy("shard", "lane")
        .cogroup(replicated_index.groupBy("shard", "lane"))
        .applyInArrow(_probe_shard, _ENTRY_SCHEMA)
    )


def read_index_entries(index: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``winner_id`` of every entry in ``index``."""

    def unpack_entries(batches: Batches) -> Batches:
        for shards in rechunk_batches(batches, "digests"):
            keys, (winner_ids, _) = _keys(shards["digests"]), unpack(
                shards["winners"], "<i8"
            )
            digests = pack(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
            yield pa.record_batch({"digest": digests, "winner_id": winner_ids})

    return map_batches(
        index.select("digests", "winners"), unpack_entries, _ENTRY_SCHEMA
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(asked) or not len(shard):
        return pa.table(
            {"digest": pa.array([], "binary"), "winner_id": pa.array([], "int64")}
        )
    bits = np.unpackbits(unpack(shard["bits"], "u1")[0]).view(bool)
    keys = _keys(asked["digest"])
    slots = PerfectHash(shard["levels"][0].as_py(), bits).slots(keys)
    is_match = (_keys(shard["digests"])[slots] == keys).all(axis=1)
    winner_ids = unpack(shard["winners"], "<i8")[0][slots]
    return pa.table({"digest": asked["digest"], "winner_id": winner_ids}).filter(
        is_match
    )


def _shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return unpack(digests, "<u8")[0].reshape(-1, 4)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        hashes = mix64(mix64(hashes) ^ word)
    return (hashes % size).astype(np.int64)
