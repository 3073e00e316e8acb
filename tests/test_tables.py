from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quayflow.operators.merge import MergeSourceError
from quayflow.sources import tables
from quayflow.sources.files import ConcurrentWriteError, CommitLog
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import DELETED_COLUMN
from tests.support import create_df, collect_sorted_rows

SCHEMA = "key string, time int"
INITIAL_ROWS = [("a", 1), ("b", 1)]


@pytest.fixture
def store(spark, namespace):
    return Namespace(spark, namespace)


@pytest.fixture
def table(spark, store):
    return store.table("silver_t").replace(
        create_df(spark, SCHEMA, INITIAL_ROWS), ["key"], {"step": 1}
    )


def create_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    key = F.when(F.col("id") < 3, F.col("id").cast("string")).otherwise(
        F.raise_error("boom")
    )
    return spark.range(0, 4, numPartitions=4).select(
        key.alias("key"), F.lit(2).alias("time")
    )


def test_reading_missing_table_raises_lookup_error(store):
    assert not store.table("nothing").exists
    with pytest.raises(LookupError):
        store.table("nothing").read()


def test_replace_overwrites_rows_and_metadata(spark, store, table):
    old_snapshot_df = table.read()
    old_folders = table.folders
    table.replace(create_df(spark, "other double", [(1.5,)]))
    assert collect_sorted_rows(store.table("silver_t").read()) == [(1.5,)]
    assert store.table("silver_t").notes == {}
    assert collect_sorted_rows(old_snapshot_df) == INITIAL_ROWS
    assert table.unused_folders() == old_folders


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_preserves_rows_and_metadata(spark, store, table, write):
    with pytest.raises(Exception, match="boom"):
        getattr(table, write)(create_failing_df(spark), notes={"step": 2})
    assert collect_sorted_rows(store.table("silver_t").read()) == INITIAL_ROWS
    assert store.table("silver_t").notes == {"step": 1}


def test_second_concurrent_writer_is_rejected(spark, store, table):
    stale_table = store.table("silver_t")
    table.upsert(create_df(spark, SCHEMA, [("a", 2)]))
    with pytest.raises(ConcurrentWriteError):
        stale_table.upsert(create_df(spark, SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(store.table("silver_t").read()) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("source", [[("a", 2), ("a", 2)], [("c", 2), (None, 2)]])
def test_merge_rejects_duplicate_or_null_keys_before_writing(
    spark, store, table, source
):
    with pytest.raises(MergeSourceError):
        table.merge(create_df(spark, SCHEMA, source))
    assert store.table("silver_t").version == 1
    assert table.unused_folders() == []


def test_merge_overwrites_newer_rows_unless_newer_by_is_set(spark, table):
    table.merge(create_df(spark, SCHEMA, [("a", 0), ("c", 0)]))
    table.merge(
        create_df(spark, SCHEMA, [("a", 0), ("b", 0), ("c", 3)]), newer_by=["time"]
    )
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1), ("c", 3)]


def test_append_adds_columns_but_rejects_type_changes(spark, store):
    table = store.table("log").append(create_df(spark, SCHEMA, INITIAL_ROWS))
    table.append(create_df(spark, "extra double, key string", [(0.5, "c")]))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, None),
        ("b", 1, None),
        ("c", None, 0.5),
    ]
    with pytest.raises(TypeError, match="time"):
        table.append(create_df(spark, "time string", [("noon",)]))


def test_read_partitions_scans_only_requested_partitions(spark, store):
    table = store.table("log").create(SCHEMA)
    for rows in ([("a", 1), ("b", 2)], [("c", 2), ("d", 3)]):
        table.append(table.draft(create_df(spark, SCHEMA, rows), "time"))
    assert table.compact().read().count() == 4
    assert collect_sorted_rows(table.read_partitions([2, 9])) == [("b", 2), ("c", 2)]
    assert len(table.read_partitions([2, 9]).inputFiles()) == 2
    assert table.unused_folders() == []


def test_commit_log_finds_latest_version(spark, namespace):
    commit_log = CommitLog(spark, namespace)
    for version in range(10):
        assert commit_log.last_number() == version
        commit_log.write(version + 1, {})


def test_upserts_and_deletes_match_dict_semantics(spark, store, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    (view,) = store.publish("dictionary")
    table, rng, expected = store.table("silver_t"), random.Random(1), dict(INITIAL_ROWS)
    for time in range(2, 7):
        keys = rng.sample(["a", "c", "d", "", None], 3)
        batch = [(key, time, rng.random() < 0.3) for key in keys]
        table.upsert(
            create_df(spark, f"{SCHEMA}, {DELETED_COLUMN} boolean", batch),
            notes={"step": time},
        )
        expected = {key: value for key, value in expected.items() if key not in keys}
        expected |= {key: time for key, time, deleted in batch if not deleted}
        for actual_df in (table.read(), spark.table(view)):
            assert sorted(collect_sorted_rows(actual_df), key=str) == sorted(
                expected.items(), key=str
            )

    assert table.unused_folders(), "patches were never combined"
    assert table.notes == {"step": 6}


def test_merge_returns_same_rows_with_broadcast_disabled(spark, table, no_broadcast):
    table.merge(create_df(spark, SCHEMA, [("a", 3), ("c", 1)]), ["time"])
    table.merge(create_df(spark, SCHEMA, [("a", 2), ("c", 2)]), ["time"])
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1), ("c", 2)]


def test_published_view_reflects_only_committed_writes(spark, store, table, namespace):
    assert store.publish("published") == ["`published`.silver_t"]
    table = Namespace(spark, namespace).table("silver_t")
    table.upsert(
        create_df(spark, f"{SCHEMA}, _hidden int, extra int", [("a", 2, 0, 7)])
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(spark.sql("SELECT * FROM published.silver_t")) == [
        ("a", 2, 7),
        ("b", 1, None),
    ]
    table.clear(SCHEMA)
    assert spark.table("published.silver_t").collect() == []
