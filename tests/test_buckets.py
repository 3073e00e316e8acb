"""Test that a bucketed table has the same rows as an unbucketed one and is not shuffled on merge."""

from __future__ import annotations

from pathlib import Path

import pytest

from quayflow.operators.latest import get_latest_per_key
from quayflow.sources.buckets import (
    BUCKETS_SETTING,
    read_bucketed,
    unregister_bucketed_table,
    write_bucketed,
)
from quayflow.sources.namespace import Namespace
from quayflow.sources.tables import DELETED_COLUMN
from tests.support import (
    assert_same_rows,
    create_df,
    get_plan_operators,
    get_query_plan,
    collect_sorted_rows,
)

SCHEMA = "time int, key string"
INITIAL_ROWS = [(1, None), (1, "a"), (1, "b"), (1, "c")]


@pytest.fixture
def table(spark, namespace, bucketed):
    """Create an empty table and upsert the initial rows, as the streaming jobs do."""
    empty_table = Namespace(spark, namespace).table("t").create(SCHEMA, ["key"])
    return empty_table.upsert(create_df(spark, SCHEMA, INITIAL_ROWS))


@pytest.mark.parametrize("buckets", [3, 16])
def test_writes_one_file_per_bucket(spark, tmp_path, buckets):
    output_dir = str(tmp_path / f"o'neill & co {buckets}")
    source_df = get_latest_per_key(
        spark.range(2_000).selectExpr("id", "id % 500 AS key"), ["key"], ["id"]
    )
    write_bucketed(source_df, output_dir, ["key"], buckets)
    bucketed_df = read_bucketed(spark, output_dir)
    assert len(list(Path(output_dir).glob("*.parquet"))) == buckets
    assert_same_rows(bucketed_df, source_df)
    assert "Exchange" not in get_plan_operators(bucketed_df.groupBy("key").count())


def test_bucketing_is_fixed_at_table_creation(spark, table):
    (original_dir,) = table.folders
    spark.conf.set(BUCKETS_SETTING, "0")
    table.replace(create_df(spark, SCHEMA, INITIAL_ROWS), ["key"])
    assert "Exchange" not in get_plan_operators(table.read().groupBy("key").count())
    assert read_bucketed(spark, original_dir) is None and Path(original_dir).exists()


def test_read_does_not_modify_catalog(spark, table):
    unregister_bucketed_table(spark, *table.folders)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    assert read_bucketed(spark, *table.folders) is None
    table.declare()
    assert "Exchange" not in get_plan_operators(table.read().groupBy("key").count())


def test_applies_upserts_and_deletes_with_null_keys(spark, table, no_broadcast):
    table.merge(
        create_df(spark, SCHEMA, [(2, "a"), (0, "b"), (2, "d")]), newer_by=["time"]
    )
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (1, "b"),
        (1, "c"),
        (2, "a"),
        (2, "d"),
    ]
    table.upsert(
        create_df(
            spark,
            f"{SCHEMA}, {DELETED_COLUMN} boolean",
            [(3, None, False), (3, "c", True)],
        )
    )
    expected = [(1, "b"), (2, "a"), (2, "d"), (3, None)]
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(table.compact().read())
        == collect_sorted_rows(spark.read.parquet(*table.folders))
        == expected
    )


def test_base_table_uses_bucketed_join(spark, table, no_broadcast):
    batch_df = create_df(spark, SCHEMA, [(2, "a"), (2, None)])
    table.upsert(batch_df)
    for df in (table.read(), table.read_matching(batch_df)):
        assert "Bucketed: true" in get_query_plan(df)
        assert get_plan_operators(df)[:3] == ["Scan", "Filter", "Sort"]
        assert "IsNull(key)" in get_query_plan(df)
