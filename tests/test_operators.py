from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quayflow.operators import joins
from quayflow.operators.compare import compare_tables
from quayflow.operators.joins import (
    find_hot_keys,
    join_skewed_with_counts,
    join_dimension,
)
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.merge import MergeSourceError, require_unique_keys, upsert
from quayflow.operators.rules import (
    ConditionRule,
    LookupRule,
    filter_valid,
    quarantine,
    build_rule_report,
)
from quayflow.operators.sequences import sequence_rows
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)


def test_latest_per_key_returns_whole_row_regardless_of_partitioning(spark):
    df = create_df(
        spark,
        "key string, time int, tie string, note string",
        [
            ("a", 1, "z", "older"),
            ("a", 2, "x", "loses the tie"),
            ("a", 2, "y", None),
            ("a", None, "z", "untimed"),
            ("b", None, None, "only"),
            (None, 1, "x", "null key"),
        ],
    )
    for num_partitions in (1, 5):
        assert collect_sorted_rows(
            get_latest_per_key(df.repartition(num_partitions), ["key"], ["time", "tie"])
        ) == [
            (None, 1, "x", "null key"),
            ("a", 2, "y", None),
            ("b", None, None, "only"),
        ]


def test_compare_tables_reports_missing_extra_and_mismatched_keys(spark):
    ddl = "key string, value double"
    common_rows = [(None, None), ("nan", float("nan"))]
    original_df = create_df(
        spark, ddl, [*common_rows, ("lost", 1.0), ("nulled", 1.0), ("doubled", 1.0)]
    )
    copy_df = create_df(
        spark,
        ddl,
        [*common_rows, ("nulled", None), *[("doubled", 1.0), ("extra", 1.0)] * 2],
    )
    assert collect_sorted_rows(compare_tables(original_df, copy_df, ["key"])) == [
        (5, 7, 1, 1, 2, False)
    ]
    assert collect_sorted_rows(compare_tables(copy_df, copy_df, ["key"])) == [
        (7, 7, 0, 0, 0, True)
    ]
    non_null_key_df = original_df.dropna(subset="key")
    assert collect_sorted_rows(
        compare_tables(original_df, non_null_key_df, ["key"])
    ) == [(5, 4, 1, 0, 0, False)]


class TestRules:
    @pytest.fixture
    def rules(self, spark):
        codes_df = create_df(spark, "code string", [("A",), ("A",), (None,)])
        return [
            ConditionRule("heavy", "light", "weight > 0"),
            LookupRule("known", "unknown", "port", codes_df),
        ]

    @pytest.fixture
    def rows(self, spark):
        values = [(1, "A"), (1, "A"), (0, "A"), (None, "a"), (2, None)]
        return create_df(spark, "weight int, port string", values)

    def test_splits_input_into_valid_and_quarantined_rows(self, rows, rules):
        assert collect_sorted_rows(filter_valid(rows, rules)) == [(1, "A"), (1, "A")]
        assert collect_sorted_rows(quarantine(rows, rules)) == [
            (None, "a", "light,unknown"),
            (0, "A", "light"),
            (2, None, "unknown"),
        ]

    def test_report_counts_failures_per_rule_and_overall(self, rows, rules):
        assert collect_sorted_rows(build_rule_report(rows, rules)) == [
            ("heavy", 5, 2, 0.4),
            ("known", 5, 2, 0.4),
            ("row_valid", 5, 3, 0.6),
        ]


class TestJoinDimension:
    @pytest.fixture
    def facts(self, spark):
        """Build skewed rows: a third are exact duplicates on one key and a third have a null key."""
        return spark.range(0, 900, numPartitions=9).selectExpr(
            "if(id % 3 = 0, 0, id) AS value",
            "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key",
        )

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_salted_join_equals_plain_join(self, spark, no_broadcast, facts, how):
        dimension_df = spark.range(500).selectExpr("id AS key", "-id AS attribute")
        salted_df = join_dimension(facts, dimension_df, ["key"], how, rows_per_task=50)
        assert salted_df.columns[:2] == facts.columns
        assert_same_rows(
            salted_df, facts.join(dimension_df, "key", how).select(*salted_df.columns)
        )

    def test_hot_keys_are_spread_across_partitions(
        self, spark, no_broadcast, facts, setting
    ):
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
        dimension_df = spark.range(500).selectExpr("id AS key", "-id AS attribute")
        joined_df = join_dimension(facts, dimension_df, ["key"], rows_per_task=50)
        partition_counts_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("key")
            .agg(F.count_distinct("task").alias("tasks"))
        )
        assert collect_sorted_rows(partition_counts_df.where("tasks > 2"), "key") == [
            (None,),
            (7,),
        ]

    def test_salting_uses_precomputed_key_counts(self, facts, monkeypatch):
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
        key_counts_df = facts.groupBy("key").count()
        joined_df = join_skewed_with_counts(
            facts, key_counts_df, ["key"], "count", "left"
        )
        assert "_salt" in get_query_plan(joined_df)
        assert_same_rows(joined_df, facts.join(key_counts_df, "key", "left"))

    def test_finds_all_hot_keys(self, spark, facts):
        assert collect_sorted_rows(find_hot_keys(facts, ["key"], 50)) == [
            (None, 6),
            (7, 6),
        ]
        duplicate_keys_df = spark.range(30_000).selectExpr("id DIV 2 AS key")
        assert find_hot_keys(duplicate_keys_df, ["key"], 1).count() == 15_000


class TestUpsert:
    SCHEMA = "key string, time int, value string"

    @pytest.fixture
    def target(self, spark):
        return create_df(
            spark, self.SCHEMA, [("kept", 1, "t"), ("new", 1, "t"), ("old", 5, "t")]
        )

    @pytest.fixture
    def source(self, spark):
        return create_df(
            spark, self.SCHEMA, [("new", 1, None), ("old", 4, "s"), ("added", 0, "s")]
        )

    def test_source_rows_fully_replace_matching_target_rows(self, target, source):
        merged_df = upsert(target, source, ["key"])
        assert collect_sorted_rows(merged_df) == [
            ("added", 0, "s"),
            ("kept", 1, "t"),
            ("new", 1, None),
            ("old", 4, "s"),
        ]
        assert_same_rows(upsert(merged_df, source, ["key"]), merged_df)

    def test_newer_by_ignores_older_source_rows(self, target, source):
        assert collect_sorted_rows(
            upsert(target, source, ["key"], newer_by=["time"])
        ) == [
            ("added", 0, "s"),
            ("kept", 1, "t"),
            ("new", 1, None),
            ("old", 5, "t"),
        ]

    @pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
    def test_rejects_null_and_duplicate_keys(self, spark, keys):
        with pytest.raises(MergeSourceError):
            require_unique_keys(
                create_df(spark, "key string", [(key,) for key in keys]), ["key"]
            )


@pytest.mark.parametrize("rows_per_task", [5, 10_000], ids=["sliced", "unsliced"])
def test_sequence_rows_matches_per_key_sort(spark, rows_per_task):
    rng = random.Random(1)
    start = datetime(1969, 12, 31, 23, 50)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold-{rng.randrange(60)}"]),
            start + timedelta(seconds=rng.randrange(80) ** 2 / 4),
            priority,
        )
        for priority in range(400)
    ]
    deduplicated = defaultdict(dict)
    for key, time, priority in rows:
        deduplicated[key][time] = priority
    expected = set()
    for key, priority_by_time in deduplicated.items():
        times = sorted(priority_by_time)
        for row_number, (time, next_time) in enumerate(
            zip(times, [*times[1:], None]), start=1
        ):
            expected.add(
                (
                    key,
                    time,
                    priority_by_time[time],
                    row_number,
                    next_time,
                    priority_by_time.get(next_time),
                )
            )

    sequenced_df = sequence_rows(
        create_df(spark, "key string, time timestamp_ntz, priority int", rows),
        ["key"],
        ["time"],
        prefer=["priority"],
        carry=["priority"],
        rows_per_task=rows_per_task,
    )
    actual = collect_sorted_rows(
        sequenced_df.selectExpr("* EXCEPT (following)", "following.*")
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected
