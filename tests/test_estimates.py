"""Check sketch-based jobs against exact results and their documented error bounds."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import pytest

from quayflow.plans.insights.customers import active_customers_approx
from quayflow.plans.insights.lanes import lane_transit_percentiles
from quayflow.plans.layers.expected_sql import PLANNED_MONTH, SILVER_CTES, TRANSIT_HOURS
from quayflow.plans.quality.checks import KEY_COLUMNS, heavy_keys, raw_column_profile
from quayflow.schemas import SHIPMENTS
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    if request.param == "large":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, sorted_values, quantile, relative_error):
    """Assert the estimate is an input value within ``relative_error * n + 1`` of the target rank."""
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    assert min_rank <= max_rank, f"{estimate} is not among the values"
    target_rank = quantile * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_lane_transit_percentiles(spark, source):
    lanes = connect_duckdb(source).sql(
        f"WITH {SILVER_CTES} SELECT origin_port, dest_port, list_sort(list({TRANSIT_HOURS})) FROM silver "
        f"WHERE {TRANSIT_HOURS} IS NOT NULL GROUP BY ALL"
    )
    hours_by_lane = {
        (origin, dest): sorted_hours for origin, dest, sorted_hours in lanes.fetchall()
    }
    actual = collect_sorted_rows(lane_transit_percentiles(spark, source))
    assert len(actual) == len(hours_by_lane)
    for origin, dest, shipments, *estimates in actual:
        assert shipments == len(hours_by_lane[origin, dest])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_quantile(estimate, hours_by_lane[origin, dest], quantile, 0.001)


def test_active_customers(spark, source):
    groups = connect_duckdb(source).sql(f"""WITH {SILVER_CTES}
        SELECT 2 - bit_count(grouping(origin_port, month)), origin_port, month,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, {PLANNED_MONTH} AS month FROM silver)
        GROUP BY ROLLUP (origin_port, month) HAVING count(*) > 0""")
    expected = {
        tuple(key): (shipments, customers)
        for *key, shipments, customers in groups.fetchall()
    }
    actual = collect_sorted_rows(active_customers_approx(spark, source))
    assert len(actual) == len(expected)
    for *key, shipments, customers in actual:
        assert shipments == expected[tuple(key)][0]
        assert customers == pytest.approx(expected[tuple(key)][1], rel=0.03, abs=1)


def test_raw_column_profile(spark, source):
    conn = connect_duckdb(source)
    actual = collect_sorted_rows(raw_column_profile(spark, source))
    assert [row[0] for row in actual] == sorted(SHIPMENTS.names)
    for name, count, distinct_count, *estimates in actual:
        rows = conn.sql(
            f"SELECT {name} FROM raw_shipments WHERE {name} IS NOT NULL"
        ).fetchall()
        values = sorted(value for (value,) in rows if value == value)
        assert count == len(values)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.03, abs=1)
        if values and isinstance(values[0], int | float):
            for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99)):
                assert_quantile(estimate, values, quantile, 0.001)
        else:
            assert estimates == [None, None, None]


def test_heavy_keys(spark, source):
    conn = connect_duckdb(source)
    actual = collect_sorted_rows(heavy_keys(spark, source))
    for table, columns in KEY_COLUMNS.items():
        for column in columns:
            counts = dict(
                conn.sql(
                    f"SELECT {column}, count(*) FROM {table} GROUP BY 1"
                ).fetchall()
            )
            total = sum(counts.values())
            reported = {
                value: stats for name, value, *stats in actual if name == column
            }
            heavy_hitters = {
                value for value, count in counts.items() if count >= 0.02 * total
            }
            assert heavy_hitters - {None} <= reported.keys()
            for value, (estimate, table_rows) in reported.items():
                assert value is not None and counts[value] >= 0.01 * total
                assert table_rows == total
                assert abs(estimate - counts[value]) <= 0.002 * total
