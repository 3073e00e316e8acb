"""Check routes and hub scores against brute-force solutions on small port networks."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from quayflow.operators.graphs import page_rank, shortest_paths
from quayflow.plans.insights.lanes import fastest_routes, port_hub_rank
from quayflow.plans.layers.expected_sql import SILVER_CTES, TRANSIT_HOURS
from tests.support import connect_duckdb, create_df, collect_sorted_rows


def assert_shortest_paths(actual, edge_lengths):
    """Assert that (source, target, length, path) rows match the Floyd-Warshall solution."""
    distances = dict(edge_lengths)
    nodes = sorted({node for edge in edge_lengths for node in edge})
    for via, source, target in product(nodes, repeat=3):
        if (
            source != target
            and (source, via) in distances
            and (via, target) in distances
        ):
            length = distances[source, via] + distances[via, target]
            distances[source, target] = min(
                length, distances.get((source, target), length)
            )
    assert len(actual) == len(distances)
    for source, target, length, path in actual:
        path_nodes = path.split(">")
        assert (path_nodes[0], path_nodes[-1]) == (source, target)
        assert length == pytest.approx(distances[source, target], rel=1e-9)
        assert length == pytest.approx(
            sum(edge_lengths[edge] for edge in pairwise(path_nodes)), rel=1e-9
        )


def solve_pagerank(nodes, weights):
    """Compute PageRank by solving its linear system directly."""
    num_nodes = len(nodes)
    adjacency = np.array(
        [[weights.get((src, dst), 0) for src in nodes] for dst in nodes], dtype=float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)))
    )


def test_shortest_paths_with_long_chain_ties_and_disconnected_component(spark):
    rng = random.Random(3)
    edge_lengths = {edge: float(rng.randint(5, 9)) for edge in pairwise("hfdbgeca")}
    edge_lengths |= {edge: 0.1 for edge in pairwise("abcdefgh")} | {
        ("x", "y"): 1.0,
        ("a", "c"): 0.2,
    }
    edges = [(*edge, length) for edge, length in edge_lengths.items()] + [
        ("a", "a", 1.0)
    ]
    paths_df = shortest_paths(
        create_df(spark, "source string, target string, length double", edges)
    )
    assert_shortest_paths(collect_sorted_rows(paths_df), edge_lengths)


@pytest.mark.parametrize(
    "weights",
    [{}, {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("c", "a"): 1, ("c", "d"): 5}],
    ids=["no edges", "dead end and unused node"],
)
def test_page_rank_matches_exact_solution(spark, weights):
    nodes_df = create_df(spark, "node string", [(node,) for node in "abcde"])
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        nodes_df, create_df(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_pagerank("abcde", weights), abs=1e-9
    )


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_fastest_routes(spark, request, source):
    source = request.getfixturevalue(source)
    lanes = connect_duckdb(source).sql(
        f"WITH {SILVER_CTES} SELECT origin_port, dest_port, avg({TRANSIT_HOURS}) FROM silver "
        f"WHERE origin_port != dest_port AND {TRANSIT_HOURS} > 0 GROUP BY ALL"
    )
    hours_by_lane = {(origin, dest): hours for origin, dest, hours in lanes.fetchall()}
    routes_df = fastest_routes(spark, source)
    assert_shortest_paths(
        collect_sorted_rows(routes_df.drop("direct_hours")), hours_by_lane
    )
    for origin, dest, best_hours, direct_hours, _ in collect_sorted_rows(routes_df):
        assert direct_hours == pytest.approx(hours_by_lane.get((origin, dest)))
        assert direct_hours is None or best_hours <= direct_hours


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_port_hub_rank(spark, request, source):
    source = request.getfixturevalue(source)
    conn = connect_duckdb(source)
    ports = [
        code
        for (code,) in conn.sql("SELECT DISTINCT port_code FROM raw_ports").fetchall()
    ]
    lanes = conn.sql(
        f"WITH {SILVER_CTES} SELECT origin_port, dest_port, count(*) FROM silver "
        "WHERE origin_port != dest_port GROUP BY ALL"
    ).fetchall()
    expected_scores = solve_pagerank(
        ports, {(origin, dest): count for origin, dest, count in lanes}
    )
    actual = collect_sorted_rows(port_hub_rank(spark, source))
    assert len(actual) == len(ports)
    for code, outbound, inbound, score in actual:
        assert outbound == sum(count for origin, _, count in lanes if origin == code)
        assert inbound == sum(count for _, dest, count in lanes if dest == code)
        assert score == pytest.approx(expected_scores[code], abs=1e-9)


def test_port_hub_rank_is_empty_without_ports(spark, empty):
    assert port_hub_rank(spark, empty).isEmpty()
