"""Shortest paths and PageRank over an edge table, implemented as iterative joins.

Intermediate results are materialized to the shared directory to truncate lineage and tolerate
executor loss.

The edges are read on every iteration, so pass a materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.joins import broadcast_if_small
from quayflow.runtime import materialize

# A path must be shorter by more than rounding error to count as an improvement.
_IMPROVEMENT_FACTOR = 1 - 1e-12
_STEPS_PER_CHECK = 6


def shortest_paths(edges: DataFrame, separator: str = ">") -> DataFrame:
    """Compute the shortest path between every pair of distinct connected nodes.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``length``. The result has
    the same columns plus ``path``, the nodes of one shortest path joined by ``separator``.

    Each iteration adds one edge to only those paths that the previous iteration improved.
    Candidates that are no shorter than the best known path are pruned before the shuffle.
    """
    non_loop_edges = edges.where("source != target").select(
        "source", "target", "length"
    )
    next_edges = broadcast_if_small(non_loop_edges.toDF("via", "target", "leg"))
    best_paths = non_loop_edges.withColumns(
        {"path": F.concat_ws(separator, "source", "target"), "improved": F.lit(True)}
    )
    while not best_paths.where("improved").isEmpty():
        distances = broadcast_if_small(
            best_paths.selectExpr("source", "target", "length AS known")
        )
        candidates = (
            best_paths.where("improved")
            .withColumnRenamed("target", "via")
            .join(next_edges, "via")
            .join(distances, ["source", "target"], "left")
            .where(
                f"source != target AND (known IS NULL OR length + leg < known * {_IMPROVEMENT_FACTOR}D)"
            )
            .select(
                "source",
                "target",
                F.expr("length + leg AS length"),
                F.concat_ws(separator, "path", "target").alias("path"),
                "improved",
            )
        )
        best_paths = materialize(
            candidates.union(best_paths.withColumn("improved", F.lit(False)))
            .groupBy("source", "target")
            .agg(F.min(F.struct("length", "path", "improved")).alias("shortest"))
            .select("source", "target", "shortest.*")
        )
    return best_paths.drop("improved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` has columns ``source``, ``target`` and ``weight``. Nodes must be distinct and
    non-null. A dangling node (no outgoing edges) distributes its score evenly across all nodes.

    Teleportation is routed through a virtual null node, which preserves the relative scores of the
    real nodes. Each iteration is then a single join and sum with no global aggregate, so several
    iterations run in one Spark job. Iteration stops once the total change is below ``tolerance``.
    """
    nodes = materialize(nodes.select("node"))
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    source_nodes = nodes.toDF("source").join(out_weights, "source", "left")
    teleport_prob = f"{1 - damping}D"
    transitions = materialize(
        edges.join(broadcast_if_small(out_weights), "source")
        .selectExpr("source", "target", f"{damping}D * weight / sent AS share")
        .union(
            source_nodes.selectExpr(
                "source", "NULL", f"if(sent IS NULL, 1D, {teleport_prob})"
            )
        )
        .union(nodes.selectExpr("NULL", "node", f"{damping}D / {num_nodes}"))
        # A self-loop keeps the score from oscillating between the null node and the real nodes.
        .union(nodes.limit(1).selectExpr("NULL", "NULL", teleport_prob))
    )
    hinted_transitions = broadcast_if_small(transitions)

    def propagate_scores(scores: DataFrame) -> DataFrame:
        contributions = scores.join(hinted_transitions, F.expr("node <=> source"))
        return contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(score * share) AS score"),
            F.expr("sum(before * share) AS before"),
        )

    # ``before`` starts with all its mass on the null node, so it lags ``score`` by one iteration.
    scores = transitions.where("source IS NULL").selectExpr(
        "target AS node", "share AS score", "if(target IS NULL, 1D, 0D) AS before"
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            scores = propagate_scores(scores)
        scores = materialize(scores)
        residual, total = scores.selectExpr(
            "sum(abs(score - before))", "sum(score) FILTER (WHERE node IS NOT NULL)"
        ).first()
        if residual < tolerance:
            return scores.where("node IS NOT NULL").selectExpr(
                "node", f"score / {total}D AS score"
            )
