"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.joins import join_skewed_with_counts
from quayflow.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own. Alternates the large-star and small-star steps of Kiveris
    et al. (2014) until every component is a star, in a roughly logarithmic number of iterations.
    Neighbours are reduced to their minimum before the shuffle, so no task has to hold all
    neighbours of a high-degree node.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "root"
    )
    edges = materialize(pairs.select(*endpoints).where("node != root").distinct())
    steps = cycle([_large_star, _small_star])
    while not (internal_nodes := _find_internal_nodes(edges)).isEmpty():
        edges = materialize(next(steps)(edges, internal_nodes).distinct())
    return edges


def _find_internal_nodes(edges: DataFrame) -> DataFrame:
    """Return non-root, non-leaf nodes with their minimum neighbour (``least``) and ``degree``."""
    return materialize(
        edges.selectExpr("stack(2, node, root, root, NULL) AS (node, smaller)")
        .groupBy("node")
        .agg(F.min("smaller").alias("least"), F.count("*").alias("degree"))
        .where("least IS NOT NULL AND degree > 1")
    )


def _large_star(edges: DataFrame, inner: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    parents = inner.withColumnRenamed("node", "root")
    joined = join_skewed_with_counts(edges, parents, ["root"], "degree", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame, inner: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed_with_counts(edges, inner, ["node"], "degree", "left")
    return joined.selectExpr(
        "if(root > least, root, node) AS node", "coalesce(least, root) root"
    )
