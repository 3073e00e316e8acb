"""Lane performance reports and port network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between
from quayflow.operators.graphs import page_rank, shortest_paths
from quayflow.operators.profiles import QUANTILE_ACCURACY
from quayflow.operators.reports import union_by_name
from quayflow.plans.layers.gold import lane_aggregates, with_measures
from quayflow.plans.layers.silver import read_ports, read_silver, with_regions
from quayflow.runtime import materialize
from quayflow.sources.inputs import Inputs

PORT_PAIR = ("origin_port", "dest_port")
ROLLUP_LEVELS = ("origin_region", "dest_region", "service_level")


def lane_region_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up lane KPIs by region pair and service level, with subtotals and a grand total.

    Every level is aggregated from shipments to avoid averaging averages. ``depth`` is the number
    of grouping columns, which distinguishes a subtotal from a group with a null key.
    """
    inputs = Inputs(spark, source)
    shipments = with_regions(with_measures(read_silver(inputs)), read_ports(inputs))
    depth = (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    rollup = shipments.rollup(*ROLLUP_LEVELS).agg(depth, *lane_aggregates())
    return rollup.selectExpr("depth", "* EXCEPT (depth)")


def worst_lanes(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Rank the ``top`` lanes with the most late arrivals within each origin region."""
    inputs = Inputs(spark, source)
    lanes = (
        read_silver(inputs)
        .withColumn("delay", hours_between("planned_arrival_ts", "actual_arrival_ts"))
        .groupBy(*PORT_PAIR)
        .agg(
            F.count("delay").alias("arrivals"),
            F.expr("count_if(delay > 0) AS late_shipments"),
            F.expr("avg(delay) FILTER (WHERE delay > 0) AS avg_late_hours"),
        )
        .where("late_shipments > 0")
    )
    rank_window = Window.partitionBy("origin_region").orderBy(
        F.desc("late_shipments"), *PORT_PAIR
    )
    return (
        with_regions(lanes, read_ports(inputs), ends=["origin"])
        .select(
            "origin_region",
            F.row_number().over(rank_window).alias("position"),
            *lanes.columns,
        )
        .where(F.col("position") <= top)
    )


def lane_transit_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each lane's p50, p90 and p99 transit times, since an average hides the tail.

    The estimates use mergeable quantile sketches, so the busiest lane is never sorted in one task.
    """
    quantiles = F.percentile_approx(
        "transit_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        with_measures(read_silver(Inputs(spark, source)))
        .where("actual_departure_ts IS NOT NULL AND actual_arrival_ts IS NOT NULL")
        .groupBy(*PORT_PAIR)
        .agg(F.count("*").alias("shipments"), quantiles.alias("hours"))
        .selectExpr(
            *PORT_PAIR,
            "shipments",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def fastest_routes(spark: SparkSession, source: str) -> DataFrame:
    """Find the fastest route over existing lanes between each pair of ports.

    Each lane is weighted by its mean observed transit time, and transfer time is assumed to be 0.
    ``direct_hours`` is the transit time of the direct lane, if one exists.
    """
    edges = materialize(
        with_measures(read_silver(Inputs(spark, source)))
        .where("origin_port != dest_port AND actual_arrival_ts > actual_departure_ts")
        .groupBy(*PORT_PAIR)
        .agg(F.avg("transit_hours").alias("direct_hours"))
    )
    routes = shortest_paths(edges.toDF("source", "target", "length"))
    return (
        routes.toDF(*PORT_PAIR, "best_hours", "route")
        .join(edges, list(PORT_PAIR), "left")
        .select(*PORT_PAIR, "best_hours", "direct_hours", "route")
    )


def port_hub_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute PageRank centrality for each known port, weighting lanes by shipment count."""
    inputs = Inputs(spark, source)
    edges = materialize(
        read_silver(inputs)
        .where("origin_port != dest_port")
        .groupBy(*PORT_PAIR)
        .count()
        .toDF("source", "target", "weight")
    )
    scores = page_rank(
        read_ports(inputs).selectExpr("port_code AS node").distinct(), edges
    )
    outbound = edges.selectExpr("source AS node", "weight AS sent")
    inbound = edges.selectExpr("target AS node", "weight AS received")
    traffic = (
        union_by_name([outbound, inbound])
        .groupBy("node")
        .agg(F.sum("sent").alias("outbound"), F.sum("received").alias("inbound"))
    )
    return scores.join(traffic, "node", "left").selectExpr(
        "node AS port_code",
        "coalesce(outbound, 0) AS outbound",
        "coalesce(inbound, 0) AS inbound",
        "score",
    )
