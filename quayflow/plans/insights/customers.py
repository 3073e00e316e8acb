"""Customer reports: monthly trends, segment KPIs and active customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.functions.times import month_index, truncate_to_month
from quayflow.operators.latest import get_latest_per_key
from quayflow.operators.profiles import distinct_sketch
from quayflow.operators.reports import union_by_name
from quayflow.plans.layers.gold import with_measures
from quayflow.plans.layers.silver import read_silver
from quayflow.sources.inputs import Inputs


def aggregate_customer_months(inputs: Inputs) -> DataFrame:
    """Aggregate shipment count and spend by customer and month, excluding rows missing either."""
    return (
        with_measures(read_silver(inputs))
        .where("customer_id IS NOT NULL AND planned_departure_ts IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("shipments"),
            F.expr("coalesce(sum(total_cost_usd), 0) AS spend_usd"),
        )
    )


def customer_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compare each customer's month with the prior month, the trailing quarter and all customers.

    The windows range over calendar months, so a month without shipments counts as 0. Each window
    partition has one row per month, regardless of the customer's shipment volume.
    """
    customer_months = aggregate_customer_months(Inputs(spark, source))
    window = Window.partitionBy("customer_id").orderBy(month_index("month"))
    previous_shipments = F.sum("shipments").over(window.rangeBetween(-1, -1))
    trend = customer_months.withColumns(
        {
            "previous_shipments": F.coalesce(previous_shipments, F.lit(0)),
            "spend_3m_usd": F.sum("spend_usd").over(window.rangeBetween(-2, 0)),
        }
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        customer_months.groupBy("month").agg(F.sum("spend_usd").alias("book_usd"))
    )
    return trend.join(monthly_totals, "month").select(
        *trend.columns, F.try_divide("spend_usd", "book_usd").alias("spend_share")
    )


def segment_monthly_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customers, shipments and spend by customer segment as of each month end.

    The gold table applies a customer's current segment to every month, so reclassification
    restates its history. These point-in-time figures are unaffected; ``reclassified_shipments``
    counts those in a different segment in gold. The segment is null before a customer's first record.
    """
    inputs = Inputs(spark, source)
    customer_records = inputs["raw_customers"].withColumn(
        "month", truncate_to_month("created_at")
    )
    month_end_segments = get_latest_per_key(
        customer_records, ["customer_id", "month"], ["created_at"]
    ).select("customer_id", "month", F.struct("segment").alias("record"))
    # Both union inputs have one row per customer and month, which bounds the window partition size.
    window = Window.partitionBy("customer_id").orderBy("month")
    unbounded_window = window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_record = F.last("record", ignorenulls=True)
    return (
        union_by_name([aggregate_customer_months(inputs), month_end_segments])
        .withColumns(
            {
                "held": last_record.over(window),
                "today": last_record.over(unbounded_window),
            }
        )
        .where("shipments IS NOT NULL")
        .groupBy("month", "held.segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("shipments").alias("shipments"),
            F.sum("spend_usd").alias("spend_usd"),
            F.expr("sum(if(held.segment <=> today.segment, 0, shipments))").alias(
                "reclassified_shipments"
            ),
        )
    )


def active_customers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active customers per origin port and month, per port, and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the rollup levels.
    ``depth`` is the number of grouping columns.
    """
    rollup_cols = ("origin_port", "month")
    sketches = (
        with_measures(read_silver(Inputs(spark, source)))
        .groupBy(*rollup_cols)
        .agg(
            F.count("*").alias("shipments"),
            distinct_sketch(F.col("customer_id")).alias("sketch"),
        )
    )
    return (
        sketches.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("shipments").alias("shipments"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("depth", *rollup_cols, "shipments", "customers")
    )
