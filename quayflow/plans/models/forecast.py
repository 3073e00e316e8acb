"""Monthly volume forecasts per lane.

Most lanes have too few shipments to estimate their own seasonality or trend, so the forecast is
top-down: the network total is forecast first and then allocated by each lane's recent share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import month_index
from quayflow.plans.insights.lanes import PORT_PAIR
from quayflow.plans.layers.silver import read_silver
from quayflow.plans.models.bookings import TRAIN_CUTOFF
from quayflow.runtime import materialize
from quayflow.sources.inputs import Inputs

# Exponential decay factor per month, so recent volume has more weight in a lane's share.
MONTHLY_DECAY = 0.95
GROWTH_MONTHS = 3


def forecast_network_volume(monthly_totals: Mapping[int, int], step: int) -> float:
    """Forecast total shipments for month ``step``, where 0 is the first month after the history.

    ``monthly_totals`` maps past month offsets (-1 and earlier) to shipment counts. The forecast is
    the same month last year, scaled by the median year-over-year growth of recent months. With
    insufficient history, it falls back to the mean of recent months.
    """
    recent_months = range(-GROWTH_MONTHS, 0)
    yoy_ratios = [
        monthly_totals.get(month, 0) / monthly_totals[month - 12]
        for month in recent_months
        if month - 12 in monthly_totals
    ]
    if yoy_ratios and step - 12 in monthly_totals:
        return monthly_totals[step - 12] * median(yoy_ratios)
    recent_totals = [
        monthly_totals.get(month, 0)
        for month in recent_months
        if month >= min(monthly_totals, default=0)
    ]
    return sum(recent_totals) / max(len(recent_totals), 1)


def lane_volume_forecast(
    spark: SparkSession, source: str, cutoff: date = TRAIN_CUTOFF, months: int = 3
) -> DataFrame:
    """Forecast each lane's shipments over a horizon of ``months``, starting in the ``cutoff`` month.

    The forecast uses only shipments planned before that month. ``actual_shipments`` shows the
    booked volume for each month, for comparison.
    """
    first_month = F.lit(cutoff.replace(day=1))
    step = (month_index("planned_departure_ts") - month_index(first_month)).alias(
        "step"
    )
    volumes = materialize(
        read_silver(Inputs(spark, source))
        .groupBy(*PORT_PAIR, step)
        .count()
        .where(F.col("step") < months)
    )
    # Safe to collect: there is only one row per calendar month.
    monthly_totals = dict(
        volumes.where("step < 0").groupBy("step").sum("count").collect()
    )
    latest_step = max(monthly_totals, default=0)
    total_weight = sum(
        total * MONTHLY_DECAY ** (latest_step - month)
        for month, total in monthly_totals.items()
    )
    allocation_factors = [
        forecast_network_volume(monthly_totals, offset) / (total_weight or 1)
        for offset in range(months)
    ]

    weighted_count = F.col("count") * F.pow(
        F.lit(MONTHLY_DECAY), latest_step - F.col("step")
    )
    actual_counts = [
        F.expr(f"sum(if(step = {offset}, count, 0))") for offset in range(months)
    ]
    return (
        volumes.groupBy(*PORT_PAIR)
        .agg(
            F.sum(F.when(F.col("step") < 0, weighted_count)).alias("weight"),
            F.array(*actual_counts).alias("booked"),
        )
        .where("weight IS NOT NULL")
        .select(
            "*", F.posexplode(F.lit(allocation_factors)).alias("ahead", "per_weight")
        )
        .select(
            *PORT_PAIR,
            F.add_months(first_month, "ahead").alias("month"),
            F.expr("booked[ahead] AS actual_shipments"),
            F.expr("weight * per_weight AS forecast_shipments"),
        )
    )
