"""Feed volume monitoring, to catch missing or duplicated rows that row-level rules cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.operators.reports import with_labels, union_by_name
from quayflow.sources.inputs import Inputs

# The timestamp column used to group each feed's rows by day.
FEED_TIMESTAMP_COLUMNS = {
    "raw_shipments": "updated_at",
    "raw_events": "event_ts",
    "shipment_updates": "updated_at",
}
# Use whole weeks so that every weekday has equal weight in the baseline.
TRAILING_DAYS = 28


def detect_volume_anomalies(rows: DataFrame, factor: float) -> DataFrame:
    """Count ``rows`` by ``feed`` and ``day``, and flag deviations from the trailing average.

    Each feed is gap-filled from its first day to the latest day across all feeds. The window
    functions run after aggregation, on one row per feed and day.
    """
    feed_window = Window.partitionBy("feed").orderBy("day")
    latest_day = F.max("day").over(Window.partitionBy())
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(feed_window), 1), latest_day)
    trailing_avg = F.avg("row_count").over(feed_window.rowsBetween(-TRAILING_DAYS, -1))
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    alert = (
        F.when(row_count == 0, "silent")
        .when(row_count > baseline * factor, "surge")
        .when(row_count < baseline / factor, "drop")
    )
    return (
        rows.groupBy("feed", "day")
        .count()
        .withColumn("until", fill_until)
        .select(
            "feed",
            "count",
            F.posexplode(F.sequence("day", "until")).alias("later", "day"),
        )
        .selectExpr(
            "feed",
            "day",
            "if(later = 0, count, 0) AS row_count",
            "later AS silent_days",
        )
        .withColumn(
            "usual_rows",
            F.when(F.row_number().over(feed_window) > TRAILING_DAYS, trailing_avg),
        )
        .withColumn("alert", alert)
    )


def feed_volume_alerts(
    spark: SparkSession, source: str, factor: float = 2.0
) -> DataFrame:
    """Count each feed's rows per day, and flag surges, drops and days with no data.

    ``usual_rows`` is the daily mean over the previous four weeks, or null until the feed has that
    much history. A day is a ``surge`` or ``drop`` if it deviates by more than ``factor`` times, and
    ``silent`` if it has no rows; ``silent_days`` counts consecutive empty days. Every feed is
    checked through the latest day across all feeds, so a stalled feed keeps raising alerts. Rows
    with a null timestamp are excluded.
    """
    inputs = Inputs(spark, source)
    feed_dates = union_by_name(
        with_labels(
            inputs[feed]
            .dropna(subset=ts_column)
            .select(F.to_date(ts_column).alias("day")),
            feed=feed,
        )
        for feed, ts_column in FEED_TIMESTAMP_COLUMNS.items()
    )
    return detect_volume_anomalies(feed_dates, factor)
