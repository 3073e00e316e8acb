"""Booking-time predictions of late arrival risk, transit time and expected cost.

Each model trains on shipments with a planned departure before ``cutoff`` and scores those on or
after it. To avoid target leakage, features use only booking-time data, never outcomes or costs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.times import hours_between, timestamp_ntz_literal
from quayflow.plans.layers.silver import read_silver
from quayflow.plans.models.regression import fit_and_predict
from quayflow.runtime import materialize
from quayflow.sources.inputs import Inputs

TRAIN_CUTOFF = date(2025, 10, 1)
OVERPRICED_FACTOR = 2

PRODUCT_FEATURES = ("service", "container")
ROUTE_FEATURES = ("origin_port", "dest_port")
SEASONAL_FEATURES = ("season_sin", "season_cos")


def build_booking_features(shipments: DataFrame) -> DataFrame:
    """Build the feature and target columns for each shipment."""
    year_angle = "2 * pi() * dayofyear(date(planned_departure_ts)) / 365.25"
    return shipments.select(
        "shipment_id",
        "planned_departure_ts",
        *ROUTE_FEATURES,
        F.expr("lower(trim(service_level)) AS service"),
        F.expr("upper(trim(container_type)) AS container"),
        "weight_kg",
        F.expr("if(distance_km > 0, double(distance_km), NULL) AS distance_km"),
        hours_between("planned_departure_ts", "planned_arrival_ts").alias(
            "planned_hours"
        ),
        F.expr(f"sin({year_angle}) AS season_sin"),
        F.expr(f"cos({year_angle}) AS season_cos"),
        F.expr("int(actual_arrival_ts > planned_arrival_ts) AS was_late"),
        hours_between("actual_departure_ts", "actual_arrival_ts").alias(
            "transit_hours"
        ),
        "total_cost_usd",
    )


def _split_train_test(
    spark: SparkSession, source: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    # Training makes several passes, so materialize to avoid cleaning the shipments on each one.
    features_df = materialize(
        build_booking_features(read_silver(Inputs(spark, source)))
    )
    is_before_cutoff = F.col("planned_departure_ts") < timestamp_ntz_literal(cutoff)
    return features_df.where(is_before_cutoff), features_df.where(~is_before_cutoff)


def late_arrival_risk(
    spark: SparkSession, source: str, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Predict each newly booked shipment's probability of arriving late with logistic regression.

    ``was_late`` is the actual outcome, or null if it is not yet known.
    """
    train_df, test_df = _split_train_test(spark, source, cutoff)
    predictions = fit_and_predict(
        train_df.withColumn("label", F.col("was_late")),
        test_df,
        categories=[*ROUTE_FEATURES, *PRODUCT_FEATURES],
        numbers=["planned_hours", "distance_km", *SEASONAL_FEATURES],
        family="binomial",
    )
    return predictions.selectExpr(
        "shipment_id", "was_late", "prediction AS late_probability"
    )


def transit_hours_estimate(
    spark: SparkSession, source: str, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Predict each newly booked shipment's actual transit time.

    The label is actual minus planned transit time. Rare long delays are clipped first because
    they are unpredictable and would bias every estimate above the typical outcome.
    """
    train_df, test_df = _split_train_test(spark, source, cutoff)
    predictions = fit_and_predict(
        train_df.withColumn("label", F.expr("transit_hours - planned_hours")),
        test_df.where("planned_hours IS NOT NULL"),
        categories=[*ROUTE_FEATURES, *PRODUCT_FEATURES],
        numbers=["planned_hours", "distance_km", *SEASONAL_FEATURES],
        trim=0.05,
    )
    return predictions.selectExpr(
        "shipment_id",
        "planned_hours",
        "transit_hours",
        "planned_hours + prediction AS predicted_hours",
    )


def expected_shipment_cost(
    spark: SparkSession, source: str, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Estimate each newly booked shipment's cost, and flag prices above twice the estimate.

    Tariffs multiply a distance rate by surcharges, so the model is fitted on a log scale. A missing
    distance is imputed from the planned transit time to avoid false positives.
    """
    train_df, test_df = _split_train_test(spark, source, cutoff)
    median_speed_expr = F.percentile_approx(
        F.try_divide("distance_km", "planned_hours"), 0.5
    )
    (median_speed,) = train_df.agg(median_speed_expr).first()
    distance = F.coalesce(
        "distance_km", F.col("planned_hours") * F.lit(median_speed).cast("double")
    )
    distance_features = {
        "log_distance": F.log(distance),
        "log_distance_squared": F.log(distance) ** 2,
    }
    known_distance_df = train_df.where("distance_km IS NOT NULL")
    predictions = fit_and_predict(
        known_distance_df.withColumns(
            {**distance_features, "label": F.log("total_cost_usd")}
        ),
        test_df.withColumns(distance_features),
        categories=PRODUCT_FEATURES,
        numbers=[*distance_features, "weight_kg", *SEASONAL_FEATURES],
        trim=0.001,
    )
    return predictions.selectExpr(
        "shipment_id",
        "total_cost_usd",
        "exp(prediction) AS expected_cost_usd",
        f"(total_cost_usd > {OVERPRICED_FACTOR} * exp(prediction)) IS TRUE AS overpriced",
    )
