"""Customer segmentation based on shipping behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.functions.conversions import is_finite
from quayflow.plans.layers.silver import read_silver
from quayflow.runtime import cached, run_concurrently, materialize
from quayflow.sources.inputs import Inputs

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def build_customer_features(shipments: DataFrame) -> DataFrame:
    """Compute each customer's shipment count, express share and mean cost over priced shipments."""
    return (
        shipments.where(F.isnotnull("customer_id") & is_finite(F.col("total_cost_usd")))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("shipments"),
            F.expr("avg(int(service_level <=> 'Express')) AS express_share"),
            F.avg("total_cost_usd").alias("avg_cost_usd"),
        )
    )


def customer_clusters(spark: SparkSession, source: str, clusters: int = 4) -> DataFrame:
    """Cluster customers by volume, express share and cost per shipment, using k-means.

    Volume is log-transformed and all three features are standardized, so that neither a few very
    large customers nor a feature's scale dominates the clustering.
    """
    customer_features_df = materialize(
        build_customer_features(read_silver(Inputs(spark, source)))
    )
    # k-means fails when k exceeds the number of distinct feature vectors.
    num_clusters = (
        customer_features_df.drop("customer_id").distinct().limit(clusters).count()
    )
    if num_clusters < 2:
        return customer_features_df.withColumn("cluster", F.lit(0))

    assembled_df = VectorAssembler(
        inputCols=["log_shipments", "express_share", "avg_cost_usd"],
        outputCol="measures",
    ).transform(customer_features_df.withColumn("log_shipments", F.log("shipments")))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)

    def fit_kmeans(features_df: DataFrame, seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=2e-3)
        return kmeans.setPredictionCol("cluster").fit(features_df)

    with cached(scaled_df.select("features")) as features_df:
        models = run_concurrently(
            *[partial(fit_kmeans, features_df, seed) for seed in SEEDS]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(
        *customer_features_df.columns, "cluster"
    )
