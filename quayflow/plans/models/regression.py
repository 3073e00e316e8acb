"""A generalized linear model on categorical and numeric features, robust to nulls and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.functions.conversions import is_finite
from quayflow.operators.joins import join_dimension
from quayflow.runtime import cached, materialize

# Pseudo-count of zero-residual rows that shrinks each category value's effect towards 0, which
# stabilizes the estimates for rare values.
SMOOTHING_WEIGHT = 4.0


def fit_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    family: str = "gaussian",
    trim: float = 0.0,
) -> DataFrame:
    """Fit ``label`` on ``train_df`` and add a finite ``prediction`` to every ``test_df`` row.

    ``family`` is ``gaussian`` for continuous labels or ``binomial`` for the probability of a 0/1
    label. Labels are winsorized by the fraction ``trim`` in each tail, so outliers cannot skew the fit.

    Categorical features are target encoded regardless of cardinality: each value's effect is its
    smoothed mean residual from a fit on the numeric features alone. The effects are joined back
    as a lookup table, and the final model is fitted on both them and the numeric features.

    Null and unseen categories have zero effect. Numeric features are clipped to their training
    range, and missing values are imputed with the training median.
    """
    train_df = train_df.where(is_finite(F.col("label")))
    quantile_exprs = [
        _approx_quantiles("label", trim),
        *[_approx_quantiles(name, 0.001) for name in numbers],
    ]
    stats = train_df.agg(F.count("*").alias("rows"), *quantile_exprs).first()
    if not stats.rows:
        return test_df.withColumn(
            "prediction", F.lit(0.5 if family == "binomial" else 0.0)
        )
    low, median, high = stats.label
    if low == high:
        return test_df.withColumn("prediction", F.lit(median))

    non_constant_cols = [
        name for name in numbers if stats[name] and stats[name][0] < stats[name][2]
    ]
    features = [
        _impute_and_scale(F.col(name), *stats[name]) for name in non_constant_cols
    ]
    train_df = train_df.withColumn("label", _clip(F.col("label"), low, high))
    baseline_prediction = (
        _fit(train_df, features, "gaussian", stats.rows) if features else F.lit(median)
    )
    effects_df = _compute_category_effects(
        train_df, categories, F.col("label") - baseline_prediction
    )

    def with_effects(df: DataFrame) -> DataFrame:
        for name in categories:
            lookup_df = effects_df.where(F.col("category") == name).select(
                "value", "effect"
            )
            df = join_dimension(df, lookup_df.toDF(name, f"_{name}_effect"), [name])
        return df

    features += [F.zeroifnull(f"_{name}_effect") for name in categories]
    prediction = _fit(with_effects(train_df), features, family, stats.rows)
    return with_effects(test_df).select(
        *test_df.columns, prediction.alias("prediction")
    )


def _compute_category_effects(
    train_df: DataFrame, categories: Sequence[str], residual: Column
) -> DataFrame:
    residuals_df = train_df.select(*categories, residual.alias("residual"))
    return materialize(
        residuals_df.unpivot("residual", list(categories), "category", "value")
        .groupBy("category", "value")
        .agg((F.sum("residual") / (F.count("*") + SMOOTHING_WEIGHT)).alias("effect"))
    )


def _fit(
    train_df: DataFrame, features: Sequence[Column], family: str, row_count: int
) -> Column:
    """Fit a model on ``features`` and return its prediction as a column expression.

    The solver aggregates small matrices across partitions, in one pass for ``gaussian`` and a few
    for ``binomial``. The light regularization only keeps constant or collinear features solvable.
    """
    feature_cols = {
        f"_input_{index}": feature for index, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    assembled_df = assembler.transform(train_df.withColumns(feature_cols)).select(
        "label", "features"
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=0.01 / row_count, tol=1e-2
    )
    with cached(assembled_df) if family == "binomial" else nullcontext():
        model = estimator.fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    linear_predictor = sum(
        (feature * weight for feature, weight in zip(features, weights)),
        F.lit(model.intercept),
    )
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )


def _approx_quantiles(name: str, tail_fraction: float) -> Column:
    value = F.col(name).cast("double")
    return F.percentile_approx(
        F.when(is_finite(value), value), [tail_fraction, 0.5, 1 - tail_fraction]
    ).alias(name)


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value.cast("double"), F.lit(low)), F.lit(high))


def _impute_and_scale(value: Column, low: float, median: float, high: float) -> Column:
    imputed = F.when(is_finite(value), value).otherwise(median)
    return (_clip(imputed, low, high) - median) / (high - low)
