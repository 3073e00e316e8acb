"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a multivariate Gaussian over text statistics. Fitting
aggregates moments over all labelled rows, so only two small matrices are collected to the driver.
Scoring needs no shuffle and depends only on the document text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm.batches import Batches, rechunk_batches, map_batches
from quayflow.llm.corpus import repartition_if_small, null_to_empty, texts
from quayflow.llm.text_statistics import STATISTICS, compute_text_statistics
from quayflow.operators.joins import join_dimension
from quayflow.runtime import materialize, add_package_to_worker_path

_MOMENT_MATRIX_SIZE = len(STATISTICS) + 1
_MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """Parameters of one class: mean, Cholesky factor of the covariance, and constant log terms."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        cholesky = np.linalg.cholesky(covariance)
        return cls(mean, cholesky, np.log(prior) - np.log(np.diag(cholesky)).sum())

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute log(prior * density) for each row from its squared Mahalanobis distance."""
        whitened = (features - self.mean).T.copy()
        for row, weights in enumerate(self.cholesky):
            whitened[row] = (whitened[row] - weights[:row] @ whitened[:row]) / weights[
                row
            ]
        return self.log_weight - (whitened**2).sum(axis=0) / 2


class QualityModel(NamedTuple):
    """Fitted class distributions. Covariances are factorised once, before being sent to tasks."""

    bad: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, column: str = "text") -> Column:
        """Return the good-class probability of each text in ``column``, treating null as empty."""

        def score_batch(values: pa.Array) -> pa.Array:
            chunks = rechunk_batches([pa.record_batch({"text": values})], "text")
            scores = [
                self.probabilities(compute_text_statistics(chunk["text"]))
                for chunk in chunks
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        add_package_to_worker_path(SparkSession.active())
        return F.arrow_udf(lambda values: score_batch(values), "double")(
            null_to_empty(column)
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on all ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance using the weight ``pooling``, then
    shrunk towards the pooled diagonal by ``shrinkage``. Labels are deduplicated, and null or
    conflicting labels are ignored. If either class has no examples, every text gets the same
    score: the smoothed fraction of good examples, or 0.5 if the training set is empty.
    """
    valid_labels = materialize(
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    examples = join_dimension(
        texts(repartition_if_small(docs)), valid_labels, ["doc_id"], "inner"
    )
    partial_sums = map_batches(examples, _sum_moments, "cell long, total double")
    moments = np.zeros(2 * _MOMENT_MATRIX_SIZE * _MOMENT_MATRIX_SIZE)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments[cell] = total
    return model_from_moments(
        moments.reshape(2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE), pooling, shrinkage
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` between 0 and 1 for each row."""
    return texts(repartition_if_small(docs)).select(
        "doc_id", model.score().alias("score")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``."""
    return repartition_if_small(docs).where(model.score() >= min_score)


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build the model from the per-class sums of outer products of ``[1, *features]``."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(_MOMENT_MATRIX_SIZE - 1)
        identity = np.eye(_MOMENT_MATRIX_SIZE - 1)
        return QualityModel(
            *(Gaussian.of(prior, zero_mean, identity) for prior in priors)
        )

    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    covariances = (1 - shrinkage) * ((1 - pooling) * class_covs + pooling * pooled_cov)
    covariances += np.diag(shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE)
    return QualityModel(*map(Gaussian.of, priors, means, covariances))


def _sum_moments(batches: Batches) -> Batches:
    moments = np.zeros((2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE))
    for chunk in rechunk_batches(batches, "text"):
        features = np.column_stack(
            [np.ones(len(chunk)), compute_text_statistics(chunk["text"])]
        )
        for label in (0, 1):
            class_features = features[chunk["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})
