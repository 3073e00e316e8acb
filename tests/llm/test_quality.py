from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayflow.llm.corpus import read_table
from quayflow.llm.quality import (
    fit_quality,
    filter_by_quality_score,
    model_from_moments,
    score_quality,
)
from quayflow.llm.queries import held_out, quality_scores
from quayflow.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def create_labels_df(spark, labels):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, quality int", labels)
    )


def test_scores_match_two_class_gaussian_posterior():
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(10 * k, 30 + 10 * k, (400 + 200 * k, num_features)) for k in (0, 1)
    ]
    design_matrices = [
        np.column_stack([np.ones(len(points)), points]) for points in class_samples
    ]
    model = model_from_moments(
        np.array([x.T @ x for x in design_matrices]), pooling=0, shrinkage=0
    )

    def compute_weighted_density(points, sample):
        covariance = np.cov(sample.T, bias=True)
        centered = points - sample.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            (len(sample) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    neg_density, pos_density = (
        compute_weighted_density(class_samples[0], sample) for sample in class_samples
    )
    np.testing.assert_allclose(
        model.probabilities(class_samples[0]),
        pos_density / (neg_density + pos_density),
        atol=1e-5,
    )


def test_text_statistics_are_independent_of_batching():
    texts = ["a a a", "", "a a B!", "a", *[text or "" for _, text in EDGE_CASE_ROWS]]
    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    np.testing.assert_allclose(
        compute_text_statistics(pa.array(texts)), unbatched_stats
    )
    assert np.isfinite(unbatched_stats).all()


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    labels = [
        (1, 0),
        (2, 0),
        (6, 1),
        (6, 1),
        (7, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 1),
        (99, 0),
    ]
    model = fit_quality(docs_df, create_labels_df(spark, labels))
    scores = score_quality(docs_df, model).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(
        filtered_df.where("doc_id IN (1, 2, 6)"), "doc_id", "score"
    ) == to_multiset([(6, "score")] * 2)
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:5])
    scored_rows = score_quality(
        docs_df, fit_quality(docs_df, create_labels_df(spark, labels))
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx([score] * 5)
    assert labels or all(row.score >= 0.5 for row in scored_rows)


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores_df = quality_scores(spark, sample)
    labels_df = read_table(spark, sample, "labels")
    labeled_rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in labeled_rows
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in labeled_rows
            if row.held_out and row.quality == quality
        ]
        assert np.mean(is_correct) >= 0.95

    flipped_label = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df)
