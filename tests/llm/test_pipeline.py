from __future__ import annotations

import pytest

import corpus_pipeline
from quayflow.llm.corpus import read_table
from quayflow.runtime import materialize
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, create_documents_df
from tests.support import create_df


@pytest.fixture
def unlabelled(spark, tmp_path):
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_df(spark, "item_id long, text string", [(1, "one")])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_edge_case_rows(spark, unlabelled):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    expected_rows = to_multiset(EDGE_CASE_ROWS)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_indices in zip(
        filter_stages, [(), (1, 5, 9), (12,), (3,)], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, unlabelled))
        expected_rows -= to_multiset(EDGE_CASE_ROWS[index] for index in dropped_indices)
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(filtered_df, "doc_id", "text") == expected_rows
        docs_df = filtered_df
    assert to_multiset(
        pack(spark, docs_df, unlabelled).where("piece = 0"), "doc_id"
    ) == to_multiset(docs_df, "doc_id")


def test_handles_empty_corpus(spark, unlabelled):
    create_documents_df(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).collect() == []


def test_drops_injected_bad_documents_and_retains_clean_ones(spark, sample, tmp_path):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    high_quality_df = docs_df.join(labels_df.where("quality = 1"), "doc_id").where(
        "n_chars > 3000"
    )
    # Reverse the word order of sample texts so the synthetic documents match no existing document.
    a, b, c = (
        " ".join(row.text.split(" ")[::-1])
        for row in high_quality_df.orderBy("doc_id").take(3)
    )
    benchmark_text = read_table(spark, sample, "benchmark").first().text
    texts = [
        a,
        a.replace(" ", "  ", 1),
        b,
        b + " the end",
        f"{c} {benchmark_text}",
        "buy " * 300,
    ]
    injected_df = create_df(
        spark, "doc_id long, text string", list(enumerate(texts, 10**6))
    )
    docs_df.unionByName(injected_df, True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")

    retained_ids = {
        doc_id
        for (doc_id,) in to_multiset(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
        )
    }
    assert {doc_id - 10**6 for doc_id in retained_ids if doc_id >= 10**6} == {0, 2}
    assert len(retained_ids) > 0.7 * docs_df.count()
