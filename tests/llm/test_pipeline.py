"""Tests that each pipeline stage processes the previous stage's output. Documents are synthetic."""

import pytest

import corpus_pipeline
from gradehouse.operators.staging import create_small_df, stage
from tests.comparing import assert_rows_equal
from tests.llm.corpora import FAKE_TOKEN, documents, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    items = [(1, generate_text(3, 30, "south")), (2, None)]
    benchmark = create_small_df(spark, items, "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_edge_case_documents(spark, odd_documents, folder):
    retained_ids = [-(2**63), 5, 7, 8, 2**63 - 1, None, None]
    ids_by_stage = [
        [*retained_ids, 7, 5, 6],
        [*retained_ids, 7],
        retained_ids,
        retained_ids,
    ]
    docs = odd_documents
    for (_, apply_stage), ids in zip(corpus_pipeline.STAGES, ids_by_stage):
        docs = stage(apply_stage(spark, docs, folder))
        assert docs.dtypes == odd_documents.dtypes
        assert_rows_equal(
            docs.select("doc_id", "row"), [(doc_id, "mine") for doc_id in ids]
        )

    [redacted] = docs.where("text LIKE '%[REDACTED]%'").collect()
    assert FAKE_TOKEN not in redacted.text and redacted.n_chars == len(redacted.text)
    mixed_df = stage(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert_rows_equal(mixed_df.select("epoch").distinct(), [(1,), (2,)])
    assert mixed_df.drop("epoch").subtract(docs).isEmpty()


def test_empty_corpus_runs_end_to_end(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/mix"])
    mixed_df = spark.read.parquet(f"{folder}/mix")
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert mixed_df.isEmpty()
