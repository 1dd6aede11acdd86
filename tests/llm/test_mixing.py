"""Tests for water-filling (against hand-computed targets) and the accuracy of seeded resampling."""

import random

import pytest
from pyspark.sql import functions as F

from gradehouse.llm.mixing import (
    cycling_weights,
    mix,
    mixture_report,
    allocate_word_budget,
)
from gradehouse.operators.staging import create_small_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.conditions import NO_BROADCAST_CONF, configured
from tests.llm.brute_force import tokenize_lowercase
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (16, [10, 4, 2, 0, 0]),
        (130, [20, 60, 50, 0, 0]),
        (9000, [20, 60, 2000, 0, 0]),
        (0, [0] * 5),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    sources = [(0, 10, 5.0), (1, 30, 2.0), (2, 1000, 1.0), (3, 0, 4.0), (4, 50, 0.0)]
    sources = create_small_df(spark, sources, "id int, source_size long, weight double")
    allocation_df = allocate_word_budget(sources, budget, 2)
    assert_rows_equal(
        allocation_df.select("id", "target"), list(enumerate(map(float, targets)))
    )


def test_sampling_is_deterministic_and_within_half_a_document_of_targets(
    spark, monkeypatch
):
    rng = random.Random(11)
    source_names = ["hot"] * 6 + ["a", "b", "unweighted", None]
    docs = [
        (i, "w " * rng.randrange(40), None, rng.choice(source_names))
        for i in range(3000)
    ]
    docs = documents(spark, docs)
    weight_rows = [("hot", 1.0), ("a", 9.0), ("b", 0.4), (None, 0.1), ("absent", 5.0)]
    weights = create_small_df(spark, weight_rows, "source string, weight double")
    report = mixture_report(docs, weights, budget_share=0.8).toArrow()

    sources = report.to_pandas().fillna({"source": "null"}).groupby("source")
    assert sources.target.max().sum() == pytest.approx(
        0.8 * sources["size"].sum().sum()
    )
    assert (sources.taken.sum() - sources.target.max()).abs().max() <= 20
    assert sources.copies.agg(set).to_dict() == {
        "a": {2},
        "b": {1, 2},
        "hot": {0, 1},
        "null": {0, 1},
        "unweighted": {0},
    }
    assert collect_sorted_rows(
        mixture_report(docs, weights, 0.8, seed=1)
    ) != collect_sorted_rows(report)
    monkeypatch.setattr("gradehouse.llm.mixing._BUCKETS", 16)
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            mixture_report(docs.repartition(5), weights, 0.8),
            collect_sorted_rows(report),
        )


def test_mix_matches_reported_copy_counts_for_edge_case_documents(odd_documents):
    weights = cycling_weights([5, 2, 1])
    report = mixture_report(odd_documents, weights).toArrow()
    sizes = [(row[0], len(tokenize_lowercase(row[1]))) for row in EDGE_CASE_ROWS]
    assert_rows_equal(report.select(["doc_id", "size"]), sizes)
    copies = collect_sorted_rows(report.select(["doc_id", "copies"]))
    expected = [
        (doc_id, "mine", epoch + 1)
        for doc_id, count in copies
        for epoch in range(count)
    ]
    mixed_df = mix(odd_documents.withColumn("epoch", F.lit("old")), weights)
    assert_rows_equal(mixed_df.select("doc_id", "size", "epoch"), expected)


def test_empty_input_produces_empty_report(no_documents):
    assert mixture_report(no_documents, cycling_weights([1])).isEmpty()
