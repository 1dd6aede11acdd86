"""Tests for spaced-seed matching against brute-force alignment. Items and edits are synthetic."""

import random
from itertools import combinations

import pytest

from gradehouse.llm.decontamination import (
    OverlapRule,
    contamination_report,
    find_overlaps,
)
from gradehouse.operators.staging import create_small_df
from tests.comparing import assert_rows_equal
from tests.conditions import NO_BROADCAST_CONF, configured
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def replace_words(text, positions):
    return " ".join(
        "zzz" if i in positions else word for i, word in enumerate(text.split())
    )


def test_tolerates_at_most_two_substitutions_per_window(spark):
    item = generate_text(10, 13)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = (f"yy {replace_words(item, positions)} yy" for positions in substitutions)
    report = contamination_report(
        documents(spark, enumerate(texts)), create_benchmark_df(spark, [(1, item)])
    )
    expected = [
        (doc_id, len(positions) <= 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert_rows_equal(report.select("doc_id", "contaminated"), expected)


def test_overlaps_match_brute_force_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr("gradehouse.operators.picking.MAX_BITMAP_ROWS", 2)
    rng = random.Random(2)
    items = [
        generate_text(100 + length, length) for length in (3, 6, 7, 9, 11, 12, 20, 40)
    ]
    texts = []
    for doc_id in range(120):
        excerpt = rng.choice(items).split()[rng.choice([0, 0, 1, 5]) :]
        positions = rng.sample(range(40), rng.choice([0, 3, 12]))
        prefix, suffix = (
            generate_text(doc_id + seed, rng.choice([0, 15])) for seed in (1000, 2000)
        )
        texts.append(f"{prefix} {replace_words(' '.join(excerpt), positions)} {suffix}")
    counts = [sum(brute_force.overlaps(text, item) for item in items) for text in texts]
    assert 20 < sum(counts) < 100
    with configured(spark, NO_BROADCAST_CONF):
        report = contamination_report(
            documents(spark, enumerate(texts)),
            create_benchmark_df(spark, enumerate(items)),
        )
        assert_rows_equal(report.select("doc_id", "n_items"), list(enumerate(counts)))


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = generate_text(11, 30, "south")
    text = (
        f"one two three: {replace_words(item, [14]).upper().replace(' ', ',\n')}! four"
    )
    overlaps_df = find_overlaps(
        documents(spark, [(1, text)]), create_benchmark_df(spark, [(9, item)])
    )
    assert_rows_equal(overlaps_df.drop("document"), [(9, 3, 33)])


def test_handles_edge_case_documents_and_items(spark, odd_documents):
    items = [
        (None, generate_text(5, 20)),
        (1, None),
        (2, ""),
        (3, LONG_TEXT[-300:]),
        (4, generate_text(4, 20)),
    ]
    report = contamination_report(odd_documents, create_benchmark_df(spark, items * 2))
    item_texts = [text for _, text in items if text]
    expected = [
        (row[0], sum(item in (row[1] or "") for item in item_texts))
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(report.select("doc_id", "n_items"), expected)


def test_handles_empty_tables(spark, odd_documents, no_documents):
    assert contamination_report(
        no_documents, create_benchmark_df(spark, [(1, LONG_TEXT[:200])])
    ).isEmpty()
    report = contamination_report(odd_documents, create_benchmark_df(spark, []))
    assert_rows_equal(report, [(row[0], False, 0, 0) for row in EDGE_CASE_ROWS])


@pytest.mark.parametrize("masks", [("111111",), ("1110111",), ("0110",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="mask"):
        OverlapRule(masks=masks)
