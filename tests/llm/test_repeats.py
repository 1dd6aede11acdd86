"""Tests for suffix-array deduplication against brute-force window counting."""

import random

from gradehouse.llm.repeats import remove_indexed_repeats, remove_repeats
from gradehouse.llm.suffix_index import SuffixIndex
from tests.comparing import assert_rows_equal
from tests.conditions import NO_BROADCAST_CONF, NO_COALESCING_CONF, configured
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(result, rows, length):
    dedup_results = brute_force.remove_repeated_runs([row[1] for row in rows], length)
    expected = [
        (
            row[0],
            len((row[1] or "").encode()),
            [{"start": a, "end": b} for a, b in spans],
            deduped,
        )
        for row, (spans, deduped) in zip(rows, dedup_results)
    ]
    assert any(spans and deduped for *_, spans, deduped in expected)
    assert_rows_equal(result, expected)


def test_handles_edge_case_documents_and_repeat_boundaries(spark):
    passage_a = generate_text(30, 100)
    passage_b = generate_text(31, 100)
    passage_c = generate_text(32, 100)
    texts = [
        f"<{passage_a[:200]}>",
        f"[{passage_a[:200]}]{passage_b[:199]}!",
        f"({passage_b[:199]})",
        "a" * 200,
        "b" * 201,
        "ç" + "xyz" * 30_000,
        f"é{generate_text(33, 60)}é",
        f"©{generate_text(33, 60)}è",
        passage_c[:150],
        passage_c[150:300],
        passage_c[:300],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert_matches_brute_force(
        remove_repeats(with_conflicting_columns(documents(spark, rows))), rows, 200
    )


def test_splitting_skewed_anchor_groups_loses_no_matches(spark):
    rng = random.Random(7)
    shared_text = generate_text(34, 20)

    def make_noise():
        return "".join(rng.choices("ab\x00", k=rng.randrange(25)))

    texts = [
        make_noise() + shared_text[: rng.choice([14, 18, 22, 60])] + make_noise()
        for _ in range(300)
    ]
    rows = list(enumerate([*texts, *[texts[0]] * 100]))
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCING_CONF | small_batch_conf):
        result = remove_repeats(
            documents(spark, rows), length=24, batches=1, group_rows=20
        )
        assert_matches_brute_force(result, rows, 24)


def test_periodic_text_is_indexed_compactly_without_losing_matches(spark):
    periodic_text = "on and on and " * 9000
    texts = [
        f"<{'a' * 10**6}>",
        f"({'a' * 200})",
        f"[{periodic_text}]",
        f"!{periodic_text[5:205]}!",
    ]
    rows = list(enumerate(texts))
    index = SuffixIndex(buckets=2)
    index.add(documents(spark, rows))
    assert index.matches().count() < 500
    assert_matches_brute_force(
        remove_indexed_repeats(documents(spark, rows), index), rows, 200
    )


def test_index_merges_equal_sized_levels_and_matches_across_batches(spark):
    index = SuffixIndex(buckets=2)
    rows = []
    level_sizes = []
    for batch in range(5):
        excerpts = (
            generate_text(40 + earlier, 200)[batch * 210 :][:205]
            for earlier in range(batch)
        )
        rows.append((batch, " | ".join([generate_text(40 + batch, 200), *excerpts])))
        index.add(documents(spark, rows[-1:]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    for file in index.levels[0].entries.inputFiles():
        suffixes = [bytes(row.suffix) for row in spark.read.parquet(file).collect()]
        assert suffixes == sorted(set(suffixes))
    assert_matches_brute_force(
        remove_indexed_repeats(documents(spark, rows), index), rows, 200
    )


def test_empty_input_returns_no_rows_and_leaks_no_tables_or_config(spark, no_documents):
    original_value = spark.conf.get("spark.sql.legacy.bucketedTableScan.outputOrdering")
    assert remove_repeats(no_documents).isEmpty()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert (
        spark.conf.get("spark.sql.legacy.bucketedTableScan.outputOrdering")
        == original_value
    )
