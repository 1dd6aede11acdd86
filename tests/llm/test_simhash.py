"""Tests for SimHash fingerprints and groups against Python hashing and all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gradehouse.llm.popcount_grid import (
    find_near_duplicate_edges,
    embed_fingerprint,
    grid_masks,
)
from gradehouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from gradehouse.operators.staging import create_small_df
from tests.comparing import assert_rows_equal
from tests.conditions import NO_BROADCAST_CONF, configured
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def signed(value):
    return value - 2**64 * (value >> 63)


def create_fingerprint_df(spark, fingerprints):
    return create_small_df(spark, zip(map(signed, fingerprints)), "fingerprint long")


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def get_component_labels(nodes, edges):
    labels = {node: i for i, node in enumerate(nodes)}
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    while unmerged := [
        (src, dst) for src, dst in unsigned_edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [labels[node] for node in nodes]


def expected_groups(rows):
    fingerprints = [brute_force.simhash(row[1]) for row in rows]
    labels = brute_force.hamming_components(fingerprints, 4)
    ids_by_label = defaultdict(list)
    for label, row in zip(labels, rows):
        ids_by_label[label] += [] if row[0] is None else [row[0]]
    return [
        (row[0], signed(value), min(ids_by_label[label], default=None))
        for row, value, label in zip(rows, fingerprints, labels)
    ]


def test_embedding_encodes_segment_popcounts(spark):
    rng = random.Random(5)
    df = create_fingerprint_df(
        spark, [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    )
    for value, point in df.select(
        "fingerprint", embed_fingerprint(F.col("fingerprint"), 4)
    ).collect():
        for shift in range(0, 64, 4):
            assert point >> shift & 15 == 2 ** (value >> shift & 15).bit_count() - 1


@pytest.mark.parametrize("points", [0, 10**6, 10**11])
def test_any_four_axes_are_excluded_by_at_least_one_grid_mask(points):
    masks = grid_masks(points, 4, 2)
    for axes in combinations(range(0, 64, 2), 4):
        changed_bits = sum(3 << shift for shift in axes)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    ("segment_bits", "distance", "block"), [(2, 4, 1000), (2, 4, 7), (8, 3, 50)]
)
def test_connected_components_match_brute_force(spark, segment_bits, distance, block):
    rng = random.Random(6)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(800):
        values.append(flip_random_bits(rng, rng.choice(values), rng.randint(2, 6)))
    values = sorted(set(values))
    edges = find_near_duplicate_edges(
        create_fingerprint_df(spark, values), distance, segment_bits, block
    ).collect()
    assert get_component_labels(values, edges) == brute_force.hamming_components(
        values, distance
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    values = [(1 << low) | (1 << high) for low, high in combinations(range(64), 2)]
    edges = find_near_duplicate_edges(
        create_fingerprint_df(spark, values), 4, block_rows=300
    ).collect()
    assert set(get_component_labels(values, edges)) == {0}
    assert len(edges) < 20 * len(values)


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    original = generate_text(20, 600).split()
    variants = (
        " ".join([*original[:i], "zzz", *original[i:]]) for i in range(0, 600, 30)
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(variants, 100),
        (50, "One Two"),
        (51, "one  two\n"),
    ]
    expected = expected_groups(rows)
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) - 5
    )
    assert_rows_equal(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark, odd_documents, no_documents):
    with configured(spark, NO_BROADCAST_CONF):
        deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    ids = [-(2**63), 1, 4, 5, 7, 7, 8, 2**63 - 1, None, None]
    assert_rows_equal(
        deduped_df.select("doc_id", "fingerprint"), [(doc_id, "mine") for doc_id in ids]
    )
    assert drop_near_duplicates(no_documents).isEmpty()
