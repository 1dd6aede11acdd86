"""Tests for the generic operators: brute-force comparisons and skew handling."""

import random
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gradehouse.operators.components import connected_components
from gradehouse.operators.cross_products import compute_cross_products
from gradehouse.operators.joins import lookup
from gradehouse.operators.numbering import add_row_numbers, assign_surrogate_keys
from gradehouse.operators.picking import filter_by_keys, exclude_by_keys
from gradehouse.operators.portions import in_portions
from gradehouse.operators.skew import find_hot_keys
from gradehouse.operators.staging import create_small_df, stage, temporary_staging
from gradehouse.operators.timelines import Timeline
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.conditions import (
    NO_BROADCAST_CONF,
    NO_COALESCING_CONF,
    configured,
    get_shuffle_keys,
)

MANY_PARTITIONS_CONF = (
    NO_BROADCAST_CONF | NO_COALESCING_CONF | {"spark.sql.shuffle.partitions": "16"}
)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third of the rows have key 7, and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN int(id % 1001) END AS key"
    )
    return spark.range(18_000).selectExpr(
        "id", key_expr, "if(id % 2000 < 5, id, NULL) AS rare"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_frequent_keys_are_hot(events):
    hot_df = events.where(find_hot_keys(events, ["key"]).condition)
    assert_rows_equal(hot_df.select("key").distinct(), [(7,), (None,)])
    assert find_hot_keys(events, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, events, how):
    rows = [(7, "twice"), (7, "over"), (8, "once"), (None, "null"), (2**40, "wide")]
    lookup_df = create_small_df(spark, rows, "key long, label string")
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = lookup(events, lookup_df, "key", how, spread_by="id")
        assert_rows_equal(
            joined_df, collect_sorted_rows(events.join(lookup_df, "key", how))
        )


def test_lookup_distributes_hot_key_across_partitions(spark, events):
    lookup_df = spark.range(1001).selectExpr("int(id) AS key")
    with configured(spark, MANY_PARTITIONS_CONF):
        assert largest_task_share(events.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            largest_task_share(lookup(events, lookup_df, "key", "left", spread_by="id"))
            < 1 / 8
        )


@pytest.mark.parametrize("count", [0, 5, 600])
def test_key_filters_are_exact_even_with_saturated_bitmap(
    spark, events, monkeypatch, count
):
    monkeypatch.setattr("gradehouse.operators.picking.MAX_BITMAP_ROWS", 16)
    values = [None, *range(0, 7 * count, 7)]
    keys_df = create_small_df(spark, zip(values, values), "id int, key long")
    with configured(spark, NO_BROADCAST_CONF):
        matched_df = filter_by_keys(events, keys_df, "key", spread_by="id")
        assert_rows_equal(
            matched_df,
            collect_sorted_rows(events.where(f"key % 7 = 0 AND key < {7 * count}")),
        )
        unmatched_df = exclude_by_keys(events, keys_df, "id")
        assert_rows_equal(
            unmatched_df,
            collect_sorted_rows(events.where(f"id % 7 > 0 OR id >= {7 * count}")),
        )


def test_hot_key_threshold_decreases_with_more_shuffle_tasks(spark):
    df = spark.range(10**7).selectExpr("if(id % 2500 = 0, -1, id) AS key")
    assert find_hot_keys(df, ["key"]) is None
    with patch("gradehouse.operators.skew.shuffle_tasks", return_value=20_000):
        assert len(find_hot_keys(df, ["key"]).hashes) == 1


def test_lookup_rejects_join_types_incompatible_with_salting(events):
    with pytest.raises(ValueError, match="full"):
        lookup(events, events, "key", "full", spread_by="id")


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_row_numbers_are_contiguous_across_partitions(spark, size):
    rng = random.Random(size)
    names = list(
        {"".join(rng.choices("aAé ￮😀0", k=rng.randrange(6))) for _ in range(size)}
    )
    df = create_small_df(spark, zip(names), "name string").repartition(5)
    with configured(spark, MANY_PARTITIONS_CONF):
        numbered_df = add_row_numbers(df, ["name"], "key", 2**40)
        assert_rows_equal(numbered_df, list(enumerate(sorted(names), 2**40)))


@pytest.mark.parametrize(
    "settings", [{}, MANY_PARTITIONS_CONF], ids=["window", "ranges"]
)
def test_surrogate_keys_follow_code_point_order_with_nulls_last(spark, settings):
    df = create_small_df(
        spark, zip(["b", None, "é", "", "b", "Z", None]), "name string"
    )
    with configured(spark, settings):
        keyed_df = assign_surrogate_keys(df, "name", "key", start=4)
        assert_rows_equal(keyed_df, [(4, ""), (5, "Z"), (6, "b"), (7, "é"), (8, None)])


def test_sliced_timeline_matches_plain_window_functions(spark, events):
    events = events.dropna(subset="key")
    asc_window = Window.partitionBy("key").orderBy("id")
    desc_window = Window.partitionBy("key").orderBy(F.desc("id"))

    def get_previous_non_null(window):
        return F.last("rare", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    condition = F.col("id") % 5000 < 3000
    expected_df = events.withColumn("before", get_previous_non_null(asc_window)).where(
        condition
    )
    expected_df = expected_df.withColumns(
        {
            "n": F.row_number().over(asc_window),
            "after": get_previous_non_null(desc_window),
        }
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        actual_df = (
            Timeline.of(events, "key", "id")
            .with_previous(before=F.col("rare"))
            .where(condition)
            .with_number("n")
            .with_next(after=F.col("rare"))
            .select(*expected_df.columns)
        )
        assert_rows_equal(actual_df, collect_sorted_rows(expected_df))
        assert largest_task_share(actual_df.where("after IS NULL OR after > 0")) < 1 / 5


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:]))
    edges += [(9000, leaf) for leaf in range(5000, 8000)]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(220)]
    edges += [(-1, -1), (-2, -3), (-3, -2), (-2, -3)]

    components = {}
    for a, b in edges:
        if a != b and (
            component := components.setdefault(a, {a})
        ) is not components.setdefault(b, {b}):
            component |= components[b]
            components |= dict.fromkeys(components[b], component)
    expected = [(node, min(component)) for node, component in components.items()]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "a long, b long")), expected
    )


def test_cross_products_match_dense_matrix_product(spark):
    rng = np.random.default_rng(3)
    mask = rng.random((300, 12)) < 0.2
    x, y = (rng.integers(-99_999, 100_000, mask.shape) * mask for _ in range(2))
    items = [-4, 2**40, *range(10)]
    vectors = [
        [(items[j], int(x[i, j]), int(y[i, j])) for j in np.flatnonzero(row)]
        for i, row in enumerate(mask)
    ]
    vectors_df = create_small_df(
        spark, zip(vectors), "v array<struct<item long, x long, y long>>"
    )
    result_df = compute_cross_products(
        vectors_df, {"xy": ("x", "y"), "xx": ("x", "x")}, "long"
    )
    cooccurring_pairs = np.argwhere(mask.T @ mask)
    xy, xx = (x.T @ y).tolist(), (x.T @ x).tolist()
    assert_rows_equal(
        result_df,
        [(items[a], items[b], xy[a][b], xx[a][b]) for a, b in cooccurring_pairs],
    )


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    def get_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    before_path = get_input_path(stage(spark.range(1)))
    with temporary_staging():
        temporary_path = get_input_path(stage(spark.range(1)))
        assert temporary_path.exists()
    after_path = get_input_path(stage(spark.range(1)))
    assert before_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (before_path.exists(), temporary_path.exists(), after_path.exists()) == (
        True,
        False,
        True,
    )


@pytest.mark.parametrize(("pages", "shuffled"), [(100, False), (2, True)])
def test_dense_integer_keys_are_excluded_without_shuffle(
    spark, monkeypatch, pages, shuffled
):
    monkeypatch.setattr("gradehouse.operators.picking.MAX_BITMAP_ROWS", 16)
    monkeypatch.setattr("gradehouse.operators.picking.MAX_BITMAP_PAGES", pages)
    ids = [-(2**63), 2**63 - 1, 2**63 - 2, 2**32, *range(-1100, 2100)]
    excluded_ids = {-(2**63), 2**63 - 1, *range(-1200, 1500, 3)}
    df, keys_df = (
        create_small_df(spark, zip([None, *values]), "id long")
        for values in (ids, excluded_ids)
    )
    with configured(spark, NO_BROADCAST_CONF):
        remaining_df = exclude_by_keys(df, keys_df, "id")
        assert_rows_equal(remaining_df, list(zip({None, *ids} - excluded_ids)))
        assert ((["id"], False) in get_shuffle_keys(remaining_df)) == shuffled


def test_partitioning_scales_with_row_count_and_splits_hot_key(
    spark, events, monkeypatch
):
    monkeypatch.setattr("gradehouse.operators.sizes.MAX_PORTION_BYTES", 8000)
    with configured(spark, NO_BROADCAST_CONF):
        for row_count in (4_000, 24_000):
            partitioned_df = in_portions(spark.range(row_count), ["id"], spread_by="id")
            assert largest_task_share(partitioned_df) * row_count < 1200
        keyed_df = events.dropna(subset="key")
        partitioned_df = in_portions(keyed_df, ["key"], spread_by="id")
        assert largest_task_share(partitioned_df) < 1 / 8
        assert_rows_equal(partitioned_df, collect_sorted_rows(keyed_df))
