"""Hamming-distance matching of 64-bit fingerprints using a grid join on segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping one bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

A single grid over all axes would have to probe exponentially many neighbouring cells. However,
points within distance d differ on at most d axes. The axes are therefore partitioned into groups,
with one grid for each way of omitting d groups, so nearby points share a cell in at least one grid.
Within a cell, candidate pairs are generated by a range scan on the coordinate sum, pruned by
Manhattan distance and verified by Hamming distance. The result is exact for any number of groups.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.batches import rebatch_by_group
from gradehouse.operators.joins import lookup
from gradehouse.operators.staging import stage

# Approximate cost of shuffling a point to one more grid, measured in pairwise comparisons.
_COMPARISONS_PER_COPY = 200


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    one = F.lit(1).cast("long")
    coordinates = []
    for shift in range(0, 64, segment_bits):
        popcount = F.bit_count(
            F.shiftright(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        coordinates.append(
            F.shiftleft(F.call_function("shiftleft", one, popcount) - 1, shift)
        )
    return reduce(lambda left, right: left.bitwiseOR(right), coordinates)


def grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return the bitmask each grid applies to a point. Larger inputs use more and finer grids."""
    n_axes = 64 // segment_bits
    if max_distance >= n_axes:
        return [0]
    axis_collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * axis_collision_prob ** (
            n_axes * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_COPY + points_per_cell / 2
        )

    n_groups = min(range(max_distance + 1, n_axes + 1), key=estimate_cost)
    segment_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    group_masks = [sum(segment_masks[offset::n_groups]) for offset in range(n_groups)]
    return [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    block_rows: int = 1000,
) -> DataFrame:
    """Return ``(fingerprint, other)`` edges that span the groups of near-duplicate fingerprints.

    The connected components are the same as those of all pairs within ``max_distance``. Each task
    emits a spanning forest of its verified pairs, so a cluster of n similar fingerprints yields
    about n edges per task instead of n squared.

    Args:
        fingerprints: distinct values in a ``fingerprint`` column. Scanned multiple times.
        segment_bits: 2, 4, 8 or 16. Narrow segments give the tightest bound.
        block_rows: larger cells are split into blocks, and each pair of blocks forms a tile.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, and a distance is not negative"
        )
    masks = grid_masks(fingerprints.count(), max_distance, segment_bits)
    signed_masks = F.lit([mask - 2**64 * (mask >> 63) for mask in masks]).cast(
        "array<bigint>"
    )
    grid_points = (
        fingerprints.select(
            "fingerprint",
            embed_fingerprint(F.col("fingerprint"), segment_bits).alias("point"),
        )
        .withColumn("grid", F.explode(signed_masks))
        .withColumn(
            "cell", F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
        )
    )
    tiles = (
        _assign_tiles(grid_points, block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    scan = partial(_scan_tiles, max_distance=max_distance)
    return tiles.mapInArrow(scan, "fingerprint long, other long")


def _assign_tiles(grid_points: DataFrame, block_rows: int) -> DataFrame:
    """Assign each point to tiles within its cell. Cells of at most ``block_rows`` use one tile."""
    skewed_cells = stage(
        grid_points.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    tile = F.xxhash64(
        "cell", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    return (
        lookup(grid_points, skewed_cells, "cell", "left", spread_by="fingerprint")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(tile.alias("tile"), "point", "fingerprint")
    )


def _scan_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        tiles, points, fingerprints = (column.to_numpy() for column in batch.columns)
        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        bits = fingerprints.view(np.uint64)
        for left, right in _find_pairs_within_radius(
            tiles, points.view(np.uint64), max_distance
        ):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            roots = _union_components(
                roots, nodes[left[is_match]], nodes[right[is_match]]
            )
        is_child = roots != np.arange(len(values))
        yield pa.record_batch(
            {"fingerprint": values[is_child], "other": values[roots[is_child]]}
        )


def _find_pairs_within_radius(
    tiles: np.ndarray, points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile row pairs within the Manhattan radius, at most one per left row at a time."""
    sums = np.bitwise_count(points)
    order = np.lexsort((sums, tiles))
    tiles = tiles[order]
    points = points[order]
    sums = sums[order]
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        rows = rows[sums[rows + offset] - sums[rows] <= radius]
        if not len(rows):
            return
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= radius
        ]
        yield order[candidates], order[candidates + offset]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the union-find components of each ``(left, right)`` pair and return all node roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
