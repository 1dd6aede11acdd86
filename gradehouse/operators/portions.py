"""Repartition by key so that partition size stays bounded as the table grows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.sizes import is_broadcastable, estimate_partition_count
from gradehouse.operators.skew import find_hot_keys, get_slice_count


def in_portions(
    rows: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``key``, choosing the partition count from the input size.

    An aggregation with nearly as many groups as rows gains nothing from map-side partial
    aggregation, which holds all the groups of a file split in memory. After repartitioning,
    grouping or joining on the key needs no further shuffle, and each task holds one partition.

    Hot keys are salted and later merged by the aggregation. Small inputs are returned unchanged.

    Args:
        key: columns that are never null in ``rows``.
        spread_by: a column of ``rows`` that varies within a key, used for salting.
        source: the stored table behind ``rows``, used for sizing because Spark overestimates
            joins. If it has the key columns, it is also used to detect hot keys.
    """
    source = rows if source is None else source
    if is_broadcastable(source):
        return rows
    probe_df = source if set(key) <= set(source.columns) else rows
    hot_keys = find_hot_keys(probe_df.dropna(subset=list(key)), key)
    if hot_keys is None:
        return rows.repartition(estimate_partition_count(source), *key)
    salt = F.when(hot_keys.condition, F.pmod(F.hash(spread_by), get_slice_count(rows)))
    return rows.repartition(estimate_partition_count(source), *key, salt)


def is_bucketable(rows: DataFrame, key: str) -> bool:
    """Return whether ``in_portions`` would partition by the key alone, as bucketing requires."""
    return (
        not is_broadcastable(rows)
        and find_hot_keys(rows.dropna(subset=[key]), [key]) is None
    )
