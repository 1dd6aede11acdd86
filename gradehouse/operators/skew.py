"""Detect data skew: hot keys with too many rows for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.sizes import shuffle_tasks

# A key is hot if it accounts for at least one in this many rows, or for an average shuffle
# partition's worth. This also bounds the number of hot keys.
HOT_KEY_SHARE_DENOMINATOR = 1000
MIN_HOT_KEY_ROWS = 1000
SAMPLE_FRACTION = 0.01
MIN_SLICES = 64


class HotKeys(NamedTuple):
    """A predicate matching the hot keys, their estimated total row count and their hashes."""

    condition: Column
    rows: float
    hashes: tuple[int, ...]


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys | None:
    """Return the hot keys in ``df``, or None if there are none.

    Frequencies are estimated from a sample of the key columns. The result only affects
    partitioning, never which rows are processed.
    """
    dtypes = dict(df.dtypes)
    max_keys = max(HOT_KEY_SHARE_DENOMINATOR, shuffle_tasks(df))
    key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in key_cols))
    counts = dict(
        df.sample(SAMPLE_FRACTION, seed=0)
        .rollup(key_hash)
        .count()
        .where(F.col("count") >= MIN_HOT_KEY_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = counts.pop(None, 0)
    hot_keys = {
        value: count for value, count in counts.items() if count * max_keys >= total
    }
    if not hot_keys:
        return None
    return HotKeys(
        key_hash.isin(*hot_keys),
        sum(hot_keys.values()) / SAMPLE_FRACTION,
        tuple(hot_keys),
    )


def get_slice_count(df: DataFrame) -> int:
    """Return the number of slices per hot key, at least one for each shuffle partition."""
    return max(MIN_SLICES, shuffle_tasks(df))
