"""Join a large DataFrame to a lookup table with only a few rows per key.

The table's size determines the join strategy. Spark broadcasts small tables. Larger ones use a
shuffle hash join, which avoids a sort, as long as each partition fits in memory. Anything bigger
falls back to a sort-merge join, which can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.sizes import (
    estimate_size_bytes,
    is_broadcastable,
    shuffle_tasks,
)
from gradehouse.operators.skew import find_hot_keys, get_slice_count

# Maximum on-disk size of the build side per shuffle partition. IDs take 10-40x as much in memory.
# When Spark coalesces small partitions, its advisory partition size is the limit instead.
MAX_HASH_JOIN_BYTES = 2 * 2**20

_SALT_COL = "_salt"


def even_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table``, assuming that neither side is skewed on the join key."""
    can_broadcast = is_broadcastable(table) or (
        how == "inner" and is_broadcastable(rows)
    )
    if not can_broadcast and estimate_size_bytes(
        table
    ) <= MAX_HASH_JOIN_BYTES * shuffle_tasks(table):
        table = table.hint("shuffle_hash")
    return rows.join(table, _normalize_join_keys(on), how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, handling join key skew in ``rows``.

    Unless the table is broadcast, hot keys are salted and their few matching table rows are
    replicated for every salt value.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: a column of ``rows`` that varies within a key. The salt is its hash, so
            partitioning is deterministic across task retries.
        probe: a DataFrame with roughly the same keys as ``rows`` that is cheaper to scan for skew.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = _normalize_join_keys(on)
    if is_broadcastable(table):
        return rows.join(table, join_keys, how)
    hot_keys = find_hot_keys(rows if probe is None else probe, join_keys)
    if hot_keys is None:
        return even_join(rows, table, join_keys, how)
    num_salts = get_slice_count(rows)
    salt = F.zeroifnull(
        F.when(hot_keys.condition, F.pmod(F.hash(spread_by), num_salts))
    )
    salts = F.sequence(F.lit(0), F.when(hot_keys.condition, num_salts - 1).otherwise(0))
    salted_df = rows.withColumn(_SALT_COL, salt)
    replicated_df = table.withColumn(_SALT_COL, F.explode(salts))
    return even_join(salted_df, replicated_df, [*join_keys, _SALT_COL], how).drop(
        _SALT_COL
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
