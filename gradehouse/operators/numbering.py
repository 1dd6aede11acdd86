"""Consecutive row numbering in sort order, for surrogate keys and rankings."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.operators.sizes import is_broadcastable
from gradehouse.operators.staging import stage, stage_unless_small

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33
_MONOTONIC_ID_COL = "_address"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint ``output_col`` that numbers the rows from ``start``, sorted by ``order_by``.

    Rows are range-partitioned and sorted in parallel, then offset by the row counts of earlier
    partitions. Range bounds come from a random sample, so the rows are staged before counting.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged_df = stage(
        sorted_df.withColumn(_MONOTONIC_ID_COL, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(_MONOTONIC_ID_COL, _POSITION_BITS).cast("int")
    position = F.col(_MONOTONIC_ID_COL).bitwiseAND((1 << _POSITION_BITS) - 1)

    row_counts = dict(staged_df.groupBy(partition_id).count().collect())
    prior_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    # Encode the offsets as JSON so the plan holds one literal regardless of the partition count.
    offsets = F.from_json(
        F.lit(str(list(accumulate(prior_counts, initial=start)))), "array<bigint>"
    )
    return staged_df.select(
        (offsets[partition_id] + position).alias(output_col), *df.columns
    )


def assign_surrogate_keys(
    df: DataFrame, column: str, output_col: str, start: int = 1
) -> DataFrame:
    """Assign an int key to each distinct value of ``column``, in ascending order with nulls last.

    Uses a single window if the values are small enough to broadcast, otherwise range partitioning.
    """
    distinct_df = stage_unless_small(df.select(column).distinct())
    order_by = F.asc_nulls_last(column)
    if is_broadcastable(distinct_df):
        surrogate_key = F.dense_rank().over(Window.orderBy(order_by)) + (start - 1)
        return distinct_df.select(surrogate_key.alias(output_col), column)
    return add_row_numbers(distinct_df, [order_by], output_col, start).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def get_top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    For ``n`` up to 1,000, Spark applies the limit on the map side, so each task shuffles at most
    ``n`` rows per group regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= n)
