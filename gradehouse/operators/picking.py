"""Filter a large table by key, using predicate pushdown and bitmaps to avoid reads and shuffles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.sizes import (
    estimate_size_bytes,
    is_broadcastable,
    is_file_scan,
)

# Up to this many keys are pushed down to the scan, which skips non-matching files and pages.
MAX_PUSHDOWN_KEYS = 128

# The hash bitmap is capped at MAX_BITMAP_ROWS 64-bit words regardless of the key count. Once the
# keys exceed MAX_PREFILTER_BYTES on disk, it is too saturated to be selective.
MAX_BITMAP_ROWS = 2**21
MAX_PREFILTER_BYTES = 2**28

# Integer keys use an exact bitmap if they fit in this many pages of 1,024 consecutive values.
MAX_BITMAP_PAGES = 2**19
_PAGE_BITS = 10


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, spread_by: str | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``. The key count only affects the query plan.

    Args:
        spread_by: a column that varies within a key, used for salting if ``df`` may be skewed.
    """
    distinct_keys_df = keys_df.select(key).dropna().distinct()
    key_values = [value for [value] in distinct_keys_df.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return df.where(_equals_any(F.col(key), key_values))
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    df = df.where(F.col(key).between(min_key, max_key))
    if should_prefilter(distinct_keys_df):
        df = prefilter_by_bitmap(df, distinct_keys_df, key, "left_semi")
    join = partial(lookup, spread_by=spread_by) if spread_by else even_join
    return join(df, distinct_keys_df, key, "left_semi").select(*df.columns)


def exclude_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys_df``. Expects a stored table without skew.

    If the keys are too large to broadcast, a bitmap is broadcast instead. It is exact for
    sufficiently dense integer keys. Otherwise the table is scanned twice and candidate matches are
    shuffled.
    """
    excluded_df = keys_df.select(key)
    if _fits_exact_bitmap(df, keys_df, key):
        return _anti_join_by_bitmap(df, excluded_df, key)
    if not should_prefilter(excluded_df):
        return even_join(df, excluded_df, key, "left_anti").select(*df.columns)
    false_positives_df = even_join(
        prefilter_by_bitmap(df, excluded_df, key, "left_semi"),
        excluded_df,
        key,
        "left_anti",
    )
    return prefilter_by_bitmap(df, excluded_df, key, "left_anti").unionByName(
        false_positives_df
    )


def should_prefilter(keys_df: DataFrame) -> bool:
    """Return whether the keys are too large to broadcast but fit in a selective bitmap."""
    return (
        not is_broadcastable(keys_df)
        and estimate_size_bytes(keys_df) <= MAX_PREFILTER_BYTES
    )


def prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Filter ``df`` without shuffling it, using a broadcast bitmap of key hashes.

    ``left_semi`` keeps all matching rows plus some false positives. ``left_anti`` keeps the
    remaining rows.
    """
    key_hash = F.xxhash64(F.col(key).cast(dict(df.dtypes)[key]))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(MAX_BITMAP_ROWS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_bitmap_row")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_bitmap_row")) & (
        F.col("_bits").bitwiseAND(mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_set, how)


def _fits_exact_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> bool:
    if not all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (df, keys_df)
    ):
        return False
    values_df = keys_df.select(key)
    if is_broadcastable(values_df) or not (
        is_file_scan(keys_df) or should_prefilter(values_df)
    ):
        return False
    [num_pages] = values_df.agg(
        F.approx_count_distinct(F.shiftright(key, _PAGE_BITS))
    ).first()
    return num_pages <= MAX_BITMAP_PAGES


def _anti_join_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    value = F.col(key).cast("long")
    num_words = 2**_PAGE_BITS // 64
    page = F.shiftright(value, _PAGE_BITS)
    word_index = F.shiftright(value, 6).bitwiseAND(num_words - 1).cast("int")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
    words = F.array(
        *(
            F.bit_or(F.when(word_index == i, mask).otherwise(0))
            for i in range(num_words)
        )
    )
    bitmap_df = keys_df.groupBy(page.alias("_page")).agg(words.alias("_words"))
    is_set = (page == F.col("_page")) & (
        F.col("_words")[word_index].bitwiseAND(mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_set, "left_anti")


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build an OR of equality predicates.

    Parquet checks each equality against its statistics, but only the range of a long IN list.
    """
    if len(values) < 2:
        return column == values[0] if values else F.lit(False)
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])
