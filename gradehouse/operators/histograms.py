"""Exact order statistics computed from value counts.

Grades have low cardinality, so counting rows per value reduces a group of any size to a small
histogram. Ranks, quantiles and dispersion are computed from it without sorting the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Build a histogram with one row per group and ``value``.

    Adds ``tied`` (row count for the value), ``at_most`` (cumulative count) and ``total``.
    """
    window = Window.partitionBy(*group_cols)
    counts_df = df.groupBy(*group_cols, value.alias("value")).agg(
        F.count("*").alias("tied")
    )
    return counts_df.withColumns(
        {
            "at_most": F.sum("tied").over(window.orderBy("value")),
            "total": F.sum("tied").over(window),
        }
    )


def with_mean_and_stddev(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's ``mean`` and population standard ``deviation`` to a histogram."""
    window = Window.partitionBy(*group_cols)
    mean = F.sum(F.col("tied") * F.col("value")).over(window) / F.col("total")
    sum_of_squares = F.sum(F.col("tied") * (F.col("value") - F.col("mean")) ** 2).over(
        window
    )
    is_constant = F.col("tied") == F.col("total")
    stddev = F.when(is_constant, 0.0).otherwise(F.sqrt(sum_of_squares / F.col("total")))
    return histogram_df.withColumn("mean", mean).withColumn("deviation", stddev)


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate a histogram to the lowest value with at least ``percent``% of rows at or below."""
    return _min_value_where(F.col("at_most") * 100 >= F.col("total") * percent)


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate a histogram to the value interpolated at 0-based index ``quantile * (n - 1)``."""
    position = (F.col("total") - 1) * quantile
    lower = _min_value_where(F.col("at_most") > F.floor(position))
    upper = _min_value_where(F.col("at_most") > F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
