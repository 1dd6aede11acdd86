"""Fixed-point arithmetic for rounding means and rates without floating-point error.

Grades have two decimals, so they are summed as integer hundredths. Integer sums are
order-independent, which keeps a mean such as 9.995 on the same side of the pass mark regardless
of partitioning, and lets partial sums be merged later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(value: Column) -> Column:
    """Convert a number with at most two decimals to integer hundredths."""
    return F.rint(value.cast("double") * 100).cast("long")


def exact_sum(value: Column) -> Column:
    """Aggregate numbers with at most two decimals into an exact ``decimal(20,2)`` sum."""
    return (F.sum(to_cents(value)).cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    Returns null if the denominator is zero.
    """
    offset = F.abs(denominator)
    adjusted_numerator = 2 * numerator + F.when(numerator < 0, -offset).otherwise(
        offset
    )
    return F.call_function(
        "div", adjusted_numerator, F.when(denominator != 0, 2 * denominator)
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio of two counts, rounded half up to ``places`` decimals."""
    scale = 10**places
    return rounded_quotient(numerator * scale, denominator) / scale


def percentage(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up."""
    return rounded_ratio(numerator * 100, denominator, places)
