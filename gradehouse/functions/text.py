"""Strict string parsers. Malformed input returns null and never fails a job.

Spark's built-in casts are too permissive for validation: they accept ``1e3``, ``NaN`` or
``2026-9``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse an optional sign, ASCII digits and an optional fractional part as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def folded(text: Column) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return F.when(~is_blank(text), F.lower(F.trim(text)))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
