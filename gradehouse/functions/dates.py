"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_year(day: Column) -> Column:
    """Return 1 for January to June, otherwise 2. A null date also returns 2."""
    return F.when(F.quarter(day) <= 2, 1).otherwise(2)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return the year, month and half-year of a date, keyed by warehouse column name."""
    return {"annee": F.year(day), "mois": F.month(day), "semestre": half_year(day)}


def school_year(day: Column) -> Column:
    """Return the starting year of the school year (September to August) containing the date."""
    return F.year(day) - (F.month(day) < 9).cast("int")


def age_on(day: Column, birth: Column) -> Column:
    """Return the age in whole years on ``day``, treating 29 February as 1 March in common years."""
    before_birthday = _month_and_day(day) < _month_and_day(birth)
    return F.year(day) - F.year(birth) - before_birthday.cast("int")


def ntz_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to exact epoch seconds, regardless of the session time zone."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )


def _month_and_day(day: Column) -> Column:
    return F.month(day) * 100 + F.dayofmonth(day)
