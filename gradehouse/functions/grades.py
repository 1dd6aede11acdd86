"""Grading scale constants and the aggregate expressions shared by all grade summaries.

*Grade totals* are the columns ``nb_notes``, ``total_cents`` and ``nb_reussites``. They are
additive, so they can be rolled up to a coarser grain without rescanning the grades.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradehouse.functions.exact import to_cents, percentage, rounded_quotient

# Grades are out of 20. A grade of 10 passes; a student whose mean is below 8 is at risk.
MIN_GRADE = 0
MAX_GRADE = 20
PASS_MARK = 10
AT_RISK_THRESHOLD = 8

# Standard assessment types: homework, exam and resit.
HOMEWORK = "devoir"
EXAM = "examen"
RESIT = "rattrapage"

GRADE_TOTAL_COLUMNS = ("nb_notes", "total_cents", "nb_reussites")


def is_valid_grade(grade: Column) -> Column:
    """Return whether a grade is within the valid range, or null for a null grade."""
    return grade.between(MIN_GRADE, MAX_GRADE)


def grade_total_aggs(pass_mark: float = PASS_MARK) -> list[Column]:
    """Return aggregate expressions that compute grade totals over non-null ``note`` values."""
    grade = F.col("note")
    return [
        F.count(grade).alias("nb_notes"),
        F.sum(to_cents(grade)).alias("total_cents"),
        F.count_if(grade >= pass_mark).alias("nb_reussites"),
    ]


def merge_grade_totals() -> list[Column]:
    """Return aggregate expressions that sum partial grade totals."""
    return [F.sum(name).alias(name) for name in GRADE_TOTAL_COLUMNS]


def mean_cents() -> Column:
    """Compute the mean from grade totals in integer hundredths, or null if there are no grades."""
    return rounded_quotient(F.col("total_cents"), F.col("nb_notes"))


def mean_grade() -> Column:
    """Compute the mean from grade totals, rounded to two decimals."""
    return (mean_cents() / 100).alias("moyenne")


def pass_rate() -> Column:
    """Compute the percentage of passing grades from grade totals, rounded to two decimals."""
    return percentage(F.col("nb_reussites"), F.col("nb_notes")).alias(
        "taux_reussite_pct"
    )
