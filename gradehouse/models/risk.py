"""Forecast of which students are likely to average below 8 in the next school year.

Next year's mean is regressed on this year's, and the risk is the probability of falling below the
threshold given the forecast error. Predictions are out-of-fold: each student is scored by a model
fitted on the other folds, which prevents their own later grades from leaking into their risk. A
single aggregation computes the sufficient statistics for all the models.
"""

import math
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.exact import to_cents, rounded_quotient
from gradehouse.functions.grades import PASS_MARK, AT_RISK_THRESHOLD, is_valid_grade
from gradehouse.operators.staging import stage
from gradehouse.sources.school import Source, open_school

NEXT_YEAR_START = date(2025, 9, 1)
NUM_FOLDS = 10

# Pseudo-count of pass-mark grades added to this year's mean, to limit the influence of one grade.
PRIOR_GRADES = 1

# Each fit includes this many pseudo-observations as a prior, whose weight falls as the data grows.
# They centre on the pass mark with standard deviation 3, and stay the same next year, with error 2.
PRIOR_STUDENTS = 10
PRIOR_SPREAD = 3.0
PRIOR_ERROR = 2.0

# The logistic curve with this slope is within 0.01 of the normal CDF.
_NORMAL_SLOPE = 1.702


class Line(NamedTuple):
    """A least-squares line and the standard deviation of its residuals."""

    intercept: float
    slope: float
    error: float

    @classmethod
    def fit(cls, fold_stats: Iterable[Row]) -> Self:
        """Fit a line from per-fold sufficient statistics combined with the prior."""
        second_moment = PASS_MARK**2 + PRIOR_SPREAD**2
        prior = {
            "n": 1,
            "x": PASS_MARK,
            "y": PASS_MARK,
            "xx": second_moment,
            "xy": second_moment,
        }
        prior["yy"] = second_moment + PRIOR_ERROR**2
        fold_stats = [
            *fold_stats,
            {name: PRIOR_STUDENTS * mean for name, mean in prior.items()},
        ]
        n, x, y, xx, xy, yy = (
            math.fsum(stats[name] for stats in fold_stats) for name in prior
        )
        centred_xx = xx - x * x / n
        slope = (xy - x * y / n) / centred_xx
        residual_var = (yy - y * y / n - slope**2 * centred_xx) / n
        return cls((y - slope * x) / n, slope, math.sqrt(residual_var))


def at_risk_forecast(
    spark: SparkSession, source: Source, year_start: date = NEXT_YEAR_START
) -> DataFrame:
    """Return forecast ``risk`` and actual outcome for students with valid grades in both years."""
    grades_df = open_school(spark, source)["note"]
    grades_df = grades_df.where(
        F.isnotnull("id_etudiant") & is_valid_grade(F.col("valeur"))
    )
    earlier_grade = F.when(
        F.col("date_evaluation") < year_start, to_cents(F.col("valeur"))
    )
    later_grade = F.when(
        F.col("date_evaluation") >= year_start, to_cents(F.col("valeur"))
    )
    smoothed_mean = (F.sum(earlier_grade) / 100 + PRIOR_GRADES * PASS_MARK) / (
        F.count(earlier_grade) + PRIOR_GRADES
    )
    students_df = grades_df.groupBy("id_etudiant").agg(
        F.pmod(F.xxhash64("id_etudiant"), NUM_FOLDS).cast("int").alias("fold"),
        smoothed_mean.alias("x"),
        (rounded_quotient(F.sum(later_grade), F.count(later_grade)) / 100).alias("y"),
    )
    students_df = stage(students_df.dropna())

    x, y = F.col("x"), F.col("y")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    fold_stats = students_df.groupBy("fold").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    fold_stats = fold_stats.collect()
    models = [
        Line.fit(stats for stats in fold_stats if stats.fold != fold)
        for fold in range(NUM_FOLDS)
    ]

    intercept, slope, error = (
        F.lit(list(values))[F.col("fold")] for values in zip(*models)
    )
    z_score = (intercept + slope * x - AT_RISK_THRESHOLD) / error
    risk = 1 / (1 + F.exp(_NORMAL_SLOPE * z_score))
    return students_df.select(
        "id_etudiant", (y < AT_RISK_THRESHOLD).alias("at_risk"), risk.alias("risk")
    )
