"""Expected grades per student and subject, and the forecasts derived from them.

The model is the baseline predictor of Koren, "Factor in the Neighbors" (2010): a baseline grade
for the evaluation type, plus a subject effect, plus a student effect fitted on the residuals. Each
term is a regularized mean, shrunk towards zero when it is based on few grades. Fitting takes two
aggregations over the grades and no iteration.
"""

from dataclasses import dataclass
from datetime import date
from operator import add
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.grades import (
    EXAM,
    MAX_GRADE,
    HOMEWORK,
    MIN_GRADE,
    PASS_MARK,
    RESIT,
    is_valid_grade,
)
from gradehouse.functions.text import folded
from gradehouse.operators.joins import lookup
from gradehouse.operators.staging import stage
from gradehouse.sources.school import School, Source, open_school

# Shrinkage strength for each term, as a pseudo-count of grades with zero effect.
EVALUATION_TYPE_PRIOR = 5
SUBJECT_PRIOR = 5
STUDENT_PRIOR = 2

FINAL_SESSION = date(2026, 6, 1)
HOLDOUT_DAYS = (5, 15, 25)

_EVALUATION_TYPES = (HOMEWORK, EXAM, RESIT)
_EVALUATION_TYPE_INDICES = range(len(_EVALUATION_TYPES) + 1)


@dataclass(frozen=True)
class GradeModel:
    """Additive model of a baseline grade per evaluation type, plus subject and student effects."""

    usual: tuple[float, ...]
    subjects: DataFrame
    students: DataFrame

    @classmethod
    def fit(cls, grades_df: DataFrame) -> Self:
        """Fit the model on grades whose student, subject and ``note`` are not null."""
        agg_exprs = F.count("*").alias("n"), F.sum("note").alias("total")
        totals_df = stage(
            grades_df.groupBy("id_matiere", "type_evaluation").agg(*agg_exprs)
        )
        type_totals = (
            totals_df.groupBy(_evaluation_type_index())
            .agg(F.sum("n"), F.sum("total"))
            .collect()
        )
        count = sum(n for _, n, _ in type_totals)
        global_mean = (
            sum(total for _, _, total in type_totals) / count
            if count
            else float(PASS_MARK)
        )
        type_means = {
            type_idx: (total + EVALUATION_TYPE_PRIOR * global_mean)
            / (n + EVALUATION_TYPE_PRIOR)
            for type_idx, n, total in type_totals
        }
        baselines = tuple(
            type_means.get(type_idx, global_mean)
            for type_idx in _EVALUATION_TYPE_INDICES
        )

        residual_sum = F.sum(F.col("total") - F.col("n") * _baseline_grade(baselines))
        subjects_df = totals_df.groupBy("id_matiere").agg(
            (residual_sum / (F.sum("n") + SUBJECT_PRIOR)).alias("subject_effect")
        )
        residual = F.col("note") - _baseline_grade(baselines) - F.col("subject_effect")
        residuals_df = lookup(
            grades_df, subjects_df, "id_matiere", spread_by="id_note"
        ).select(
            "id_etudiant",
            _evaluation_type_index().alias("kind"),
            residual.alias("residual"),
        )
        students_df, corrections = _fit_student_effects(residuals_df)
        return cls(tuple(map(add, baselines, corrections)), subjects_df, students_df)

    def predict(self, grades_df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, clipped to the grade range.

        Unseen students and subjects get an effect of zero.
        """
        joined_df = grades_df
        for effects_df, join_key in (
            (self.subjects, "id_matiere"),
            (self.students, "id_etudiant"),
        ):
            joined_df = lookup(
                joined_df,
                effects_df,
                join_key,
                "left",
                spread_by="id_note",
                probe=grades_df,
            )
        total_effect = F.zeroifnull("subject_effect") + F.zeroifnull("student_effect")
        expected = _baseline_grade(self.usual) + total_effect
        clipped = F.greatest(F.lit(MIN_GRADE), F.least(F.lit(MAX_GRADE), expected))
        return joined_df.withColumn(output_col, clipped).drop(
            "subject_effect", "student_effect"
        )


def get_attributed_grades(school: School) -> DataFrame:
    """Return grades with non-null student and subject ids, adding the value as ``note``.

    The ids are not checked against the student and subject tables.
    """
    grades_df = school["note"].where(
        "id_etudiant IS NOT NULL AND id_matiere IS NOT NULL"
    )
    return grades_df.withColumn("note", F.col("valeur").cast("double"))


def exam_grade_forecast(
    spark: SparkSession, source: Source, session_start: date = FINAL_SESSION
) -> DataFrame:
    """Return each final-session exam grade with a forecast trained only on earlier grades."""
    grades_df = get_attributed_grades(open_school(spark, source)).where(
        is_valid_grade(F.col("valeur"))
    )
    is_before_session = F.col("date_evaluation") < session_start
    exams_df = grades_df.where(~is_before_session & (F.col("type_evaluation") == EXAM))
    forecast_df = GradeModel.fit(grades_df.where(is_before_session)).predict(
        exams_df, "predicted"
    )
    return forecast_df.select(
        "id_note", "id_etudiant", "id_matiere", "note", "predicted"
    )


def missing_grade_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each missing grade. Estimates are never imputed into the fact table.

    Grades from three days of each month are held out from training and also estimated, so the
    output can be used to measure accuracy.
    """
    grades_df = get_attributed_grades(open_school(spark, source))
    is_valid = is_valid_grade(F.col("valeur"))
    is_holdout = F.dayofmonth("date_evaluation").isin(*HOLDOUT_DAYS).eqNullSafe(True)
    to_predict_df = grades_df.where(F.isnull("valeur") | (is_valid & is_holdout))
    estimates_df = GradeModel.fit(grades_df.where(is_valid & ~is_holdout)).predict(
        to_predict_df, "estimate"
    )
    return estimates_df.select(
        "id_note", "id_etudiant", "id_matiere", "note", "estimate"
    )


def _fit_student_effects(residuals_df: DataFrame) -> tuple[DataFrame, Row]:
    """Return the student effects and the remaining mean residual per evaluation type.

    Resits are mostly taken by weak students, which lowers both the resit baseline and their own
    effects. Adding the remaining residual back to the baseline avoids counting this twice.
    """
    type_residuals = [
        F.when(F.col("kind") == type_idx, F.col("residual"))
        for type_idx in _EVALUATION_TYPE_INDICES
    ]
    students_df = stage(
        residuals_df.groupBy("id_etudiant").agg(
            (F.sum("residual") / (F.count("*") + STUDENT_PRIOR)).alias(
                "student_effect"
            ),
            F.array(*map(F.count, type_residuals)).alias("counts"),
            F.array(*map(F.sum, type_residuals)).alias("sums"),
        )
    )

    def mean_residual(type_idx: int) -> Column:
        count = F.col("counts")[type_idx]
        total = F.col("sums")[type_idx]
        residual_sum = F.sum(total - count * F.col("student_effect"))
        return F.zeroifnull(residual_sum / (F.sum(count) + EVALUATION_TYPE_PRIOR))

    return (
        students_df.drop("counts", "sums"),
        students_df.agg(*map(mean_residual, _EVALUATION_TYPE_INDICES)).first(),
    )


def _evaluation_type_index() -> Column:
    """Return the 1-based index of a grade's type in ``_EVALUATION_TYPES``; 0 if unknown or null."""
    position = F.array_position(
        F.lit(list(_EVALUATION_TYPES)), folded(F.col("type_evaluation"))
    )
    return F.zeroifnull(position).cast("int")


def _baseline_grade(baselines: tuple[float, ...]) -> Column:
    return F.lit(list(baselines))[_evaluation_type_index()]
