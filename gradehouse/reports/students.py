"""Student performance reports. Means are rounded to two decimals before they are compared."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradehouse.functions.dates import half_year
from gradehouse.functions.exact import rounded_quotient
from gradehouse.functions.grades import (
    PASS_MARK,
    AT_RISK_THRESHOLD,
    mean_cents,
    merge_grade_totals,
    grade_total_aggs,
)
from gradehouse.operators.joins import lookup
from gradehouse.operators.numbering import add_row_numbers
from gradehouse.operators.staging import stage
from gradehouse.plans.gradebook import FactSource, open_gradebook
from gradehouse.plans.indicators import STUDENT_INDICATORS, student_indicators

_LOWEST_MEAN_ORDER = ("moyenne", STUDENT_INDICATORS.key)


def at_risk(indicators: DataFrame, risk_mark: float = AT_RISK_THRESHOLD) -> DataFrame:
    """Filter the student indicators to rows whose mean is below ``risk_mark``."""
    return indicators.where(F.col("moyenne") < risk_mark)


def students_at_risk(
    spark: SparkSession, source: FactSource, risk_mark: float = AT_RISK_THRESHOLD
) -> DataFrame:
    """Return the students whose mean is below ``risk_mark``, ranked lowest first in ``place``."""
    at_risk_students = at_risk(student_indicators(spark, source), risk_mark)
    return add_row_numbers(at_risk_students, _LOWEST_MEAN_ORDER, "place")


def bottom_k_students(
    spark: SparkSession,
    source: FactSource,
    count: int = 5,
    risk_mark: float = AT_RISK_THRESHOLD,
) -> DataFrame:
    """Return the ``count`` at-risk students with the lowest means, breaking ties by student id."""
    at_risk_students = at_risk(student_indicators(spark, source), risk_mark)
    bottom_k = at_risk_students.orderBy(*_LOWEST_MEAN_ORDER).limit(count)
    return bottom_k.select(
        F.row_number().over(Window.orderBy(*_LOWEST_MEAN_ORDER)).alias("place"), "*"
    )


def student_semester_results(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute the credit-weighted subject mean and credits earned per student and half-year.

    A subject's credits count once per half-year, and are earned by a mean of 10 or more.
    """
    group_columns = [*_half_year_columns(), "id_matiere", "credit"]
    results = open_gradebook(spark, source).per_student(
        grade_total_aggs(), group_columns
    )
    results = results.fillna({"credit": 0}).withColumn("result", mean_cents())
    credit = F.col("credit")
    earned_credit = F.when(F.col("result") >= PASS_MARK * 100, credit).otherwise(0)
    weighted_mean = rounded_quotient(F.sum(credit * F.col("result")), F.sum(credit))
    return results.groupBy("id_etudiant", "annee", "semestre").agg(
        F.count("*").alias("nb_matieres"),
        F.sum(credit).alias("credits_attempted"),
        F.sum(earned_credit).alias("credits_earned"),
        (weighted_mean / 100).alias("weighted_mean"),
    )


def student_progress(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute each student's half-year mean, its period-over-period change and failing streak.

    The streak counts consecutive half-years with a mean below 10. Half-years without grades are
    skipped, and do not end a streak.
    """
    periods = open_gradebook(spark, source).per_student(
        grade_total_aggs(), _half_year_columns()
    )
    student_window = Window.partitionBy("id_etudiant").orderBy("annee", "semestre")
    periods = periods.withColumns(
        {"mean": mean_cents(), "step": F.row_number().over(student_window)}
    )
    last_pass_index = F.max(
        F.when(F.col("mean") >= PASS_MARK * 100, F.col("step")).otherwise(0)
    )
    return periods.select(
        "id_etudiant",
        "annee",
        "semestre",
        (F.col("mean") / 100).alias("moyenne"),
        ((F.col("mean") - F.lag("mean").over(student_window)) / 100).alias(
            "mean_change"
        ),
        (F.col("step") - last_pass_index.over(student_window)).alias("failing_streak"),
    )


def class_ranking(spark: SparkSession, source: FactSource) -> DataFrame:
    """Rank students within their class by mean grade. Ties share a rank and leave a gap.

    Ranks are computed over each class's distinct means to avoid sorting all rows of a large class.
    """
    student_totals = open_gradebook(spark, source).per_student(grade_total_aggs())
    student_totals = stage(student_totals.withColumn("mean", mean_cents()))
    mean_histogram = student_totals.groupBy("id_classe", "mean").agg(
        F.count("*").alias("tied"), *merge_grade_totals()
    )
    class_window = Window.partitionBy("id_classe")
    higher_ranked_count = F.sum("tied").over(
        class_window.orderBy(F.desc("mean"))
    ) - F.col("tied")
    class_mean = rounded_quotient(
        F.sum("total_cents").over(class_window), F.sum("nb_notes").over(class_window)
    )
    rank_lookup = mean_histogram.select(
        "id_classe",
        "mean",
        (higher_ranked_count + 1).cast("int").alias("class_rank"),
        F.sum("tied").over(class_window).alias("ranked_students"),
        (class_mean / 100).alias("class_mean"),
    )
    return lookup(
        student_totals, rank_lookup, ["id_classe", "mean"], spread_by="id_etudiant"
    ).select(
        "id_etudiant",
        "id_classe",
        (F.col("mean") / 100).alias("moyenne"),
        "class_rank",
        "ranked_students",
        "class_mean",
    )


def _half_year_columns() -> list[Column]:
    assessment_date = F.col("date_evaluation")
    return [
        F.year(assessment_date).alias("annee"),
        half_year(assessment_date).alias("semestre"),
    ]
