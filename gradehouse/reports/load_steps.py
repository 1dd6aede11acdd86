"""Intermediate results of each load step, for debugging unexpected figures."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.dates import calendar_parts
from gradehouse.functions.grades import (
    PASS_MARK,
    mean_grade,
    pass_rate,
    grade_total_aggs,
)
from gradehouse.operators.numbering import add_row_numbers
from gradehouse.plans.dimensions import DERIVED_DIMENSIONS, get_derived_dimension_values
from gradehouse.plans.facts import (
    join_to_grades,
    get_grades_with_credit,
    get_enrolled_students,
    with_surrogate_keys,
)
from gradehouse.plans.gradebook import FactSource, open_gradebook
from gradehouse.sources.school import Source, open_school


def grade_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source grades that the load reads."""
    return open_school(spark, source)["note"].agg(F.count("*").alias("note_total"))


def missing_and_passing_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and passing source grades, before any rows are dropped."""
    return open_school(spark, source)["note"].agg(
        F.count_if(F.isnull("valeur")).alias("valeur_null"),
        F.count_if(F.col("valeur") >= PASS_MARK).alias("nb_reussites"),
    )


def subject_id_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min and max subject id in the grades, including ids not in the subject table."""
    return open_school(spark, source)["note"].agg(
        F.min("id_matiere").alias("min_id"), F.max("id_matiere").alias("max_id")
    )


def assessment_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct assessment dates, including null, that make up the time dimension."""
    return open_school(spark, source)["note"].select("date_evaluation").distinct()


def grade_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting year and month of each grade."""
    return _load_grades_with_date_parts(spark, source).select(
        "id_note", "date_evaluation", "annee", "mois"
    )


def grade_half_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting half-year of each grade."""
    return _load_grades_with_date_parts(spark, source).select(
        "id_note", "date_evaluation", "semestre"
    )


def student_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the surrogate key that a full reload assigns to each student."""
    students = open_school(spark, source)["etudiant"].select("id_etudiant")
    return add_row_numbers(students, ["id_etudiant"], "id_DimEtudiant")


def date_and_type_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the surrogate key that a full reload assigns to each date and assessment type."""
    dimension_values = get_derived_dimension_values(open_school(spark, source)["note"])
    key_mappings = (
        dimension.members(dimension_values).select(
            F.lit(dimension.table).alias("dimension"),
            F.col(dimension.column).cast("string").alias("member"),
            F.col(dimension.key).alias("surrogate_key"),
        )
        for dimension in DERIVED_DIMENSIONS
    )
    return reduce(DataFrame.unionByName, key_mappings)


def grades_with_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the grades that have a date and a type, with the surrogate keys of both."""
    school = open_school(spark, source)
    keyed_grades = with_surrogate_keys(school, school["note"])
    return keyed_grades.select(
        "id_note", *(dimension.key for dimension in DERIVED_DIMENSIONS)
    )


def grades_with_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the grades that have a date, a type and a known subject, with the subject's credit."""
    return get_grades_with_credit(open_school(spark, source)).select(
        "id_note", "id_matiere", "credit"
    )


def grades_with_class(spark: SparkSession, source: Source) -> DataFrame:
    """Return the grades of students enrolled in a known class, with the class id."""
    school = open_school(spark, source)
    enrolled_grades = join_to_grades(
        school, school["note"], get_enrolled_students(school), "id_etudiant"
    )
    return enrolled_grades.select("id_note", "id_etudiant", "id_classe")


def marked_facts(spark: SparkSession, source: FactSource) -> DataFrame:
    """Return the facts with a non-null grade, which the indicators include."""
    return open_gradebook(spark, source).fact_table().where(F.isnotnull("note"))


def unmarked_facts(spark: SparkSession, source: FactSource) -> DataFrame:
    """Return the facts with a null grade, which the indicators exclude."""
    return open_gradebook(spark, source).fact_table().where(F.isnull("note"))


def passing_facts(
    spark: SparkSession, source: FactSource, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Return the facts with a grade at or above ``pass_mark``."""
    return open_gradebook(spark, source).fact_table().where(F.col("note") >= pass_mark)


def passes_per_subject(spark: SparkSession, source: FactSource) -> DataFrame:
    """Count the passing facts in each subject that has non-null grades."""
    subject_totals = (
        open_gradebook(spark, source)
        .marked()
        .groupBy("id_matiere")
        .agg(*grade_total_aggs())
    )
    return subject_totals.select("id_matiere", "nb_reussites")


def pass_rate_per_student(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute each student's pass rate as a percentage of their facts with a non-null grade."""
    return (
        open_gradebook(spark, source)
        .per_student(grade_total_aggs())
        .select("id_etudiant", pass_rate())
    )


def means_before_rounding(spark: SparkSession, source: FactSource) -> DataFrame:
    """Return each student's mean before and after rounding, to check cases near a threshold."""
    unrounded_mean = (F.col("total_cents") / (F.col("nb_notes") * 100)).alias(
        "unrounded"
    )
    student_totals = open_gradebook(spark, source).per_student(grade_total_aggs())
    return student_totals.select("id_etudiant", unrounded_mean, mean_grade())


def _load_grades_with_date_parts(spark: SparkSession, source: Source) -> DataFrame:
    grades = open_school(spark, source)["note"]
    return grades.withColumns(calendar_parts(F.col("date_evaluation")))
