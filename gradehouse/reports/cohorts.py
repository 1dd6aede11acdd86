"""Cohort reports: results by class, track, level and demographic group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradehouse.functions.dates import age_on, calendar_parts
from gradehouse.functions.grades import (
    AT_RISK_THRESHOLD,
    mean_cents,
    mean_grade,
    merge_grade_totals,
    pass_rate,
    grade_total_aggs,
)
from gradehouse.operators.histograms import build_histogram, nearest_rank_percentile
from gradehouse.plans.gradebook import FactSource, open_gradebook
from gradehouse.sources.school import Source, open_school

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14


def class_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Compute enrolment, mean, pass rate and at-risk count per class, including empty classes."""
    school = open_school(spark, source)
    classes = school["classe"]
    class_sizes = (
        school["etudiant"].groupBy("id_classe").agg(F.count("*").alias("enrolled"))
    )
    at_risk_count = F.count_if(mean_cents() < AT_RISK_THRESHOLD * 100).alias("at_risk")
    student_totals = open_gradebook(spark, school).per_student(grade_total_aggs())
    return (
        classes.join(class_sizes, "id_classe", "left")
        .join(
            student_totals.groupBy("id_classe").agg(
                *merge_grade_totals(), at_risk_count
            ),
            "id_classe",
            "left",
        )
        .fillna(0, ["enrolled", "nb_notes", "at_risk"])
        .select(
            *classes.columns,
            "enrolled",
            "nb_notes",
            mean_grade(),
            pass_rate(),
            "at_risk",
        )
    )


def track_level_cube(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute means, pass rates and student counts by track, level and year, with all subtotals.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up columns: 4 for track, 2 for level
    and 1 for year.
    """
    gradebook = open_gradebook(spark, source)
    student_year_totals = gradebook.per_student(
        grade_total_aggs(), [F.year("date_evaluation").alias("annee")]
    )
    # A student has one class but several years. When rolling up years, count only the first one,
    # which turns the distinct student count into a plain sum.
    is_first_year = F.col("annee") == F.min("annee").over(
        Window.partitionBy("id_etudiant")
    )
    class_year_totals = (
        student_year_totals.withColumn("first_year", is_first_year)
        .groupBy("id_classe", "annee")
        .agg(
            *merge_grade_totals(),
            F.count("*").alias("present"),
            F.count_if("first_year").alias("new"),
        )
    )
    student_count = F.when(F.grouping("annee") == 1, F.sum("new")).otherwise(
        F.sum("present")
    )
    cube_columns = ["filiere", "niveau", "annee"]
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return (
        class_year_totals.join(gradebook.classes(), "id_classe")
        .cube(*cube_columns)
        .agg(grouping_id, *merge_grade_totals(), student_count.alias("students"))
        .select(
            "rolled_up",
            *cube_columns,
            "nb_notes",
            mean_grade(),
            pass_rate(),
            "students",
        )
    )


def demographic_indicators(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute means, pass rates and student counts by sex and age on the assessment date."""
    facts = open_gradebook(spark, source).marked("sexe", "date_naissance")
    age = age_on(F.col("date_evaluation"), F.col("date_naissance"))
    return (
        facts.groupBy("id_etudiant", "sexe", age.alias("age"))
        .agg(*grade_total_aggs())
        .groupBy("sexe", "age")
        .agg(*merge_grade_totals(), F.count("*").alias("students"))
        .select("sexe", "age", "nb_notes", mean_grade(), pass_rate(), "students")
    )


def track_grade_percentiles(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute the 10th, 50th and 90th grade percentiles per track and half-year.

    Histograms are mergeable like quantile sketches, but cheaper to build and free of rank error.
    """
    group_columns = ["filiere", "annee", "semestre"]
    facts = open_gradebook(spark, source).marked("filiere")
    facts = facts.withColumns(calendar_parts(F.col("date_evaluation")))
    percentiles = (
        nearest_rank_percentile(pct).alias(f"p{pct}") for pct in (10, 50, 90)
    )
    histogram = build_histogram(facts, group_columns, F.col("note"))
    return histogram.groupBy(*group_columns).agg(
        F.max("total").alias("nb_notes"), *percentiles
    )


def approx_distinct_students(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct students assessed per subject and year, with all subtotals.

    Subtotal rows have a null subject or year. They merge HyperLogLog sketches, so each student is
    counted once without shuffling student ids.
    """
    grades = open_school(spark, source)["note"]
    grades = grades.dropna(subset=["id_etudiant", "id_matiere", "date_evaluation"])
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id_etudiant"), SKETCH_BITS)
    return (
        grades.groupBy("id_matiere", F.year("date_evaluation").alias("annee"))
        .agg(F.count("*").alias("nb_rows"), sketch.alias("sketch"))
        .cube("id_matiere", "annee")
        .agg(
            F.sum("nb_rows").alias("nb_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
        )
    )
