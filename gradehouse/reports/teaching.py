"""Reports on teacher workload and curriculum coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.joins import lookup
from gradehouse.operators.staging import stage, stage_unless_small
from gradehouse.sources.school import Source, open_school


def teacher_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each teacher's subject count, credits, class load and marking load.

    Grades have no teacher id, so a subject's classes and grades are split evenly among its teachers.
    """
    school = open_school(spark, source)
    teachers = school["professeur"].select("id_professeur")
    assignments = school["enseigner"].distinct()
    assignments = lookup(
        assignments,
        school["matiere"],
        "id_matiere",
        "left_semi",
        spread_by="id_professeur",
    )
    assignments = stage_unless_small(
        assignments.join(teachers, "id_professeur", "left_semi")
    )

    def count_by_subject(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("id_matiere").agg(F.count("*").alias(count_col))

    subject_shares = (
        count_by_subject(assignments, "teachers")
        .join(school["matiere"], "id_matiere")
        .join(
            count_by_subject(school["concerner"].dropna().distinct(), "classes"),
            "id_matiere",
            "left",
        )
        .join(count_by_subject(school["note"], "grades"), "id_matiere", "left")
        .select(
            "id_matiere",
            "coefficient",
            (F.col("classes") / F.col("teachers")).alias("class_share"),
            (F.col("grades") / F.col("teachers")).alias("marking_share"),
        )
    )
    workloads = (
        lookup(
            assignments, stage(subject_shares), "id_matiere", spread_by="id_professeur"
        )
        .groupBy("id_professeur")
        .agg(
            F.count("*").alias("nb_matieres"),
            F.sum("coefficient").alias("credits"),
            F.sum("class_share").alias("class_load"),
            F.sum("marking_share").alias("marking_load"),
        )
    )
    return teachers.join(workloads, "id_professeur", "left").fillna(0)


def curriculum_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find students with no non-null grade in a subject that their class takes.

    ``blank_rows`` distinguishes grades entered with a null value from grades never entered.
    """
    school = open_school(spark, source)
    key_cols = ["id_etudiant", "id_matiere"]
    students = school["etudiant"].select("id_etudiant", "id_classe")
    curriculum = stage_unless_small(school["concerner"].dropna().distinct())
    student_subjects = lookup(
        students, curriculum, "id_classe", spread_by="id_etudiant"
    )
    grades = (
        school["note"]
        .dropna(subset=key_cols)
        .select(*key_cols, F.isnull("valeur").alias("blank"))
    )
    return (
        student_subjects.unionByName(grades, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max("id_classe").alias("id_classe"),
            F.count_if("blank").alias("blank_rows"),
            F.count_if(~F.col("blank")).alias("marks"),
        )
        .where(F.isnotnull("id_classe") & (F.col("marks") == 0))
        .drop("marks")
    )
