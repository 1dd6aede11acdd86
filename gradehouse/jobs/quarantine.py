"""Jobs that quarantine invalid input with a reason, instead of silently dropping it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.grades import is_valid_grade
from gradehouse.jobs.loading import run_concurrently
from gradehouse.operators.changes import get_latest_records
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.staging import stage
from gradehouse.plans.facts import join_to_grades
from gradehouse.plans.feeds import cast_sheet_lines, with_rejection_reason
from gradehouse.sinks.warehouse import Target, open_warehouse
from gradehouse.sources.school import School, Source, open_school

CLEAN_GRADES = "note_valide"
QUARANTINED_GRADES = "note_quarantaine"
IMPORTED_GRADES = "note_importee"
REJECTED_LINES = "ligne_rejetee"


def with_quarantine_reasons(school: School) -> DataFrame:
    """Return every grade with its quarantine ``reasons``, if any, and whether the load drops it."""
    grades = school["note"]
    classes = school["classe"].select("id_classe", F.lit(True).alias("class_known"))
    students = school["etudiant"].select("id_etudiant", "id_classe")
    students = lookup(students, classes, "id_classe", "left", spread_by="id_etudiant")
    students = stage(
        students.select("id_etudiant", F.isnotnull("class_known").alias("enrolled"))
    )
    subjects = school["matiere"].select(
        "id_matiere", F.lit(True).alias("subject_known")
    )

    joined_df = grades
    for lookup_df, join_key in ((subjects, "id_matiere"), (students, "id_etudiant")):
        joined_df = join_to_grades(school, joined_df, lookup_df, join_key, "left")
    drop_reasons = [
        F.when(F.isnull("date_evaluation"), "no_date"),
        F.when(F.isnull("type_evaluation"), "no_type"),
        F.when(F.isnull("subject_known"), "unknown_subject"),
        F.when(F.isnull("enrolled"), "unknown_student"),
        F.when(~F.col("enrolled"), "unknown_class"),
    ]
    out_of_range_reason = F.when(~is_valid_grade(F.col("valeur")), "out_of_range")
    return joined_df.select(
        *grades.columns,
        F.concat_ws(",", *drop_reasons, out_of_range_reason).alias("reasons"),
        F.coalesce(*drop_reasons).isNotNull().alias("dropped"),
    )


def grade_quarantine(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split grades into a clean table and a quarantine table that lists each row's failed checks.

    A null grade is valid. An out-of-range grade is quarantined, but the fact load still keeps it.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        QUARANTINED_GRADES,
        with_quarantine_reasons(school).where(F.col("reasons") != ""),
    )
    quarantined_grades = warehouse.read(QUARANTINED_GRADES)
    clean_grades = even_join(
        school["note"], quarantined_grades.select("id_note"), "id_note", "left_anti"
    )
    warehouse.replace(CLEAN_GRADES, clean_grades)
    return quarantined_grades.select("id_note", "reasons", "dropped")


def grade_sheet_import(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Import grade sheets: store the latest valid line per grade, and quarantine invalid lines.

    Returns every line with a status of ``loaded``, ``superseded`` or ``rejected``.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    lines = with_rejection_reason(school["note_texte"])
    valid_lines = lines.where(F.isnull("reason"))
    outputs = {
        IMPORTED_GRADES: get_latest_records(
            cast_sheet_lines(valid_lines), ["id_fait"], ["id_ligne"]
        ),
        REJECTED_LINES: lines.where(F.isnotnull("reason")),
    }
    run_concurrently(
        spark, lambda table: warehouse.replace(table, outputs[table]), outputs
    )

    loaded_lines = warehouse.read(IMPORTED_GRADES).select("id_ligne", "id_fait", "note")
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.isnotnull("id_fait"), "loaded")
        .otherwise("superseded")
    )
    import_results = even_join(lines, loaded_lines, "id_ligne", "left")
    return import_results.select("id_ligne", status.alias("status"), "reason", "note")
