"""Daily incremental refresh that applies the grade and student journals to the star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.jobs.gate import check_quality_gate, publish_report
from gradehouse.jobs.incremental import (
    prefilter_current_grades,
    get_affected_students,
    update_facts,
    update_students,
)
from gradehouse.jobs.keys import ensure_surrogate_keys, extend_surrogate_keys
from gradehouse.jobs.ledger import unapplied
from gradehouse.jobs.refresh import OUTPUT_TABLES, warehouse_refresh
from gradehouse.operators.changes import DELETED_COL, apply_changes, get_latest_records
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.picking import (
    filter_by_keys,
    exclude_by_keys,
    prefilter_by_bitmap,
)
from gradehouse.operators.staging import stage
from gradehouse.plans.facts import FACT_COLUMNS, FACT_TABLE
from gradehouse.plans.gradebook import StoredGradebook
from gradehouse.plans.indicators import (
    STUDENT_INDICATORS,
    SUBJECT_INDICATORS,
    IndicatorTable,
)
from gradehouse.plans.journals import apply_grade_changes, get_net_grade_changes
from gradehouse.plans.quality import DEFAULT_THRESHOLD, count_missing_grades
from gradehouse.sinks.warehouse import Target, Warehouse, open_warehouse
from gradehouse.sources.schemas import JOURNAL_ORDER
from gradehouse.sources.school import School, Source, open_school


def incremental_warehouse_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh the warehouse incrementally from the grade and student journals.

    Dimensions and the quality report are always updated. Facts and indicators are updated only if
    the quality gate passes; blocked changes are applied by the next passing run.

    If any output table is missing, a full refresh runs first, regardless of data quality. Surrogate
    keys are stable and no change is written twice. When a student changes class, their facts are
    reassigned to the new class.

    Returns each stored fact with the stored means of its student and its subject.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    if not all(table in warehouse for table in OUTPUT_TABLES):
        warehouse_refresh(spark, school, warehouse, threshold=1, run_time=run_time)
    ensure_surrogate_keys(school, warehouse)

    grade_changes = stage(get_net_grade_changes(school["note_journal"]))
    update_students(school, warehouse)
    extend_surrogate_keys(warehouse, grade_changes.where(~F.col(DELETED_COL)))
    publish_report(
        warehouse,
        count_missing_grades(apply_grade_changes(school, grade_changes)),
        threshold,
        run_time,
    )
    gate_passed, _ = check_quality_gate(warehouse)
    if gate_passed:
        _load_changes(school, warehouse, grade_changes)
    return _read_facts_with_means(warehouse)


def _load_changes(
    school: School, warehouse: Warehouse, grade_changes: DataFrame
) -> None:
    student_changes = get_latest_records(
        school["etudiant_journal"], ["id_etudiant"], JOURNAL_ORDER
    )
    student_changes = stage(student_changes).withColumn(DELETED_COL, F.lit(False))
    with (
        unapplied(
            warehouse, FACT_TABLE, grade_changes, of="refresh_note_journal"
        ) as pending_grades,
        unapplied(
            warehouse, FACT_TABLE, student_changes, of="refresh_etudiant_journal"
        ) as pending_students,
    ):
        if pending_grades.isEmpty() and pending_students.isEmpty():
            return
        stale_students = stage(
            _find_students_with_stale_class(school, warehouse, pending_students)
        )
        grades_to_reload = prefilter_current_grades(school, stale_students).withColumn(
            DELETED_COL, F.lit(False)
        )
        grades_to_reload = exclude_by_keys(grades_to_reload, pending_grades, "id_note")
        grades_to_reload = filter_by_keys(
            grades_to_reload, stale_students, "id_etudiant", spread_by="id_note"
        )
        grades = stage(
            grades_to_reload.unionByName(
                pending_grades.select(*grades_to_reload.columns)
            )
        )
        students = apply_changes(school["etudiant"], student_changes, "id_etudiant")
        students = stage(filter_by_keys(students, grades, "id_etudiant"))
        update_facts(school.replacing(etudiant=students), warehouse, grades)

        affected_students = get_affected_students(school, pending_grades).union(
            pending_students.select("id_etudiant")
        )
        affected_students, facts = stage(
            affected_students.distinct().toDF(STUDENT_INDICATORS.key)
        ), warehouse.read(FACT_TABLE)
        # Aggregate the facts before joining to the affected students, so only totals are shuffled.
        candidate_indicators = STUDENT_INDICATORS.of(
            prefilter_by_bitmap(
                facts, affected_students, STUDENT_INDICATORS.key, "left_semi"
            )
        )
        updated_indicators = filter_by_keys(
            stage(candidate_indicators), affected_students, STUDENT_INDICATORS.key
        )
        warehouse.upsert(
            STUDENT_INDICATORS.table,
            updated_indicators,
            STUDENT_INDICATORS.key,
            among=affected_students,
        )
        # Daily changes affect most subjects; rebuilding this small table takes one scan, no join.
        warehouse.replace(SUBJECT_INDICATORS.table, SUBJECT_INDICATORS.of(facts))


def _find_students_with_stale_class(
    school: School, warehouse: Warehouse, student_changes: DataFrame
) -> DataFrame:
    """Return changed students, unless their latest class exists and all their facts refer to it."""
    facts = warehouse.read(FACT_TABLE).withColumnsRenamed(FACT_COLUMNS)
    class_assignments = (
        prefilter_by_bitmap(facts, student_changes, "id_etudiant", "left_semi")
        .groupBy("id_etudiant")
        .agg(
            F.min("id_classe").alias("id_classe"),
            F.max("id_classe").alias("last_class"),
        )
        .where(F.col("id_classe") == F.col("last_class"))
    )
    valid_class_ids = school["classe"].select("id_classe")
    class_assignments = lookup(
        class_assignments,
        valid_class_ids,
        "id_classe",
        "left_semi",
        spread_by="id_etudiant",
        probe=student_changes,
    )
    return even_join(
        student_changes, class_assignments, ["id_etudiant", "id_classe"], "left_anti"
    ).select("id_etudiant")


def _read_facts_with_means(warehouse: Warehouse) -> DataFrame:
    gradebook = StoredGradebook(warehouse)
    stored_facts = gradebook.unjoined()

    def join_mean(
        facts: DataFrame, indicators: IndicatorTable, join_key: str, output_col: str
    ) -> DataFrame:
        means = (
            warehouse.read(indicators.table)
            .select(indicators.key, "moyenne")
            .toDF(join_key, output_col)
        )
        return lookup(
            facts, means, join_key, "left", spread_by="id_note", probe=stored_facts
        )

    # Join the student means first, while the facts are still narrow and bucketed by student.
    facts = warehouse.read_in_buckets(FACT_TABLE).withColumnsRenamed(FACT_COLUMNS)
    facts = gradebook.described(
        join_mean(facts, STUDENT_INDICATORS, "id_etudiant", "student_mean")
    )
    return join_mean(facts, SUBJECT_INDICATORS, "id_matiere", "subject_mean").select(
        F.col("id_note").alias("id_fait"),
        *(
            "note",
            "date_evaluation",
            "type_evaluation",
            "id_etudiant",
            "id_matiere",
            "id_classe",
        ),
        *("student_mean", "subject_mean"),
    )
