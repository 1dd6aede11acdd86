"""Incremental loads that update warehouse tables from the change journals.

A journal contains all changes made since the source snapshot. Each job runs an initial load if
its target table does not exist, then writes only the changes that have not been applied yet.
Applying a change is idempotent, so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.jobs.keys import (
    ensure_surrogate_keys,
    extend_surrogate_keys,
    get_next_surrogate_key,
    replace_facts,
)
from gradehouse.jobs.ledger import unapplied
from gradehouse.jobs.loading import load_dimensions, reload_table
from gradehouse.operators.changes import DELETED_COL, apply_changes, get_latest_records
from gradehouse.operators.joins import even_join
from gradehouse.operators.picking import filter_by_keys, prefilter_by_bitmap
from gradehouse.operators.staging import stage
from gradehouse.plans.dimensions import STUDENT_DIM_TABLE, build_student_members
from gradehouse.plans.facts import FACT_TABLE, fact_table
from gradehouse.plans.indicators import STUDENT_INDICATORS, student_indicators
from gradehouse.plans.journals import (
    get_net_grade_changes,
    filter_to_changed_grades,
    build_student_versions,
)
from gradehouse.sinks.warehouse import Target, Warehouse, open_warehouse
from gradehouse.sources.schemas import JOURNAL_ORDER, STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import School, Source, open_school

GRADES = "note"
STUDENT_HISTORY = "dim_etudiant_historique"


def upsert_with_outcome(
    warehouse: Warehouse,
    table: str,
    upserts: DataFrame,
    key: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Upsert and return the table with each row labelled ``kept``, ``replaced`` or ``inserted``."""
    existing_keys = warehouse.read(table).select(key)
    if not (upserts if among is None else among).isEmpty():
        warehouse.upsert(table, upserts, key, among)
    # Join only the changed keys, so a small change set does not shuffle the table.
    changed_keys = upserts.select(key)
    replaced_keys = filter_by_keys(existing_keys, changed_keys, key).withColumn(
        "outcome", F.lit("replaced")
    )
    outcomes = stage(
        changed_keys.join(replaced_keys, key, "left").fillna({"outcome": "inserted"})
    )
    return even_join(warehouse.read(table), outcomes, key, "left").fillna(
        {"outcome": "kept"}
    )


def grade_changes_merge(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge the journal's inserts, updates and deletes into the stored grades table.

    An update with no matching grade is inserted, and a delete with no matching grade is a no-op.
    ``outcome`` records this run's merge action for each grade.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    if GRADES not in warehouse:
        warehouse.replace(GRADES, school["note"])
    changes = get_net_grade_changes(school["note_journal"])
    with unapplied(warehouse, GRADES, changes, of="note_journal") as pending:
        upserts = pending.where(~F.col(DELETED_COL))
        return upsert_with_outcome(warehouse, GRADES, upserts, "id_note", among=pending)


def incremental_fact_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Update the fact table from the grade journal, preserving existing surrogate keys.

    A fact is removed if its grade is deleted, or changed so that it no longer qualifies.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    ensure_surrogate_keys(school, warehouse)
    if FACT_TABLE not in warehouse:
        replace_facts(school, warehouse)
    changes = get_net_grade_changes(school["note_journal"])
    with unapplied(warehouse, FACT_TABLE, changes, of="note_journal") as pending:
        update_facts(school, warehouse, pending)
    return warehouse.read(FACT_TABLE)


def update_facts(school: School, warehouse: Warehouse, changes: DataFrame) -> None:
    """Insert, update or delete facts from ``changes``: one row per grade, with a delete flag."""
    if changes.isEmpty():
        return
    upserts = changes.where(~F.col(DELETED_COL))
    facts = fact_table(
        school.replacing(note=upserts), extend_surrogate_keys(warehouse, upserts)
    )
    warehouse.upsert(
        FACT_TABLE,
        facts,
        "id_fait",
        among=changes.withColumnRenamed("id_note", "id_fait"),
    )


def get_affected_students(school: School, changes: DataFrame) -> DataFrame:
    """Return the distinct student ids referenced by any version of the changed grades."""
    grade_versions = school["note"].unionByName(
        school["note_journal"], allowMissingColumns=True
    )
    return (
        filter_to_changed_grades(grade_versions, changes)
        .select("id_etudiant")
        .dropna()
        .distinct()
    )


def prefilter_current_grades(school: School, students: DataFrame) -> DataFrame:
    """Return the students' grades after applying the journal, possibly with a few false positives.

    Bitmap prefiltering avoids shuffling unaffected grades.
    """
    journal = school["note_journal"]
    base_grades = stage(
        prefilter_by_bitmap(school["note"], students, "id_etudiant", "left_semi")
    )
    journal_entries = prefilter_by_bitmap(journal, students, "id_etudiant", "left_semi")
    candidate_grade_ids = base_grades.select("id_note").union(
        journal_entries.select("id_note")
    )
    changes = get_net_grade_changes(
        prefilter_by_bitmap(journal, candidate_grade_ids, "id_note", "left_semi")
    )
    return apply_changes(base_grades, stage(changes), "id_note")


def incremental_student_indicators(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Update the stored indicators of the students affected by the grade journal.

    A reassigned grade affects both its old and new student. The indicator row of a student with no
    remaining grades is deleted.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    if STUDENT_INDICATORS.table not in warehouse:
        warehouse.replace(STUDENT_INDICATORS.table, student_indicators(spark, school))

    journal = school["note_journal"]
    latest_changes = get_latest_records(
        journal.select("id_note", *JOURNAL_ORDER), ["id_note"], JOURNAL_ORDER
    )
    with unapplied(
        warehouse, STUDENT_INDICATORS.table, latest_changes, of="note_journal"
    ) as pending:
        if not pending.isEmpty():
            affected_students = stage(get_affected_students(school, pending))
            # Min and max are not invertible aggregates, so reread all of these students' grades.
            school_subset = school.replacing(
                note=prefilter_current_grades(school, affected_students),
                etudiant=stage(
                    filter_by_keys(school["etudiant"], affected_students, "id_etudiant")
                ),
            )
            updated_indicators = student_indicators(spark, school_subset)
            affected_keys = affected_students.toDF(STUDENT_INDICATORS.key)
            warehouse.upsert(
                STUDENT_INDICATORS.table,
                updated_indicators,
                STUDENT_INDICATORS.key,
                affected_keys,
            )
    return warehouse.read(STUDENT_INDICATORS.table)


def dim_student_incremental(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Update the student dimension in place (SCD Type 1), preserving existing surrogate keys.

    New students get the next keys in sequence. ``is_new`` flags students found only in the journal.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    if STUDENT_DIM_TABLE not in warehouse:
        load_dimensions(school, warehouse, [STUDENT_DIM_TABLE])
    update_students(school, warehouse)
    source_students = school["etudiant"].select(
        "id_etudiant", F.lit(False).alias("is_new")
    )
    student_dim = warehouse.read(STUDENT_DIM_TABLE)
    flagged_students = student_dim.join(source_students, "id_etudiant", "left").fillna(
        {"is_new": True}
    )
    return flagged_students.select(*student_dim.columns, "is_new")


def update_students(school: School, warehouse: Warehouse) -> None:
    """Upsert each student's latest journal record into the dimension, unless already applied."""
    latest_changes = get_latest_records(
        school["etudiant_journal"], ["id_etudiant"], JOURNAL_ORDER
    )
    with unapplied(
        warehouse, STUDENT_DIM_TABLE, latest_changes, of="etudiant_journal"
    ) as pending:
        if pending.isEmpty():
            return
        key_mapping = warehouse.read(STUDENT_DIM_TABLE).select(
            "id_etudiant", "id_DimEtudiant"
        )
        upserts = pending.select("id_etudiant", *STUDENT_DETAIL_COLUMNS)
        upserts = stage(
            upserts.join(
                filter_by_keys(key_mapping, upserts, "id_etudiant"),
                "id_etudiant",
                "left",
            )
        )
        has_surrogate_key = F.col("id_DimEtudiant").isNotNull()
        new_students = build_student_members(
            upserts.where(~has_surrogate_key),
            get_next_surrogate_key(key_mapping, "id_DimEtudiant"),
        )
        warehouse.upsert(
            STUDENT_DIM_TABLE,
            upserts.where(has_surrogate_key).unionByName(new_students),
            "id_etudiant",
        )


def dim_student_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reload the SCD Type 2 student dimension, storing each version with its validity period."""
    warehouse = open_warehouse(spark, target)
    reload_table(
        warehouse, STUDENT_HISTORY, build_student_versions(open_school(spark, source))
    )
    return warehouse.read(STUDENT_HISTORY)
