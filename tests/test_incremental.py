"""Tests that incremental jobs are idempotent, recover from failures and apply new journal entries."""

from datetime import date
from pathlib import Path

import pytest

from gradehouse.jobs import backfill, catch_up, incremental, publishing, quarantine
from gradehouse.jobs.refresh import fact_and_indicator_load
from gradehouse.jobs.verification import warehouse_audit
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.conditions import FailingWarehouse
from tests.queries import EXPECTED_SQL
from tests.schools import WORKED_EXAMPLE, build_edge_case_tables, write_school

FINAL_TABLE_BY_JOB = {
    incremental.grade_changes_merge: "note",
    incremental.incremental_fact_load: "fait_notes",
    incremental.incremental_student_indicators: "agg_moyenne_par_etudiant",
    incremental.dim_student_incremental: "dim_etudiant",
    publishing.document_upsert: "documents_etudiants",
    quarantine.grade_sheet_import: "ligne_rejetee",
}
FEEDS = ("note_journal", "etudiant_journal", "etudiant_json", "note_texte")


@pytest.mark.parametrize("job", FINAL_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_job_is_idempotent_after_failure(spark, odd_school, warehouse, tmp_path, job):
    empty_feeds_school = write_school(
        tmp_path / "quiet", **build_edge_case_tables() | dict.fromkeys(FEEDS, [])
    )
    job(spark, empty_feeds_school, warehouse)
    for committed in (False, True):
        with pytest.raises(RuntimeError, match="on purpose"):
            job(
                spark,
                odd_school,
                FailingWarehouse(warehouse, FINAL_TABLE_BY_JOB[job], committed),
            )

    stored_df = job(spark, odd_school, warehouse).drop("outcome")
    assert_rows_equal(
        stored_df,
        collect_sorted_rows(
            run_sql(odd_school, EXPECTED_SQL[job]).select(stored_df.columns)
        ),
    )


def test_already_applied_journal_triggers_no_writes(spark, odd_school, warehouse):
    def run_jobs_and_list_files():
        incremental.grade_changes_merge(spark, odd_school, warehouse)
        incremental.incremental_fact_load(spark, odd_school, warehouse)
        incremental.incremental_student_indicators(spark, odd_school, warehouse)
        incremental.dim_student_incremental(spark, odd_school, warehouse)
        return set(Path(warehouse.root).rglob("*"))

    assert run_jobs_and_list_files() == run_jobs_and_list_files()

    job = incremental.incremental_fact_load
    fact_and_indicator_load(spark, odd_school, warehouse)
    assert_matches_sql(job(spark, odd_school, warehouse), odd_school, EXPECTED_SQL[job])


def test_grade_and_student_changes_apply_once_quality_gate_passes(
    spark, warehouse, tmp_path
):
    job = catch_up.incremental_warehouse_refresh
    null_grade_journal = [
        (1, "2026-09-01", "U", 1, "oral", "2026-09-01", None, "E1", 1)
    ]
    corrected_journal = [
        *null_grade_journal,
        (2, "2026-09-02", "U", 1, "oral", "2026-09-01", "14.00", "E9", 1),
    ]
    student_changes = [
        (1, "2026-09-01", "E2", "N2", "P2", None, "F", None),
        (2, "2026-09-01", "E3", "N3", "P3", None, "F", 2),
        (3, "2026-09-01", "E9", "N9", "P9", None, "F", 1),
    ]
    for journal, status in (
        (null_grade_journal, "ANOMALIE"),
        (corrected_journal, "OK"),
    ):
        feeds = {"note_journal": journal, "etudiant_journal": student_changes}
        school = write_school(tmp_path / status, **WORKED_EXAMPLE | feeds)
        if status == "OK":
            with pytest.raises(RuntimeError, match="on purpose"):
                job(
                    spark,
                    school,
                    FailingWarehouse(warehouse, "agg_moyenne_par_etudiant"),
                )
        assert_matches_sql(job(spark, school, warehouse), school, EXPECTED_SQL[job])
        assert warehouse.read("qc_report").first().statut == status
    assert warehouse_audit(spark, warehouse).where("violations > 0").isEmpty()

    versions = set(Path(warehouse.root).glob("*/*"))
    job(spark, school, warehouse)
    new_versions = set(Path(warehouse.root).glob("*/*")) - versions
    assert [version.parent.name for version in new_versions] == ["qc_report"]


def test_backfill_overwrites_only_its_date_range(spark, odd_school, warehouse):
    job = backfill.daily_indicator_backfill
    initial_count = job(spark, odd_school, warehouse, last_day=date(2026, 9, 2)).count()
    job(spark, odd_school, warehouse, first_day=date(2026, 9, 2))
    history_df = warehouse.read(backfill.SUBJECT_HISTORY)
    assert 0 < initial_count < history_df.count()
    assert_matches_sql(history_df, odd_school, EXPECTED_SQL[job])


def test_surrogate_keys_are_stable_across_incremental_loads(
    spark, odd_school, warehouse, tmp_path
):
    tables = build_edge_case_tables()
    partial_journals = {
        "note_journal": tables["note_journal"][7:],
        "etudiant_journal": tables["etudiant_journal"][:-1],
    }
    keys_by_run = []
    for school in (
        write_school(tmp_path / "earlier", **tables | partial_journals),
        odd_school,
    ):
        incremental.incremental_fact_load(spark, school, warehouse)
        incremental.dim_student_incremental(spark, school, warehouse)
        dimensions = ("dim_temps", "dim_type_evaluation", "dim_etudiant")
        keys_by_run.append(
            [
                {row[:2] for row in collect_sorted_rows(warehouse.read(table))}
                for table in dimensions
            ]
        )
    for before, after in zip(*keys_by_run):
        assert before < after
        assert sorted(key for key, _ in after) == list(range(1, len(after) + 1))


def test_grade_reassigned_twice_is_removed_from_both_previous_students(
    spark, warehouse, tmp_path
):
    job = incremental.incremental_student_indicators
    reassignments = [
        (1, "2026-09-01", "U", 1, "devoir", "2025-06-30", "10.00", "E4", 1),
        (2, "2026-09-02", "U", 1, "devoir", "2025-06-30", "10.00", "E2", 1),
    ]
    for num_changes in (1, 2):
        tables = build_edge_case_tables() | {
            "note_journal": reassignments[:num_changes]
        }
        school = write_school(tmp_path / str(num_changes), **tables)
        assert_matches_sql(job(spark, school, warehouse), school, EXPECTED_SQL[job])


def test_clean_and_quarantined_grades_reconcile_with_source(
    spark, odd_school, worked_school, warehouse
):
    quarantine.grade_quarantine(spark, worked_school, warehouse)
    quarantine.grade_quarantine(spark, odd_school, warehouse)
    quarantined_df = warehouse.read(quarantine.QUARANTINED_GRADES).drop(
        "reasons", "dropped"
    )
    clean_df = warehouse.read(quarantine.CLEAN_GRADES)
    assert_matches_sql(quarantined_df.union(clean_df), odd_school, "FROM note")


def test_rejected_lines_are_stored_unchanged(spark, odd_school, warehouse):
    quarantine.grade_sheet_import(spark, odd_school, warehouse)
    import_status_sql = EXPECTED_SQL[quarantine.grade_sheet_import]
    rejected_sql = f"""
    SELECT t.*, reason FROM note_texte t JOIN ({import_status_sql}) USING (id_ligne)
    WHERE status = 'rejected'
    """
    assert_matches_sql(
        warehouse.read(quarantine.REJECTED_LINES), odd_school, rejected_sql
    )
    imported_df = warehouse.read(quarantine.IMPORTED_GRADES).select(
        "id_fait", "id_matiere", "note"
    )
    assert_rows_equal(imported_df, [(7, -1, None), (9, 1, 0.0), (2**63 - 1, 1, 20.0)])


def test_student_update_rewrites_facts_only_when_class_changes(
    spark, warehouse, tmp_path
):
    job = catch_up.incremental_warehouse_refresh
    student_changes = [
        (1, "2026-09-01", "E1", "Renamed", "P1", None, "M", 1),
        (2, "2026-09-02", "E1", "Renamed", "P1", None, "M", 2),
    ]
    for num_changes in (1, 2):
        feeds = {"etudiant_journal": student_changes[:num_changes]}
        school = write_school(tmp_path / str(num_changes), **WORKED_EXAMPLE | feeds)
        assert_matches_sql(job(spark, school, warehouse), school, EXPECTED_SQL[job])
        assert len(list(Path(warehouse.root, "fait_notes").iterdir())) == num_changes
