"""Test that streaming results match batch results regardless of batching, ordering or restarts."""

import os
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from gradehouse.jobs.refresh import warehouse_refresh
from gradehouse.plans.facts_sql import FACTS_CTE
from gradehouse.streaming import grades, journal
from gradehouse.streaming.running import Pace
from tests.comparing import assert_matches_sql
from tests.conditions import FailingWarehouse
from tests.queries import EXPECTED_SQL
from tests.schools import build_edge_case_tables, write_school, write_table

# Map each job to its source table and the tables it writes per micro-batch.
STREAMING_JOB_TABLES = {
    grades.stream_subject_indicators: (
        "note",
        [grades.SUBJECT_TOTALS_TABLE, "agg_moyenne_par_matiere"],
    ),
    journal.stream_quality_monitor: (
        "note_journal",
        [journal.COUNTED_CHANGES_TABLE, journal.DAILY_REPORTS_TABLE],
    ),
    journal.stream_grade_upsert: ("note_journal", [journal.LATEST_CHANGES_TABLE]),
    journal.stream_students_at_risk: (
        "note_journal",
        [
            journal.AT_RISK_TABLE,
            journal.STUDENT_TOTALS_TABLE,
            journal.APPLIED_CHANGES_TABLE,
        ],
    ),
}

# Insert a failing grade for a student with no other grades, then reassign it in a later batch.
GRADE_CHANGE_EVENTS = [
    (20, "2026-09-08", "I", 500, "devoir", "2026-09-08", "1.00", "lone", 1),
    (21, "2026-09-09", "U", 500, "devoir", "2026-09-08", "1.00", "e1", 1),
]


def build_feed_batches(source_table):
    """Return three batches. Journal rows are newest first, and their first batch is redelivered."""
    rows = build_edge_case_tables()[source_table][::-1]
    if source_table == "note":
        return [rows[0::3], rows[1::3], rows[2::3]]
    first_batch = [*rows[0::3], GRADE_CHANGE_EVENTS[0]]
    return [
        first_batch,
        [*rows[1::3], GRADE_CHANGE_EVENTS[1]],
        [*rows[2::3], *first_batch],
    ]


def run_with_crashes(spark, job, source_table, output_tables, base_dir, warehouse):
    """Run the job file by file, failing the first batch pre-commit and the second post-commit."""
    input_data = build_edge_case_tables() | {source_table: None}
    input_data["etudiant"].append(("lone", None, None, None, None, 1))
    school = write_school(base_dir, **input_data)
    failure_points = [
        [(output_tables[-1], False)],
        [(table, True) for table in output_tables],
        [],
    ]
    for batch_id, rows in enumerate(build_feed_batches(source_table)):
        write_table(
            school / f"{source_table}.parquet" / f"{batch_id}.parquet",
            source_table,
            rows,
        )
        for table, after_commit in failure_points[batch_id]:
            with pytest.raises(StreamingQueryException, match="on purpose"):
                job(spark, school, FailingWarehouse(warehouse, table, after_commit))
        result_df = job(spark, school, warehouse, Pace(files_per_batch=1))
    return school, result_df


@pytest.mark.parametrize("job", STREAMING_JOB_TABLES, ids=lambda job: job.__name__)
def test_stream_handles_duplicates_reordering_and_crashes(
    spark, warehouse, tmp_path, job
):
    school, result_df = run_with_crashes(
        spark, job, *STREAMING_JOB_TABLES[job], tmp_path / "school", warehouse
    )
    assert_matches_sql(result_df, school, EXPECTED_SQL[job])


def assert_each_fact_stored_once(warehouse, school):
    actual_df = warehouse.sql("""
        SELECT id_fait AS id_note, date_evaluation, type_evaluation FROM fait_notes
        JOIN dim_temps ON id_DimTemps = id_DimTemps_Fk
        JOIN dim_type_evaluation ON id_DimTypeEvaluation = id_DimTypeEvaluation_FK
        """)
    expected_sql = (
        f"{FACTS_CTE} SELECT id_note, date_evaluation, type_evaluation FROM facts"
    )
    assert_matches_sql(actual_df, school, expected_sql)


def test_facts_are_appended_once_and_new_dates_get_surrogate_keys(
    spark, warehouse, tmp_path
):
    job = grades.stream_fact_load
    school, _ = run_with_crashes(
        spark, job, "note", ["fait_notes"], tmp_path / "school", warehouse
    )
    assert_each_fact_stored_once(warehouse, school)


def test_stream_does_not_duplicate_facts_loaded_by_refresh(spark, warehouse, tmp_path):
    school = write_school(
        tmp_path / "school", **build_edge_case_tables() | {"note": None}
    )
    loaders = grades.stream_fact_load, warehouse_refresh, grades.stream_fact_load
    for batch_id, (rows, load) in enumerate(
        zip(build_feed_batches("note"), loaders, strict=True)
    ):
        write_table(school / "note.parquet" / f"{batch_id}.parquet", "note", rows)
        load(
            spark,
            school,
            warehouse,
            **({"threshold": 1} if load is warehouse_refresh else {}),
        )
        assert_each_fact_stored_once(warehouse, school)


def test_stream_does_not_duplicate_refreshed_facts_after_compaction(
    spark, warehouse, tmp_path
):
    school = write_school(
        tmp_path / "school", **build_edge_case_tables() | {"note": None}
    )
    for batch_id in range(5):
        rows = build_edge_case_tables()["note"][batch_id::5]
        write_table(school / "note.parquet" / f"{batch_id}.parquet", "note", rows)
    warehouse_refresh(spark, school, warehouse, threshold=1)
    failing_warehouse = FailingWarehouse(warehouse, "fait_notes", True)
    trigger = Pace(files_per_batch=1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="on purpose"):
            grades.stream_fact_load(spark, school, failing_warehouse, trigger)
    assert warehouse.obsolete_folders("fait_notes"), "the facts were never rewritten"
    grades.stream_fact_load(spark, school, warehouse, trigger)
    assert_each_fact_stored_once(warehouse, school)


def test_stream_processes_late_file_with_old_modification_time(
    spark, warehouse, tmp_path
):
    job = journal.stream_grade_upsert
    school = write_school(tmp_path / "school", note_journal=None)
    for change, age_in_days in zip(GRADE_CHANGE_EVENTS, (0, 400), strict=True):
        path = school / "note_journal.parquet" / f"{age_in_days}.parquet"
        write_table(path, "note_journal", [change])
        mtime = time.time() - age_in_days * 86_400
        os.utime(path, (mtime, mtime))
        assert_matches_sql(job(spark, school, warehouse), school, EXPECTED_SQL[job])


def test_stream_processes_new_files_until_stopped(spark, warehouse, tmp_path):
    job = journal.stream_grade_upsert
    school = write_school(tmp_path / "school", note_journal=None)
    assert job(spark, school, warehouse).isEmpty()

    stream_thread = threading.Thread(
        target=job, args=(spark, school, warehouse, Pace("1 second"))
    )
    stream_thread.start()
    try:
        write_table(tmp_path / "late.parquet", "note_journal", GRADE_CHANGE_EVENTS)
        (tmp_path / "late.parquet").rename(
            school / "note_journal.parquet" / "late.parquet"
        )
        deadline = time.monotonic() + 120
        while (
            not warehouse.count(journal.LATEST_CHANGES_TABLE)
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        assert stream_thread.is_alive()
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
    assert_matches_sql(job(spark, school, warehouse), school, EXPECTED_SQL[job])
