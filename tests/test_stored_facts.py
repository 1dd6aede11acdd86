"""Reports and checks on a loaded warehouse."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from gradehouse.catalog import FACT_REPORTS
from gradehouse.jobs.incremental import incremental_fact_load
from gradehouse.jobs.incremental_sql import INCREMENTAL_STUDENT_INDICATORS_SQL
from gradehouse.jobs.keys import StaleKeysError
from gradehouse.jobs.publishing import (
    collection_scan,
    document_upsert,
    student_transcripts,
    table_migration,
)
from gradehouse.jobs.refresh import (
    OUTPUT_TABLES,
    fact_and_indicator_load,
    warehouse_refresh,
)
from gradehouse.jobs.verification import warehouse_audit
from gradehouse.plans.indicators import student_indicators
from gradehouse.reports.overview import global_mean
from gradehouse.reports.subjects import monthly_subject_trend
from gradehouse.reports.subjects_sql import MONTHLY_SUBJECT_TREND_SQL
from gradehouse.streaming.grades import stream_fact_load
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.queries import EXPECTED_SQL
from tests.schools import WORKED_EXAMPLE, write_school


def test_warehouse_reports_match_reference_sql(spark, odd_school, warehouse):
    warehouse_refresh(spark, odd_school, warehouse)

    def check_report(report):
        assert_matches_sql(report(spark, warehouse), odd_school, EXPECTED_SQL[report])

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(check_report, report)
            for name, report in FACT_REPORTS.items()
        }
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}

    incremental_fact_load(spark, odd_school, warehouse)
    updated_df = student_indicators(spark, warehouse)
    assert_matches_sql(updated_df, odd_school, INCREMENTAL_STUDENT_INDICATORS_SQL)


def test_stale_date_keys_are_rejected_until_facts_are_reloaded(
    spark, warehouse, tmp_path
):
    def create_school_with_grade_on(day):
        grades = [*WORKED_EXAMPLE["note"], (99, "devoir", day, "1.00", "E1", 1)]
        return write_school(tmp_path / day, **WORKED_EXAMPLE | {"note": grades})

    initial_school, blocked_school, final_school = map(
        create_school_with_grade_on, ("2026-01-01", "2020-01-01", "2025-02-01")
    )
    warehouse_refresh(spark, initial_school, warehouse)
    warehouse_refresh(spark, blocked_school, warehouse, threshold=0)
    # Upserting all rows twice compacts the table, but its foreign keys remain stale.
    for _ in range(2):
        warehouse.upsert("fait_notes", warehouse.read("fait_notes"), "id_fait")

    assert_rows_equal(global_mean(spark, warehouse), [(7.16,)])
    with pytest.raises(Exception, match="load the facts again"):
        monthly_subject_trend(spark, warehouse).collect()
    for job in (incremental_fact_load, stream_fact_load):
        with pytest.raises(StaleKeysError):
            job(spark, blocked_school, warehouse)
    violations_df = warehouse_audit(spark, warehouse).where("violations > 0")
    assert_rows_equal(violations_df, [("fait_notes", "keys keep their meaning", 2, 1)])

    fact_and_indicator_load(spark, final_school, warehouse)
    assert_matches_sql(
        monthly_subject_trend(spark, warehouse), final_school, MONTHLY_SUBJECT_TREND_SQL
    )


def test_blocked_refresh_keeps_facts_usable_when_keys_are_unchanged(
    spark, worked_school, warehouse, tmp_path
):
    later_data = [*WORKED_EXAMPLE["note"], (99, "oral", "2026-01-01", None, "E1", 1)]
    later_data = write_school(
        tmp_path / "later", **WORKED_EXAMPLE | {"note": later_data}
    )
    warehouse_refresh(spark, worked_school, warehouse)
    for blocked_school in (worked_school, later_data):
        warehouse_refresh(spark, blocked_school, warehouse, threshold=0)
    trend_df = monthly_subject_trend(spark, warehouse)
    assert_matches_sql(trend_df, worked_school, MONTHLY_SUBJECT_TREND_SQL)
    assert warehouse_audit(spark, warehouse).where("violations > 0").isEmpty()
    assert incremental_fact_load(spark, worked_school, warehouse).count() == 7


def test_initial_load_supports_reports_and_incremental_updates(
    spark, odd_school, warehouse
):
    fact_and_indicator_load(spark, odd_school, warehouse)
    assert_matches_sql(
        global_mean(spark, warehouse), odd_school, EXPECTED_SQL[global_mean]
    )
    updated_df = incremental_fact_load(spark, odd_school, warehouse)
    assert_matches_sql(updated_df, odd_school, EXPECTED_SQL[incremental_fact_load])


def test_document_jobs_write_json_without_modifying_warehouse_tables(
    spark, worked_school, odd_school, warehouse
):
    def get_data_files(tables):
        return {file for table in tables for file in warehouse.read(table).inputFiles()}

    warehouse_refresh(spark, worked_school, warehouse)
    original_files = get_data_files(OUTPUT_TABLES)
    for job in (collection_scan, document_upsert, student_transcripts, table_migration):
        job(spark, odd_school, warehouse)
    assert get_data_files(OUTPUT_TABLES) == original_files
    assert {
        file.rpartition(".")[2]
        for file in get_data_files(warehouse.tables()) - original_files
    } == {"json"}


def test_audit_detects_each_type_of_corruption(spark, worked_school, warehouse):
    with pytest.raises(LookupError, match="no table"):
        warehouse_audit(spark, warehouse)
    warehouse_refresh(spark, worked_school, warehouse)

    # Inject synthetic data corruption for the audit to detect.
    corruptions = {
        "dim_matiere": lambda df: df.union(df.where("id_matiere = 1")),
        "dim_classe": lambda df: df.withColumn(
            "id_DimClasse", F.nullif("id_classe", F.lit(2))
        ),
        "agg_moyenne_par_matiere": lambda df: df.withColumn("moyenne", F.lit(7.33)),
        "agg_moyenne_par_etudiant": lambda df: df.replace("E1", "E7"),
    }
    for table, corrupt in corruptions.items():
        warehouse.replace(table, corrupt(warehouse.read(table)))
    assert_rows_equal(
        warehouse_audit(spark, warehouse).where("violations > 0"),
        [
            ("dim_matiere", "unique key", 4, 1),
            ("dim_classe", "unique key", 2, 1),
            ("fait_notes", "id_DimClasse_FK resolves", 7, 3),
            ("agg_moyenne_par_matiere", "matches the facts", 2, 1),
            ("agg_moyenne_par_etudiant", "matches the facts", 3, 2),
        ],
    )


def test_fact_documents_are_stored_sorted_by_student(spark, crowded_school, warehouse):
    collection_scan(spark, crowded_school, warehouse)
    documents_df = warehouse.read("documents_faits")
    student_keys = [row.id_DimEtudiant_FK for row in documents_df.collect()]
    assert len(documents_df.inputFiles()) == 1
    assert len(set(student_keys)) > 100 and student_keys == sorted(student_keys)
