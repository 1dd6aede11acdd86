"""Tests for the daily refresh: hand-computed results, quality gate failures and crash recovery."""

from datetime import UTC, date, datetime

import pytest

from gradehouse.jobs.gate import MissingReportError, check_quality_gate, quality_report
from gradehouse.jobs.refresh import OUTPUT_TABLES, warehouse_refresh
from gradehouse.operators.staging import create_small_df
from gradehouse.sinks.warehouse import Warehouse
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.conditions import FailingWarehouse
from tests.schools import WORKED_EXAMPLE, write_school

RUN_TIME = datetime.fromisoformat("2026-01-02T04:00:00+01:00")
QUALITY_GATED_TABLES = (
    "fait_notes",
    "agg_moyenne_par_matiere",
    "agg_moyenne_par_etudiant",
)

EXPECTED_ROWS = {
    "dim_etudiant": [
        (1, "E1", "N1", "P1", date(2003, 5, 1), "M"),
        (2, "E2", "N2", "P2", date(2004, 2, 29), "F"),
        (3, "E3", "N3", "P3", None, "F"),
        (4, "E4", "N4", "P4", None, None),
    ],
    "dim_enseignant": [(7, 7, "N7", "P7", None)],
    "dim_classe": [(1, 1, "L1", "Info"), (2, 2, "L2", None)],
    "dim_matiere": [(1, 1, "Maths", 3), (2, 2, "Physique", 2), (3, 3, "Chimie", 1)],
    "dim_temps": [
        (1, date(2025, 1, 15), 2025, 1, 1),
        (2, date(2025, 3, 1), 2025, 3, 1),
        (3, date(2025, 6, 30), 2025, 6, 1),
        (4, date(2025, 7, 1), 2025, 7, 2),
        (5, None, None, None, 2),
    ],
    "dim_type_evaluation": [(1, "devoir"), (2, "examen"), (3, None)],
    "qc_report": [
        (
            "dernier_rapport",
            "2026-01-02T03:00:00.000000+00:00",
            12,
            2,
            0.1667,
            0.2,
            "OK",
        ),
    ],
    "fait_notes": [
        (1, 10.0, 3, 3, 1, "E1", 1, 1),
        (2, 9.99, 3, 4, 2, "E1", 1, 1),
        (3, None, 2, 3, 1, "E1", 2, 1),
        (4, -4.85, 2, 4, 2, "E2", 2, 2),
        (5, 24.82, 2, 1, 1, "E2", 2, 2),
        (6, 2.0, 3, 4, 2, "E2", 1, 2),
        (7, None, 1, 1, 1, "E4", 3, 1),
    ],
    "agg_moyenne_par_matiere": [
        (1, 3, 7.33, 2.0, 10.0, 1, 33.33),
        (2, 2, 9.99, -4.85, 24.82, 1, 50.0),
    ],
    "agg_moyenne_par_etudiant": [
        ("E1", 2, 10.0, 9.99, 10.0, 6, 1, 50.0),
        ("E2", 3, 7.32, -4.85, 24.82, 7, 1, 33.33),
    ],
}


def assert_expected_rows(warehouse, tables=OUTPUT_TABLES):
    for table in tables:
        assert_rows_equal(warehouse.read(table), EXPECTED_ROWS[table])


def test_refresh_writes_expected_tables_as_json(spark, worked_school, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "json")
    summary_df = warehouse_refresh(spark, worked_school, warehouse, run_time=RUN_TIME)
    assert_rows_equal(
        summary_df,
        [(table, len(rows), "written") for table, rows in EXPECTED_ROWS.items()],
    )
    assert_expected_rows(warehouse)


def test_refresh_rerun_recovers_from_failure_at_any_step(
    spark, worked_school, warehouse
):
    for table in ("dim_temps", "qc_report", "fait_notes", "agg_moyenne_par_etudiant"):
        with pytest.raises(RuntimeError, match="on purpose"):
            warehouse_refresh(spark, worked_school, FailingWarehouse(warehouse, table))
        assert table not in warehouse
    warehouse_refresh(spark, worked_school, warehouse, run_time=RUN_TIME)
    assert_expected_rows(warehouse)


def test_failed_quality_gate_leaves_gated_tables_unchanged(
    spark, worked_school, warehouse, tmp_path
):
    warehouse_refresh(spark, worked_school, warehouse)
    invalid_school = WORKED_EXAMPLE | {
        "note": [(1, "oral", "2020-01-01", None, "E1", 1)]
    }
    invalid_school = write_school(tmp_path / "doubtful", **invalid_school)

    summary_df = warehouse_refresh(
        spark, invalid_school, warehouse, gate_dimensions=True
    )
    assert_rows_equal(
        summary_df.where("status = 'written'"), [("qc_report", 1, "written")]
    )
    assert_expected_rows(warehouse, [*QUALITY_GATED_TABLES, "dim_temps"])

    summary_df = warehouse_refresh(spark, invalid_school, warehouse)
    expected_skipped = [
        (table, len(EXPECTED_ROWS[table]), "skipped") for table in QUALITY_GATED_TABLES
    ]
    assert_rows_equal(summary_df.where("status = 'skipped'"), expected_skipped)
    assert_rows_equal(warehouse.read("dim_type_evaluation"), [(1, "oral")])
    assert_expected_rows(warehouse, QUALITY_GATED_TABLES)

    warehouse_refresh(spark, invalid_school, warehouse, threshold=1)
    assert [warehouse.read(table).count() for table in QUALITY_GATED_TABLES] == [
        1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("threshold", "proceed"), [(0.1667, True), (0.16668, False), (0.01, False)]
)
def test_rate_is_rounded_before_threshold_comparison(
    spark, worked_school, warehouse, threshold, proceed
):
    quality_report(spark, worked_school, warehouse, threshold)
    assert check_quality_gate(warehouse)[0] is proceed


def test_quality_gate_requires_latest_report_and_upsert_preserves_others(
    spark, worked_school, warehouse
):
    with pytest.raises(MissingReportError):
        check_quality_gate(warehouse)
    schema = quality_report(spark, worked_school).schema.toDDL()
    archived_report = ("archive", "1999-01-01", 1, 1, 1.0, 0.2, "ANOMALIE")
    warehouse.replace("qc_report", create_small_df(spark, [archived_report], schema))
    with pytest.raises(MissingReportError):
        check_quality_gate(warehouse)

    lowercase_status_report = (
        "dernier_rapport",
        "1999-01-01",
        1,
        1,
        1.0,
        0.2,
        "anomalie",
    )
    warehouse.upsert(
        "qc_report", create_small_df(spark, [lowercase_status_report], schema), "_id"
    )
    assert check_quality_gate(warehouse) == (True, lowercase_status_report)

    start_time = datetime.now(UTC)
    [report] = collect_sorted_rows(quality_report(spark, worked_school, warehouse))
    assert start_time <= datetime.fromisoformat(report[1]) <= datetime.now(UTC)
    assert_rows_equal(warehouse.read("qc_report"), [archived_report, report])
