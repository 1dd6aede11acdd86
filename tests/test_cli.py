"""Tests for the CLI, run in-process with the shared test Spark session."""

import pytest

from gradehouse.catalog import JOBS, REPORTS, STREAMS
from gradehouse.cli import main
from gradehouse.options import (
    EXIT_AUDIT_FAILED,
    EXIT_QUALITY_GATE_FAILED,
    MONGO_URI_ENV_VAR,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, worked_school, warehouse, capsys):
    def run_cli(*args, source=True):
        source_args = ["--source", str(worked_school)] if source else []
        exit_code = main([*args, *source_args, "--target", warehouse.root])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_qc_gate_and_load_run_as_separate_tasks(run):
    with pytest.raises(SystemExit, match="run the check first"):
        run("gate", source=False)
    assert "|ANOMALIE|" in run("qc", "--threshold", "0.01")[1]
    assert run("gate", source=False)[0] == EXIT_QUALITY_GATE_FAILED
    assert (
        "|2026-01-02T03:00:00.000000+00:00|"
        in run("qc", "--run-time", "2026-01-02T03:00Z")[1]
    )
    assert run("gate", source=False)[0] == 0
    assert "|fait_notes|7|5|2|" in run("load")[1]


def test_refreshed_warehouse_can_be_counted_queried_and_audited(run, warehouse):
    assert "|fait_notes|7|written|" in run("refresh")[1]
    assert "|dim_temps|5|" in run("census", source=False)[1]
    assert (
        "|8.392|"
        in run("sql", "SELECT round(avg(note), 9) FROM fait_notes", source=False)[1]
    )
    assert "|12|" in run("sql", "SELECT count(*) FROM note")[1]
    assert "|7|2|" in run("report", "passing_grade_count", source=False)[1]
    assert (run("audit", source=False)[0], run("obsolete", source=False)) == (
        0,
        (0, ""),
    )

    warehouse.replace("dim_classe", warehouse.read("dim_classe").limit(0))
    assert run("audit", source=False)[0] == EXIT_AUDIT_FAILED
    assert run("obsolete", source=False)[1].split() == warehouse.obsolete_folders(
        "dim_classe"
    )

    warehouse.replace("fait_notes", warehouse.read("fait_notes").where("id_fait = 1"))
    assert "|agg_moyenne_par_etudiant|1|" in run("indicators", source=False)[1]


def test_captures_changes_between_snapshots(run, empty_school, worked_school):
    assert (
        "|2|I|L2|NULL|NULL|"
        in run("capture", "classe", "--previous", str(empty_school))[1]
    )
    assert "|I|" not in run("capture", "classe", "--previous", str(worked_school))[1]


def test_report_accepts_parameter_overrides(run):
    assert "|7|4|" in run("report", "passing_grade_count", "--set", "pass_mark=1.5")[1]


def test_reports_jobs_streams_and_migrations_write_output_tables(run, warehouse):
    assert "|1|E2|3|7.32|" in run("report", "students_at_risk")[1]
    run("job", "dim_teacher")
    run("stream", "stream_grade_upsert")
    run("migrate", "labels", "SELECT libelle FROM matiere WHERE coefficient > 1")
    expected_tables = [
        "dim_enseignant",
        "labels",
        "note_dernier_etat",
        "students_at_risk",
    ]
    assert warehouse.tables() == expected_tables
    assert warehouse.read("students_at_risk").count() == 1
    expected_labels = [('{"libelle":"Maths"}',), ('{"libelle":"Physique"}',)]
    assert_rows_equal(warehouse.documents("labels"), expected_labels)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("report missing_grades --target w", "needs --source"),
        ("report global_mean", "a loaded warehouse"),
        ("report audit_sample --source s --set size=3", "settings: count=20, seed=42"),
        (
            "report documents_to_rows --source s --set strict=maybe",
            "settings: strict=false",
        ),
        ("qc --source s --target w --threshold 20", "invalid share"),
        ("migrate things query --source s", "either --target or --to"),
        ("mirror school --target w", MONGO_URI_ENV_VAR),
    ],
)
def test_rejects_invalid_arguments(capsys, monkeypatch, arguments, complaint):
    monkeypatch.delenv(MONGO_URI_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "menu"), [("report", REPORTS), ("job", JOBS), ("stream", STREAMS)]
)
def test_help_lists_all_catalog_entries(capsys, command, menu):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in menu)
