"""Test reports against synthetic data with hand-calculated expected results."""

from decimal import Decimal
from unittest.mock import patch

from gradehouse.functions.grades import grade_total_aggs
from gradehouse.operators.portions import in_portions
from gradehouse.plans.gradebook import open_gradebook
from gradehouse.reports.audits import mistyped_student_ids
from gradehouse.reports.history import class_transfers, grade_corrections
from gradehouse.reports.subjects import marking_drift, resit_outcomes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.conditions import NO_BROADCAST_CONF, configured, get_shuffle_keys
from tests.schools import WORKED_EXAMPLE, write_school


def create_school_with_grades(base_dir, grades):
    """Write the worked example with the given grades, assigning them sequential IDs."""
    grades_with_ids = [(grade_id, *grade) for grade_id, grade in enumerate(grades)]
    return write_school(base_dir, **WORKED_EXAMPLE | {"note": grades_with_ids})


def test_resits_match_failed_exams_in_same_school_year(spark, tmp_path):
    grades = [
        ("examen", "2025-01-10", "6.00", "E1", 1),
        ("rattrapage", "2025-02-10", "8.00", "E1", 1),
        (" Rattrapage", "2025-08-31", "10.00", "E1", 1),
        ("examen", "2025-01-10", "9.99", "E2", 1),
        ("rattrapage", "2025-02-10", "9.00", "E2", 1),
        ("examen", "2025-01-10", "2.00", "E4", 1),
        ("rattrapage", "2025-09-01", "15.00", "E4", 1),
        ("examen", "2025-01-10", "10.00", "E1", 2),
        ("examen", "2025-01-10", "1.00", "E1", 3),
        ("rattrapage", "2025-02-10", None, "E1", 3),
    ]
    assert_rows_equal(
        resit_outcomes(spark, create_school_with_grades(tmp_path, grades)),
        [(1, 2024, 3, 2, 1, 50.0, 1.51), (3, 2024, 1, 0, 0, None, None)],
    )


def test_marking_drift_requires_large_difference_and_enough_grades(spark, tmp_path):
    def make_grades(evaluation_date, subject_id, values):
        return [
            ("devoir", evaluation_date, value, "E1", subject_id) for value in values
        ]

    grades = [
        *make_grades("2024-10-01", 1, [8, 12] * 20),
        *make_grades("2025-10-01", 1, [12, 16] * 20),
        *make_grades("2026-10-01", 1, [16, 12] * 30),
        *make_grades("2024-10-01", 2, [8]),
        *make_grades("2025-10-01", 2, [16]),
        *make_grades("2027-10-01", 2, [16]),
    ]
    assert_rows_equal(
        marking_drift(spark, create_school_with_grades(tmp_path, grades)),
        [
            (1, 2025, 40, 40, 0.5, True),
            (1, 2026, 60, 40, 0.0, False),
            (2, 2025, 1, 1, 1.0, False),
        ],
    )


def test_student_id_is_suggested_only_for_unique_match(spark, tmp_path):
    raw_ids = ["E1", " e1", " e1", "E2 ", "E3", " ", None]
    grades = [
        (grade_id, None, None, None, raw_id) for grade_id, raw_id in enumerate(raw_ids)
    ]
    school = write_school(
        tmp_path, note=grades, etudiant=[("E1",), ("E2",), ("e2",), ("",)]
    )
    assert_rows_equal(
        mistyped_student_ids(spark, school),
        [
            (" e1", 2, 1, "E1"),
            ("E2 ", 1, 2, None),
            ("E3", 1, 0, None),
            (" ", 1, 0, None),
        ],
    )


def test_corrections_are_compared_with_previous_non_null_grade(spark, tmp_path):
    def make_change(journal_id, day, value, operation="U"):
        return (
            journal_id,
            f"2026-09-0{day}",
            operation,
            2,
            "examen",
            "2025-07-01",
            value,
            "E1",
            1,
        )

    journal = [
        make_change(1, 1, "1.00"),
        make_change(2, 1, "10.00"),
        make_change(2, 1, "10.00"),
        make_change(9, 2, "10.00"),
        make_change(4, 3, "12.00"),
        make_change(5, 4, "12.00", "D"),
        make_change(6, 5, "11.00", "I"),
        make_change(7, 6, "3.00"),
        make_change(8, 7, "2.00"),
        make_change(10, 8, None),
        make_change(11, 8, None, "D"),
        make_change(12, 8, "15.00", "I"),
    ]
    school = write_school(tmp_path, **WORKED_EXAMPLE, note_journal=journal)
    assert_rows_equal(
        grade_corrections(spark, school).select("id_journal", "old_valeur", "effect"),
        [
            (1, Decimal("9.99"), "lowered"),
            (2, Decimal("1.00"), "now_passes"),
            (4, Decimal("10.00"), "raised"),
            (5, Decimal("12.00"), "withdrawn"),
            (6, Decimal("12.00"), "lowered"),
            (7, Decimal("11.00"), "now_fails"),
            (8, Decimal("3.00"), "lowered"),
            (10, Decimal("2.00"), "withdrawn"),
            (12, Decimal("2.00"), "now_passes"),
        ],
    )


def test_class_transfers_skip_journal_entries_with_null_class(spark, tmp_path):
    journal = [
        (month, f"2025-0{month}-01", "E1", None, None, None, None, class_id)
        for month, class_id in enumerate([1, 1, None, 2, 1, 2, None, 2, 77], start=1)
    ]
    assert_rows_equal(
        class_transfers(
            spark, write_school(tmp_path, **WORKED_EXAMPLE, etudiant_journal=journal)
        ),
        [
            (2024, "L1", "Info", "L2", None, 2, 1),
            (2024, "L2", None, "L1", "Info", 1, 1),
            (2025, "L2", None, None, None, 1, 1),
        ],
    )


def test_large_school_is_repartitioned_before_aggregating_by_subject(
    spark, worked_school
):
    gradebook = open_gradebook(spark, worked_school)
    expected = collect_sorted_rows(
        gradebook.per_student(grade_total_aggs(), ["id_matiere"], unmarked=True)
    )
    with configured(spark, NO_BROADCAST_CONF):
        totals_df = gradebook.per_student(
            grade_total_aggs(), ["id_matiere"], unmarked=True
        )
        assert {
            pre_aggregated for _, pre_aggregated in get_shuffle_keys(totals_df)
        } == {False}
        assert_rows_equal(totals_df, expected)


def test_resit_outcomes_shuffle_only_exams_and_resits(spark, tmp_path):
    eval_types = ("devoir", "Examen ", "rattrapage", "oral")
    school = create_school_with_grades(
        tmp_path,
        [(eval_type, "2025-01-10", "6.00", "E1", 1) for eval_type in eval_types],
    )
    patcher = patch("gradehouse.plans.gradebook.in_portions", wraps=in_portions)
    with configured(spark, NO_BROADCAST_CONF), patcher as spy:
        assert_rows_equal(resit_outcomes(spark, school), [(1, 2024, 1, 1, 0, 0.0, 0.0)])
    assert_rows_equal(
        spy.call_args.args[0].select("type_evaluation"), list(zip(eval_types[1:3]))
    )
