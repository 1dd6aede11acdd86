"""Tests for models and estimates: brute-force comparisons, baselines and holdout leakage."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradehouse.models.duplicates import duplicate_student_groups
from gradehouse.models.expectations import exam_grade_forecast, missing_grade_estimates
from gradehouse.models.levels import adjusted_grade_levels
from gradehouse.models.marking import ASSESSMENT_KEY, unusual_marking_detection
from gradehouse.models.profiles import Group, student_profile_clusters
from gradehouse.models.risk import Line, at_risk_forecast
from gradehouse.operators.staging import stage, stage_in_buckets
from gradehouse.reports.audits import audit_sample
from gradehouse.reports.cohorts import approx_distinct_students
from gradehouse.reports.cohorts_sql import DISTINCT_STUDENTS_SQL
from gradehouse.sources.school import open_school
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql
from tests.conditions import NO_BROADCAST_CONF, configured, get_shuffle_keys
from tests.schools import write_school

MODELS = [
    adjusted_grade_levels,
    approx_distinct_students,
    at_risk_forecast,
    audit_sample,
    duplicate_student_groups,
    exam_grade_forecast,
    missing_grade_estimates,
    student_profile_clusters,
    unusual_marking_detection,
]
VALID_GRADE_CONDITION = (
    "id_etudiant IS NOT NULL AND id_matiere IS NOT NULL AND valeur BETWEEN 0 AND 20"
)
HOLDOUT_CONDITION = "coalesce(day(date_evaluation) IN (5, 15, 25), false)"
FINAL_EXAM_PERIOD_CONDITION = "date_evaluation >= DATE '2026-06-01'"

# Maps each forecast to two predicates: rows excluded from training, and rows to predict.
FORECAST_CASES = {
    exam_grade_forecast: (
        FINAL_EXAM_PERIOD_CONDITION,
        f"{VALID_GRADE_CONDITION} AND {FINAL_EXAM_PERIOD_CONDITION} AND type_evaluation = 'examen'",
    ),
    missing_grade_estimates: (
        HOLDOUT_CONDITION,
        f"{VALID_GRADE_CONDITION} AND {HOLDOUT_CONDITION} OR id_etudiant || id_matiere IS NOT NULL AND valeur IS NULL",
    ),
}


def query_grades(school_dir, condition):
    sql = f"SELECT *, valeur::DOUBLE AS note FROM note WHERE {condition}"
    return run_sql(school_dir, sql).to_pandas()


def replace_grade_values(spark, school_dir, value_expr):
    """Return the school with each grade's value replaced by an SQL expression."""
    school = open_school(spark, school_dir)
    updated_df = school["note"].withColumn(
        "valeur", F.expr(value_expr).cast("decimal(5,2)")
    )
    return school.replacing(note=updated_df)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows(spark, empty_school, model):
    assert model(spark, empty_school).collect() == []


@pytest.mark.parametrize(
    ("school", "settings"),
    [("small_school", {}), ("crowded_school", NO_BROADCAST_CONF), ("odd_school", {})],
)
def test_levels_match_dense_ridge_regression(spark, request, school, settings):
    school_dir = request.getfixturevalue(school)
    grades_pdf = query_grades(school_dir, VALID_GRADE_CONDITION)
    students = sorted(set(grades_pdf.id_etudiant))
    columns = [grades_pdf.id_etudiant == student for student in students]
    columns += [
        grades_pdf.id_matiere == subject for subject in set(grades_pdf.id_matiere)
    ]
    design = np.column_stack(columns).astype(float)
    mean = grades_pdf.note.mean()
    regularized_gram = design.T @ design + 5 * np.eye(len(columns))
    effects = np.linalg.solve(regularized_gram, design.T @ (grades_pdf.note - mean))

    with configured(spark, settings):
        levels_pdf = (
            adjusted_grade_levels(spark, school_dir)
            .toPandas()
            .sort_values("id_etudiant")
        )
    assert list(levels_pdf.id_etudiant) == students
    assert list(levels_pdf.nb_notes) == list(design.sum(axis=0)[: len(students)])
    assert list(levels_pdf.adjusted_mean) == pytest.approx(
        mean + effects[: len(students)], abs=1e-4
    )


@pytest.mark.parametrize("model", FORECAST_CASES, ids=lambda model: model.__name__)
def test_forecasts_beat_student_mean_baseline(spark, medium_school, model):
    holdout_condition, target_condition = FORECAST_CASES[model]
    result_pdf = model(spark, medium_school).toPandas()
    assert sorted(result_pdf.id_note) == sorted(
        query_grades(medium_school, target_condition).id_note
    )
    assert result_pdf.iloc[:, -1].between(0, 20).all()

    train_pdf = query_grades(
        medium_school, f"{VALID_GRADE_CONDITION} AND NOT {holdout_condition}"
    )
    student_means = train_pdf.groupby("id_etudiant").note.mean()
    predictions = result_pdf.iloc[:, -1], result_pdf.id_etudiant.map(
        student_means
    ).fillna(train_pdf.note.mean())
    rmses = [
        ((prediction - result_pdf.note) ** 2).mean() ** 0.5
        for prediction in predictions
    ]
    assert rmses[0] < 0.93 * rmses[1]


def test_estimates_are_unbiased_for_each_assessment_type(spark, medium_school):
    estimates_pdf = missing_grade_estimates(spark, medium_school).toPandas()
    holdout_pdf = estimates_pdf.merge(
        query_grades(medium_school, VALID_GRADE_CONDITION)[
            ["id_note", "type_evaluation"]
        ]
    )
    bias = (
        (holdout_pdf.estimate - holdout_pdf.note)
        .groupby(holdout_pdf.type_evaluation)
        .mean()
    )
    assert bias[["devoir", "examen", "rattrapage"]].abs().max() < 1


@pytest.mark.parametrize("model", FORECAST_CASES, ids=lambda model: model.__name__)
def test_forecasts_ignore_holdout_values_and_handle_empty_training_set(
    spark, odd_school, model
):
    holdout_condition, target_condition = FORECAST_CASES[model]
    original_predictions = collect_sorted_rows(model(spark, odd_school).drop("note"))
    assert sorted(row[0] for row in original_predictions) == sorted(
        query_grades(odd_school, target_condition).id_note
    )
    perturbed_school = replace_grade_values(
        spark, odd_school, f"if({holdout_condition}, (20 - valeur) % 950, valeur)"
    )
    assert_rows_equal(model(spark, perturbed_school).drop("note"), original_predictions)

    cold_start_school = replace_grade_values(
        spark, odd_school, f"if({holdout_condition}, valeur, 99)"
    )
    assert {
        row[-1] for row in collect_sorted_rows(model(spark, cold_start_school))
    } == {10.0}


def test_risk_matches_prior_year_baseline_auc_with_lower_brier_score(
    spark, medium_school
):
    expected_pdf = run_sql(
        medium_school,
        """
        SELECT id_etudiant, avg(valeur) FILTER (date_evaluation < '2025-09-01')::DOUBLE AS earlier,
               sum(valeur - 7.995) FILTER (date_evaluation >= '2025-09-01') < 0 AS outcome
        FROM note WHERE id_etudiant IS NOT NULL AND valeur BETWEEN 0 AND 20
        GROUP BY 1 HAVING earlier IS NOT NULL AND outcome IS NOT NULL
        """,
    ).to_pandas()
    joined_pdf = (
        at_risk_forecast(spark, medium_school)
        .toPandas()
        .merge(expected_pdf, "outer", "id_etudiant")
    )
    assert (joined_pdf.at_risk == joined_pdf.outcome).all() and joined_pdf.risk.between(
        0, 1
    ).all()

    def compute_auc(scores):
        margins = np.subtract.outer(
            scores[joined_pdf.outcome].values, scores[~joined_pdf.outcome].values
        )
        return (np.sign(margins).mean() + 1) / 2

    assert compute_auc(joined_pdf.risk) > compute_auc(-joined_pdf.earlier) - 0.01
    baseline_error = ((joined_pdf.earlier < 8) != joined_pdf.outcome).mean()
    assert ((joined_pdf.risk - joined_pdf.outcome) ** 2).mean() < 0.8 * baseline_error


def test_student_outcome_does_not_leak_into_own_risk(spark, small_school):
    not_at_risk_df = at_risk_forecast(spark, small_school).where("NOT at_risk")
    student = not_at_risk_df.orderBy(F.desc("risk")).first()
    outcome_condition = f"id_etudiant = '{student.id_etudiant}' AND date_evaluation >= DATE '2025-09-01'"
    perturbed_df = at_risk_forecast(
        spark,
        replace_grade_values(
            spark, small_school, f"if({outcome_condition}, 0, valeur)"
        ),
    )
    student_df = perturbed_df.where(F.col("id_etudiant") == student.id_etudiant)
    assert_rows_equal(student_df, [(student.id_etudiant, True, student.risk)])


def test_prior_influence_decreases_with_sample_size():
    def fit_slope(num_pairs):
        # Each pair of students has means of 5 and 15, and both average 10 the following year.
        sums = {"n": 2, "x": 20, "y": 20, "xx": 250, "xy": 200, "yy": 200}
        return Line.fit([sums] * num_pairs).slope

    assert (
        1
        == fit_slope(0)
        > fit_slope(1)
        > fit_slope(4)
        > fit_slope(5)
        > 0.01
        > fit_slope(1000)
    )


def test_risk_forecast_handles_single_student(spark, odd_school):
    [(student, outcome, risk)] = collect_sorted_rows(
        at_risk_forecast(spark, odd_school)
    )
    assert (student, outcome, 0 < risk < 1) == ("E2", True, True)


@pytest.mark.parametrize(
    "value", ["valeur", "if(hash(id_etudiant) % 5 = 0, valeur, 10)"]
)
def test_profiles_are_ordered_and_have_lower_inertia_than_quartiles(
    spark, medium_school, value
):
    profiles_pdf = student_profile_clusters(
        spark, replace_grade_values(spark, medium_school, value)
    ).toPandas()
    means_pdf = profiles_pdf[["homework_mean", "exam_mean"]]
    level = means_pdf.sum(axis=1)

    def compute_inertia(labels):
        return (
            (means_pdf - means_pdf.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert list(level.groupby(profiles_pdf.profile).mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    assert compute_inertia(profiles_pdf.profile) < compute_inertia(
        (level.rank(method="first") - 1) * 4 // len(profiles_pdf)
    )


def test_clustering_iterates_until_cost_stops_decreasing(
    spark, odd_school, monkeypatch
):
    costs = [0.9**step for step in [*range(80), 79]]
    iteration_stats = iter([[Group(1, 0, 0, 0, 0, cost)] for cost in costs])
    monkeypatch.setattr(
        "gradehouse.models.profiles._groups", lambda *_: next(iteration_stats)
    )
    student_profile_clusters(spark, odd_school, profiles=1)
    assert not list(iteration_stats)


def test_profiles_require_both_homework_and_exam_grades(spark, odd_school):
    assert_rows_equal(
        student_profile_clusters(spark, odd_school), [("E1", 11.0, 10.995, 1)]
    )


def test_injected_marking_errors_are_flagged_with_few_false_positives(
    spark, medium_school
):
    baseline_pdf = unusual_marking_detection(spark, medium_school).toPandas()
    assert baseline_pdf.flagged.mean() < 0.02
    assert (baseline_pdf.flagged == (baseline_pdf.reasons != "")).all()

    # The corrupted values are synthetic.
    error_exprs = {
        "too_low": "valeur / 2",
        "too_high": "least(valeur + 6, 20)",
        "too_uniform": "11",
        "too_erratic": "pmod(hash(id_note), 21)",
        "many_missing": "if(id_note % 2 = 0, NULL, valeur)",
        "many_off_scale": "valeur * 5",
    }
    normal_pdf = baseline_pdf[
        (baseline_pdf.score < 1) & (baseline_pdf.nb_rows >= 30)
    ].sort_values(list(ASSESSMENT_KEY))
    targets = dict(
        zip(
            error_exprs,
            normal_pdf.drop_duplicates("id_matiere").itertuples(index=False),
        )
    )
    students_by_class = (
        run_sql(medium_school, "FROM etudiant")
        .to_pandas()
        .groupby("id_classe")
        .id_etudiant
    )
    when_clauses = " ".join(
        f"WHEN id_etudiant IN {tuple(students_by_class.get_group(target.id_classe))} "
        f"AND id_matiere = {target.id_matiere} AND date_evaluation = '{target.date_evaluation}' "
        f"THEN {error_exprs[reason]}"
        for reason, target in targets.items()
    )
    corrupted_school = replace_grade_values(
        spark, medium_school, f"CASE {when_clauses} ELSE valeur END"
    )
    result_df = unusual_marking_detection(spark, corrupted_school)
    reasons = {row[:4]: row.reasons for row in result_df.collect()}
    assert [
        reason for reason in error_exprs if reason not in reasons[targets[reason][:4]]
    ] == []


def test_every_assessment_is_scored_and_a_small_one_can_be_flagged(
    spark, medium_school
):
    key_columns = ", ".join(ASSESSMENT_KEY)
    grade_ids_expr = "list(id_note ORDER BY id_note) FILTER (valeur BETWEEN 10 AND 20)"
    sql = f"SELECT {key_columns}, {grade_ids_expr} FROM note JOIN etudiant USING (id_etudiant) GROUP BY ALL"
    grade_ids = {
        row[:4]: row[4]
        for row in collect_sorted_rows(run_sql(medium_school, sql))
        if None not in row[:4]
    }
    large_assessment = next(key for key in grade_ids if len(grade_ids[key] or ()) > 10)

    # Move five grades to a separate assessment and inject a synthetic decimal-point error.
    school = open_school(spark, medium_school)
    is_target = F.col("id_note").isin(grade_ids[large_assessment][:5])
    corrupted_df = school["note"].withColumns(
        {
            "type_evaluation": F.when(is_target, "oral").otherwise(
                F.col("type_evaluation")
            ),
            "valeur": F.when(is_target, F.col("valeur") / 10).otherwise(
                F.col("valeur")
            ),
        }
    )
    result_df = unusual_marking_detection(spark, school.replacing(note=corrupted_df))
    flagged = {row[:4]: row.flagged for row in result_df.collect()}
    assert flagged.pop((*large_assessment[:3], "oral"))
    assert flagged.keys() == grade_ids.keys()


def test_marking_handles_assessments_without_valid_grades(spark, odd_school):
    null_grades_school = replace_grade_values(spark, odd_school, "NULL")
    scores = [
        row.score
        for row in unusual_marking_detection(spark, null_grades_school).collect()
    ]
    assert scores and all(0 <= score < 4.5 for score in scores)


def test_duplicate_groups_match_pairwise_comparison(spark, tmp_path):
    rng = random.Random(6)
    names = [
        "Ana",
        " ana ",
        "ANA",
        "Anä",
        "Bo",
        "Cy",
        "Di",
        "Ed",
        'a","b',
        "",
        " ",
        None,
    ]
    birth_dates = [None, *(f"2000-01-0{day}" for day in range(1, 8))]
    students = [
        (
            f"{rng.choice('Eeé')}{n}",
            *map(rng.choice, (names, names, birth_dates, [None, *range(7)])),
        )
        for n in range(400)
    ]

    def is_match(a, b):
        a, b = (
            "" if value is None else str(value).strip(" ").lower() for value in (a, b)
        )
        return a == b != ""

    groups = {student[0]: {student[0]} for student in students}
    for (left_id, *left_fields), (right_id, *right_fields) in combinations(students, 2):
        if sum(map(is_match, left_fields, right_fields)) >= 3:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (key, min(group), len(group)) for key, group in groups.items() if len(group) > 1
    ]
    school = write_school(
        tmp_path, etudiant=[(*row[:4], None, row[4]) for row in students]
    )
    assert_rows_equal(duplicate_student_groups(spark, school), expected)


def test_large_duplicate_group_is_not_split(spark, tmp_path):
    duplicates = [
        (f"S{n:05d}", "N", "P", "2000-01-01", None, n % 2) for n in range(4000)
    ]
    partial_matches = [
        ("T", "Other", "P", "2000-01-01", None, 1),
        ("U", "Other", "Q", "2000-01-01", None, 5),
    ]
    with configured(spark, NO_BROADCAST_CONF):
        groups_df = duplicate_student_groups(
            spark, write_school(tmp_path, etudiant=duplicates + partial_matches)
        )
        assert_rows_equal(
            groups_df,
            [(row[0], "S00000", 4001) for row in [*duplicates, partial_matches[0]]],
        )


@pytest.mark.parametrize("school", ["medium_school", "odd_school"])
def test_distinct_students_are_estimated_within_five_percent(spark, request, school):
    school_dir = request.getfixturevalue(school)
    exact_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(school_dir, DISTINCT_STUDENTS_SQL))
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_distinct_students(spark, school_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, medium_school):
    school = open_school(spark, medium_school)
    sample_df = audit_sample(spark, school)
    grades_pdf = query_grades(medium_school, "id_matiere IS NOT NULL")
    ids_by_subject = grades_pdf.groupby("id_matiere").id_note
    grades_pdf = grades_pdf.assign(
        subject_rows=ids_by_subject.transform("size"), place=ids_by_subject.rank()
    )
    sample_pdf = sample_df.toPandas().merge(grades_pdf)

    draws = sample_pdf.groupby("id_matiere").draw.agg(sorted).to_dict()
    assert draws == {
        key: list(range(1, min(size, 20) + 1))
        for key, size in ids_by_subject.size().items()
    }
    assert (
        abs(((sample_pdf.place - 0.5) / sample_pdf.subject_rows).mean() - 0.5)
        < 1 / len(sample_pdf) ** 0.5
    )
    repartitioned_school = school.replacing(note=school["note"].repartition(7))
    assert_rows_equal(
        audit_sample(spark, repartitioned_school), collect_sorted_rows(sample_df)
    )
    assert collect_sorted_rows(
        audit_sample(spark, school, seed=7)
    ) != collect_sorted_rows(sample_df)


@pytest.fixture
def even_school(tmp_path, monkeypatch):
    """Write synthetic grades that span several partitions, with no skew by student."""
    monkeypatch.setattr("gradehouse.operators.sizes.MAX_PORTION_BYTES", 4000)
    rng = random.Random(3)
    grades = [
        (n, "devoir", f"2025-01-{1 + n % 7:02}", rng.randrange(21), f"E{n % 61}", n % 3)
        for n in range(1500)
    ]
    students = [(f"E{n}", None, None, None, None, n % 4) for n in range(60)]
    return write_school(tmp_path, note=grades, etudiant=students)


def test_marking_does_not_shuffle_partial_aggregates_for_large_input(
    spark, even_school
):
    expected = collect_sorted_rows(unusual_marking_detection(spark, even_school))
    stage_patch = patch("gradehouse.models.marking.stage", wraps=stage)
    with configured(spark, NO_BROADCAST_CONF), stage_patch as stage_spy:
        assert_rows_equal(unusual_marking_detection(spark, even_school), expected)
        shuffles = get_shuffle_keys(stage_spy.call_args.args[0])
    assert [
        pre_aggregated
        for keys, pre_aggregated in shuffles
        if keys == list(ASSESSMENT_KEY)
    ] == [False]


def test_levels_repartition_grades_before_aggregating(spark, even_school):
    stage_patch = patch(
        "gradehouse.models.levels.stage_in_buckets", wraps=stage_in_buckets
    )
    with configured(spark, NO_BROADCAST_CONF), stage_patch as stage_spy:
        assert adjusted_grade_levels(spark, even_school).count() == 61
        assert get_shuffle_keys(stage_spy.call_args.args[0]) == [
            (["id_etudiant"], False)
        ]
