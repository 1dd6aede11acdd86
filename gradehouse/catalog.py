"""Registry of the reports, jobs and streams that the CLI can run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gradehouse.jobs import (
    backfill,
    catch_up,
    gate,
    incremental,
    loading,
    publishing,
    quarantine,
    verification,
)
from gradehouse.models import duplicates, expectations, levels, marking, profiles, risk
from gradehouse.plans import facts, feeds, indicators, quality
from gradehouse.reports import (
    audits,
    cohorts,
    history,
    load_steps,
    overview,
    students,
    subjects,
    teaching,
)
from gradehouse.streaming import grades, journal


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Reports that depend only on the facts, so they can also use a loaded warehouse as their source.
FACT_REPORTS = _index_by_name(
    indicators.subject_indicators,
    indicators.student_indicators,
    overview.passing_grade_count,
    overview.global_mean,
    overview.sample_document,
    students.students_at_risk,
    students.bottom_k_students,
    students.student_semester_results,
    students.student_progress,
    students.class_ranking,
    subjects.monthly_subject_trend,
    subjects.exam_homework_gap,
    subjects.resit_outcomes,
    subjects.marking_drift,
    subjects.grade_distribution,
    subjects.subject_grade_quartiles,
    subjects.grade_percentile_ranks,
    subjects.top_students_per_subject,
    subjects.subject_correlations,
    cohorts.track_level_cube,
    cohorts.demographic_indicators,
    cohorts.track_grade_percentiles,
    load_steps.marked_facts,
    load_steps.unmarked_facts,
    load_steps.passing_facts,
    load_steps.passes_per_subject,
    load_steps.pass_rate_per_student,
    load_steps.means_before_rounding,
)

# Called with (spark, source). Reports do not write any tables.
REPORTS = FACT_REPORTS | _index_by_name(
    facts.fact_grades,
    facts.fact_grades_sql,
    overview.source_census,
    cohorts.class_indicators,
    cohorts.approx_distinct_students,
    teaching.teacher_workload,
    teaching.curriculum_gaps,
    history.class_at_grade_date,
    history.class_transfers,
    history.grade_corrections,
    quality.null_profile,
    quality.quality_by_subject_month,
    audits.missing_grades,
    audits.duplicate_grades,
    audits.mistyped_student_ids,
    audits.source_fact_reconciliation,
    audits.referential_integrity_audit,
    audits.surrogate_key_drift,
    audits.audit_sample,
    feeds.typed_projection,
    feeds.rows_to_documents,
    feeds.documents_to_rows,
    feeds.document_field_profile,
    levels.adjusted_grade_levels,
    expectations.exam_grade_forecast,
    expectations.missing_grade_estimates,
    risk.at_risk_forecast,
    profiles.student_profile_clusters,
    marking.unusual_marking_detection,
    duplicates.duplicate_student_groups,
    load_steps.grade_count,
    load_steps.missing_and_passing_counts,
    load_steps.subject_id_bounds,
    load_steps.assessment_days,
    load_steps.grade_months,
    load_steps.grade_half_years,
    load_steps.student_keys,
    load_steps.date_and_type_keys,
    load_steps.grades_with_keys,
    load_steps.grades_with_credit,
    load_steps.grades_with_class,
)

# Called with (spark, source, target).
JOBS = _index_by_name(
    loading.dim_student,
    loading.dim_teacher,
    loading.dim_class,
    loading.dim_subject,
    loading.dim_time,
    loading.dim_evaluation_type,
    gate.quality_gate,
    gate.gate_verdict,
    gate.year_end_quality_report,
    verification.census_after_refresh,
    verification.audit_after_refresh,
    incremental.grade_changes_merge,
    incremental.incremental_fact_load,
    incremental.incremental_student_indicators,
    incremental.dim_student_incremental,
    incremental.dim_student_history,
    catch_up.incremental_warehouse_refresh,
    backfill.daily_indicator_backfill,
    quarantine.grade_quarantine,
    quarantine.grade_sheet_import,
    publishing.collection_scan,
    publishing.document_batch_write,
    publishing.document_upsert,
    publishing.student_transcripts,
    publishing.grades_wide_export,
)

# Called with (spark, source, target, trigger config).
STREAMS = _index_by_name(
    grades.stream_fact_load,
    grades.stream_subject_indicators,
    journal.stream_quality_monitor,
    journal.stream_grade_upsert,
    journal.stream_students_at_risk,
)
