"""Map each query whose result can be expressed in SQL to its reference SQL."""

from gradehouse.jobs import (
    backfill,
    backfill_sql,
    catch_up,
    catch_up_sql,
    gate,
    gate_sql,
    incremental,
    incremental_sql,
    loading,
    loading_sql,
    publishing,
    publishing_sql,
    quarantine,
    quarantine_sql,
    refresh,
    refresh_sql,
    verification,
    verification_sql,
)
from gradehouse.plans import (
    facts,
    facts_sql,
    feeds,
    feeds_sql,
    indicators,
    indicators_sql,
    quality,
    quality_sql,
)
from gradehouse.reports import (
    audits,
    audits_sql,
    cohorts,
    cohorts_sql,
    history,
    history_sql,
    load_steps,
    load_steps_sql,
    overview,
    overview_sql,
    students,
    students_sql,
    subjects,
    subjects_sql,
    teaching,
    teaching_sql,
)
from gradehouse.streaming import grades, journal, journal_sql

EXPECTED_SQL = {
    refresh.warehouse_refresh: refresh_sql.WAREHOUSE_REFRESH_SQL,
    gate.year_end_quality_report: gate_sql.YEAR_END_QUALITY_REPORT_SQL,
    gate.quality_gate: gate_sql.QUALITY_GATE_SQL,
    refresh.fact_and_indicator_load: refresh_sql.FACT_AND_INDICATOR_LOAD_SQL,
    facts.fact_grades: facts_sql.FACT_GRADES_SQL,
    facts.fact_grades_sql: facts_sql.DECIMAL_FACTS_SQL,
    indicators.subject_indicators: indicators_sql.SUBJECT_INDICATORS_SQL,
    indicators.student_indicators: indicators_sql.STUDENT_INDICATORS_SQL,
    loading.dim_student: loading_sql.DIM_STUDENT_SQL,
    loading.dim_teacher: loading_sql.DIM_TEACHER_SQL,
    loading.dim_class: loading_sql.DIM_CLASS_SQL,
    loading.dim_subject: loading_sql.DIM_SUBJECT_SQL,
    loading.dim_time: loading_sql.DIM_TIME_SQL,
    loading.dim_evaluation_type: loading_sql.DIM_EVALUATION_TYPE_SQL,
    quality.null_profile: quality_sql.NULL_PROFILE_SQL,
    verification.census_after_refresh: verification_sql.WAREHOUSE_CENSUS_SQL,
    verification.audit_after_refresh: verification_sql.WAREHOUSE_AUDIT_SQL,
    publishing.table_migration: publishing_sql.TABLE_MIGRATION_SQL,
    publishing.collection_scan: publishing_sql.COLLECTION_SCAN_SQL,
    publishing.document_upsert: publishing_sql.DOCUMENT_UPSERT_SQL,
    publishing.student_transcripts: publishing_sql.STUDENT_TRANSCRIPTS_SQL,
    publishing.grades_wide_export: publishing_sql.GRADES_WIDE_EXPORT_SQL,
    feeds.documents_to_rows: feeds_sql.DOCUMENTS_TO_ROWS_SQL,
    feeds.document_field_profile: feeds_sql.DOCUMENT_FIELD_PROFILE_SQL,
    feeds.typed_projection: feeds_sql.TYPED_PROJECTION_SQL,
    quarantine.grade_quarantine: quarantine_sql.GRADE_QUARANTINE_SQL,
    quarantine.grade_sheet_import: quarantine_sql.GRADE_SHEET_IMPORT_SQL,
    quality.quality_by_subject_month: quality_sql.QUALITY_BY_SUBJECT_MONTH_SQL,
    audits.missing_grades: audits_sql.MISSING_GRADES_SQL,
    audits.duplicate_grades: audits_sql.DUPLICATE_GRADES_SQL,
    audits.mistyped_student_ids: audits_sql.MISTYPED_STUDENT_IDS_SQL,
    audits.source_fact_reconciliation: audits_sql.SOURCE_FACT_RECONCILIATION_SQL,
    audits.referential_integrity_audit: audits_sql.REFERENTIAL_INTEGRITY_AUDIT_SQL,
    audits.surrogate_key_drift: audits_sql.SURROGATE_KEY_DRIFT_SQL,
    overview.source_census: overview_sql.SOURCE_CENSUS_SQL,
    overview.passing_grade_count: overview_sql.PASSING_GRADE_COUNT_SQL,
    overview.global_mean: overview_sql.GLOBAL_MEAN_SQL,
    overview.sample_document: overview_sql.SAMPLE_DOCUMENT_SQL,
    students.students_at_risk: students_sql.STUDENTS_AT_RISK_SQL,
    students.bottom_k_students: students_sql.BOTTOM_K_STUDENTS_SQL,
    students.student_semester_results: students_sql.STUDENT_SEMESTER_RESULTS_SQL,
    students.student_progress: students_sql.STUDENT_PROGRESS_SQL,
    students.class_ranking: students_sql.CLASS_RANKING_SQL,
    subjects.monthly_subject_trend: subjects_sql.MONTHLY_SUBJECT_TREND_SQL,
    subjects.exam_homework_gap: subjects_sql.EXAM_HOMEWORK_GAP_SQL,
    subjects.resit_outcomes: subjects_sql.RESIT_OUTCOMES_SQL,
    subjects.marking_drift: subjects_sql.MARKING_DRIFT_SQL,
    subjects.grade_distribution: subjects_sql.GRADE_DISTRIBUTION_SQL,
    subjects.subject_grade_quartiles: subjects_sql.SUBJECT_GRADE_QUARTILES_SQL,
    subjects.grade_percentile_ranks: subjects_sql.GRADE_PERCENTILE_RANKS_SQL,
    subjects.top_students_per_subject: subjects_sql.TOP_STUDENTS_PER_SUBJECT_SQL,
    subjects.subject_correlations: subjects_sql.SUBJECT_CORRELATIONS_SQL,
    cohorts.class_indicators: cohorts_sql.CLASS_INDICATORS_SQL,
    cohorts.track_level_cube: cohorts_sql.TRACK_LEVEL_CUBE_SQL,
    cohorts.demographic_indicators: cohorts_sql.DEMOGRAPHIC_INDICATORS_SQL,
    cohorts.track_grade_percentiles: cohorts_sql.TRACK_GRADE_PERCENTILES_SQL,
    teaching.teacher_workload: teaching_sql.TEACHER_WORKLOAD_SQL,
    teaching.curriculum_gaps: teaching_sql.CURRICULUM_GAPS_SQL,
    catch_up.incremental_warehouse_refresh: catch_up_sql.FACTS_AFTER_JOURNALS_SQL,
    backfill.daily_indicator_backfill: backfill_sql.DAILY_SUBJECT_INDICATORS_SQL,
    incremental.grade_changes_merge: incremental_sql.GRADE_CHANGES_MERGE_SQL,
    incremental.incremental_fact_load: incremental_sql.INCREMENTAL_FACT_LOAD_SQL,
    incremental.incremental_student_indicators: incremental_sql.INCREMENTAL_STUDENT_INDICATORS_SQL,
    incremental.dim_student_incremental: incremental_sql.DIM_STUDENT_INCREMENTAL_SQL,
    incremental.dim_student_history: incremental_sql.DIM_STUDENT_HISTORY_SQL,
    history.class_at_grade_date: history_sql.CLASS_AT_GRADE_DATE_SQL,
    history.class_transfers: history_sql.CLASS_TRANSFERS_SQL,
    history.grade_corrections: history_sql.GRADE_CORRECTIONS_SQL,
    grades.stream_fact_load: facts_sql.FACT_GRADES_SQL,
    grades.stream_subject_indicators: indicators_sql.SUBJECT_INDICATORS_SQL,
    journal.stream_quality_monitor: journal_sql.DAILY_QUALITY_SQL,
    journal.stream_grade_upsert: journal_sql.LATEST_GRADE_STATES_SQL,
    journal.stream_students_at_risk: journal_sql.CURRENTLY_AT_RISK_SQL,
    load_steps.marked_facts: load_steps_sql.MARKED_FACTS_SQL,
    load_steps.unmarked_facts: load_steps_sql.UNMARKED_FACTS_SQL,
    load_steps.passing_facts: load_steps_sql.PASSING_FACTS_SQL,
    gate.gate_verdict: gate_sql.GATE_VERDICT_SQL,
    load_steps.grades_with_keys: load_steps_sql.GRADES_WITH_KEYS_SQL,
    load_steps.grades_with_credit: load_steps_sql.GRADES_WITH_CREDIT_SQL,
    load_steps.grades_with_class: load_steps_sql.GRADES_WITH_CLASS_SQL,
    load_steps.assessment_days: load_steps_sql.ASSESSMENT_DAYS_SQL,
    load_steps.passes_per_subject: load_steps_sql.PASSES_PER_SUBJECT_SQL,
    load_steps.pass_rate_per_student: load_steps_sql.PASS_RATE_PER_STUDENT_SQL,
    load_steps.grade_count: load_steps_sql.GRADE_COUNT_SQL,
    load_steps.missing_and_passing_counts: load_steps_sql.MISSING_AND_PASSING_COUNTS_SQL,
    load_steps.subject_id_bounds: load_steps_sql.SUBJECT_ID_BOUNDS_SQL,
    load_steps.student_keys: load_steps_sql.STUDENT_KEYS_SQL,
    load_steps.date_and_type_keys: load_steps_sql.DATE_AND_TYPE_KEYS_SQL,
    load_steps.grade_months: load_steps_sql.GRADE_MONTHS_SQL,
    load_steps.grade_half_years: load_steps_sql.GRADE_HALF_YEARS_SQL,
    load_steps.means_before_rounding: load_steps_sql.MEANS_BEFORE_ROUNDING_SQL,
}
