"""Recover history that full reloads overwrite: daily indicators and changes between snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.changes import diff_tables, get_latest_records
from gradehouse.operators.picking import exclude_by_keys
from gradehouse.operators.staging import stage
from gradehouse.operators.timelines import Timeline
from gradehouse.plans.gradebook import SourceGradebook
from gradehouse.plans.indicators import SUBJECT_INDICATORS
from gradehouse.plans.journals import DELETE_OPERATION, filter_to_changed_grades
from gradehouse.sinks.warehouse import Target, Warehouse, open_warehouse
from gradehouse.sources.schemas import JOURNAL_ORDER
from gradehouse.sources.school import School, Source, open_school

SUBJECT_HISTORY = "agg_moyenne_par_matiere_historique"

# Sentinel epoch day that sorts before any real date.
_MIN_DAY = -(2**31)


def daily_indicator_backfill(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill end-of-day subject indicators for each day that has a journal entry.

    Grades are aggregated once for all days: grade versions are grouped by subject and validity
    period, and only these partial aggregates are exploded by day. A run overwrites the stored
    days within its date range and preserves the others.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    as_of = F.col("as_of")
    in_range = as_of.between(first_day.isoformat(), last_day.isoformat())
    change_dates = school["note_journal"].select(
        F.col("modifie_le").cast("date").alias("as_of")
    )
    days_json = (
        change_dates.where(in_range)
        .agg(F.to_json(F.collect_set(F.unix_date(as_of))))
        .first()[0]
    )

    grade_versions = SourceGradebook(
        school.replacing(note=_build_grade_history(school))
    ).marked()
    by_period = grade_versions.groupBy(
        F.col("id_matiere").alias(SUBJECT_INDICATORS.key), "since", "until"
    )
    days_in_period = F.filter(
        F.from_json(F.lit(days_json), "array<int>"),
        lambda day: (day >= F.col("since"))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    partial_totals = by_period.agg(*SUBJECT_INDICATORS.measures()).withColumn(
        "day", F.explode(days_in_period)
    )
    totals = SUBJECT_INDICATORS.merged(
        partial_totals.withColumn("as_of", F.date_from_unix_date("day")), "as_of"
    )
    history = SUBJECT_INDICATORS.published(totals, "as_of")
    if SUBJECT_HISTORY in warehouse:
        history = history.unionByName(warehouse.read(SUBJECT_HISTORY).where(~in_range))
    warehouse.replace(SUBJECT_HISTORY, history)
    return warehouse.read(SUBJECT_HISTORY).where(in_range)


def capture_changes(
    warehouse: Warehouse, table: str, old_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Diff two full snapshots of a table and write the changes to ``<table>_changements``.

    This provides change data capture (CDC) for incremental loads when a source has no change log.
    """
    warehouse.replace(f"{table}_changements", diff_tables(old_df, new_df, key))
    return warehouse.read(f"{table}_changements")


def _build_grade_history(school: School) -> DataFrame:
    """Build end-of-day grade versions, each valid over the epoch days ``[since, until)``."""
    journal = school["note_journal"]
    dated_journal = journal.withColumn(
        "since", F.unix_date(F.col("modifie_le").cast("date"))
    )
    changes = stage(
        get_latest_records(dated_journal, ["id_note", "since"], JOURNAL_ORDER)
    )
    grades = school["note"].withColumn("since", F.lit(_MIN_DAY))
    events = stage(
        filter_to_changed_grades(grades, changes).unionByName(
            changes, allowMissingColumns=True
        )
    )
    changed_versions = (
        Timeline.of(events, "id_note", "since")
        .with_next(until=F.col("since"))
        .where(~F.col("operation").eqNullSafe(DELETE_OPERATION))
        .select(*grades.columns, "until")
    )
    unchanged_grades = exclude_by_keys(
        grades, changes.select("id_note").distinct(), "id_note"
    )
    return unchanged_grades.unionByName(
        stage(changed_versions), allowMissingColumns=True
    )
