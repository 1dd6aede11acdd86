"""Streaming jobs for the grade CDC journal, handling late, duplicate and out-of-order changes.

Lateness is unbounded, so a watermark could never evict rows from a state store. State is stored in
warehouse tables instead, which can grow to any size and be queried. They are sorted by key, so a
small batch reads only the files and pages that contain its keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.exact import to_cents
from gradehouse.functions.grades import AT_RISK_THRESHOLD, mean_cents, mean_grade
from gradehouse.operators.changes import apply_changes, get_latest_records
from gradehouse.operators.joins import even_join
from gradehouse.operators.picking import filter_by_keys
from gradehouse.operators.staging import stage
from gradehouse.plans.facts import get_grades_with_credit, get_enrolled_students
from gradehouse.plans.journals import (
    DELETE_OPERATION,
    flag_deletes,
    filter_to_changed_grades,
)
from gradehouse.plans.quality import DEFAULT_THRESHOLD, compute_missing_rates
from gradehouse.sinks.warehouse import Target, Warehouse, open_warehouse
from gradehouse.sources.schemas import JOURNAL_ORDER
from gradehouse.sources.school import School, Source, open_school
from gradehouse.streaming.running import AVAILABLE_NOW, Pace

DAILY_REPORTS_TABLE = "qc_report_par_jour"
COUNTED_CHANGES_TABLE = "qc_report_par_jour_changements"
LATEST_CHANGES_TABLE = "note_dernier_etat"
AT_RISK_TABLE = "etudiants_a_risque"
STUDENT_TOTALS_TABLE = "etudiants_a_risque_cumuls"
APPLIED_CHANGES_TABLE = "etudiants_a_risque_changements"


def stream_quality_monitor(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: Pace = AVAILABLE_NOW,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Maintain one missing-grade report per change date, recomputed when late changes arrive.

    Deletes have no grade value and are ignored. Redelivered changes are deduplicated.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)

    def process_batch(journal_df: DataFrame, batch_id: int) -> None:
        change_day = F.col("modifie_le").cast("date").alias("change_day")
        changes_df = journal_df.where(F.col("operation") != DELETE_OPERATION).select(
            "id_journal", change_day, "valeur"
        )
        # Duplicates share the same change date, so only read state within the batch's date range.
        min_day, max_day = changes_df.agg(
            F.min("change_day"), F.max("change_day")
        ).first()
        in_date_range = F.col("change_day").between(min_day, max_day)
        new_changes_df = changes_df.distinct()
        if COUNTED_CHANGES_TABLE in warehouse:
            counted_df = (
                warehouse.read(COUNTED_CHANGES_TABLE)
                .where(in_date_range)
                .select("id_journal")
            )
            new_changes_df = even_join(
                new_changes_df, counted_df, "id_journal", "left_anti"
            )
        warehouse.append(COUNTED_CHANGES_TABLE, new_changes_df, batch_id)

        counted_df = warehouse.read(COUNTED_CHANGES_TABLE).where(in_date_range)
        reports_df = compute_missing_rates(counted_df, ["change_day"], threshold)
        warehouse.upsert(DAILY_REPORTS_TABLE, reports_df, "change_day")

    return pace.follow(
        school, "note_journal", warehouse, DAILY_REPORTS_TABLE, process_batch
    )


def stream_grade_upsert(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest state of every changed grade.

    Deletes are kept as tombstones. A stale change never overwrites a grade or undoes a delete.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)

    def process_batch(journal_df: DataFrame, batch_id: int) -> None:
        changes_df = journal_df.unionByName(
            _read_stored_changes(warehouse, LATEST_CHANGES_TABLE, journal_df)
        )
        latest_df = get_latest_records(changes_df, ["id_note"], JOURNAL_ORDER)
        warehouse.upsert(
            LATEST_CHANGES_TABLE,
            latest_df,
            "id_note",
            batch=batch_id,
            in_key_order=True,
        )

    return pace.follow(
        school, "note_journal", warehouse, LATEST_CHANGES_TABLE, process_batch
    ).select(
        "id_note",
        "id_journal",
        (F.col("operation") == DELETE_OPERATION).alias("deleted"),
        *("type_evaluation", "date_evaluation", "valeur", "id_etudiant", "id_matiere"),
    )


def stream_students_at_risk(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the list of students with a mean grade below 8.

    Every enrolled student has a running count and sum of grades. Each batch subtracts the old
    values of its grades and adds the new ones, so unchanged grades are not re-aggregated.
    ``newly_at_risk`` flags students who were not at risk before the first journal change.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    if AT_RISK_TABLE not in warehouse:
        warehouse.replace(
            STUDENT_TOTALS_TABLE, _compute_initial_totals(school).orderBy("id_etudiant")
        )
        warehouse.replace(
            AT_RISK_TABLE,
            _select_at_risk_students(warehouse.read(STUDENT_TOTALS_TABLE)),
        )

    def process_batch(journal_df: DataFrame, batch_id: int) -> None:
        applied_df = _read_stored_changes(warehouse, APPLIED_CHANGES_TABLE, journal_df)
        latest_df = stage(
            get_latest_records(
                journal_df.unionByName(applied_df), ["id_note"], JOURNAL_ORDER
            )
        )
        old_df = apply_changes(
            filter_to_changed_grades(school["note"], latest_df),
            flag_deletes(applied_df),
            "id_note",
        )
        new_df = latest_df.where(F.col("operation") != DELETE_OPERATION).select(
            *old_df.columns
        )
        signed_df = new_df.withColumn("sign", F.lit(1)).unionByName(
            old_df.withColumn("sign", F.lit(-1))
        )

        deltas_df = stage(
            _compute_signed_totals(school, signed_df, "more_notes", "more_cents")
        )
        previous_totals_df = stage(
            filter_by_keys(
                warehouse.read(STUDENT_TOTALS_TABLE), deltas_df, "id_etudiant"
            )
        )
        totals_df = even_join(previous_totals_df, deltas_df, "id_etudiant").withColumns(
            {
                "nb_notes": F.col("nb_notes") + F.col("more_notes"),
                "total_cents": F.col("total_cents") + F.col("more_cents"),
            }
        )
        # Write each table before the tables it is derived from, so that a retried batch sees
        # unchanged inputs for any writes that have not yet been committed.
        warehouse.upsert(
            AT_RISK_TABLE,
            _select_at_risk_students(totals_df),
            "id_etudiant",
            among=deltas_df,
            batch=batch_id,
        )
        warehouse.upsert(
            STUDENT_TOTALS_TABLE,
            totals_df,
            "id_etudiant",
            batch=batch_id,
            in_key_order=True,
        )
        warehouse.upsert(
            APPLIED_CHANGES_TABLE,
            latest_df,
            "id_note",
            batch=batch_id,
            in_key_order=True,
        )

    return pace.follow(school, "note_journal", warehouse, AT_RISK_TABLE, process_batch)


def _read_stored_changes(
    warehouse: Warehouse, table: str, journal_df: DataFrame
) -> DataFrame:
    """Return the stored changes for the batch's grades, or no rows if ``table`` does not exist."""
    return (
        filter_to_changed_grades(warehouse.read(table), journal_df)
        if table in warehouse
        else journal_df.limit(0)
    )


def _compute_signed_totals(
    school: School, grades_df: DataFrame, count_col: str, sum_col: str
) -> DataFrame:
    """Compute each student's grade count and sum (in hundredths), weighted by ``sign``."""
    valid_df = get_grades_with_credit(school.replacing(note=grades_df)).dropna(
        subset=["id_etudiant", "valeur"]
    )
    return valid_df.groupBy("id_etudiant").agg(
        F.sum("sign").alias(count_col),
        F.sum(F.col("sign") * to_cents(F.col("note"))).alias(sum_col),
    )


def _compute_initial_totals(school: School) -> DataFrame:
    grades_df = school["note"].withColumn("sign", F.lit(1))
    sums_df = _compute_signed_totals(school, grades_df, "nb_notes", "total_cents")
    totals_df = (
        get_enrolled_students(school)
        .select("id_etudiant")
        .join(sums_df, "id_etudiant", "left")
    )
    return totals_df.fillna(0).withColumn("listed_at_start", _is_at_risk())


def _is_at_risk() -> Column:
    return (F.col("nb_notes") > 0) & (mean_cents() < AT_RISK_THRESHOLD * 100)


def _select_at_risk_students(totals_df: DataFrame) -> DataFrame:
    newly_at_risk = (~F.col("listed_at_start")).alias("newly_at_risk")
    return totals_df.where(_is_at_risk()).select(
        "id_etudiant", "nb_notes", mean_grade(), newly_at_risk
    )
