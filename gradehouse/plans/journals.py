"""Derive the current and historical state of grades and students from the CDC journals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.functions.dates import ntz_epoch_seconds
from gradehouse.operators.changes import DELETED_COL, apply_changes, get_latest_records
from gradehouse.operators.joins import even_join
from gradehouse.operators.picking import filter_by_keys
from gradehouse.operators.staging import stage_unless_small
from gradehouse.operators.timelines import Timeline
from gradehouse.sources.schemas import JOURNAL_ORDER, STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import School

# Operation code for a deleted grade. All other operations carry the row's full after-image.
DELETE_OPERATION = "D"


def flag_deletes(journal: DataFrame) -> DataFrame:
    """Add a ``DELETED_COL`` flag that is true for delete operations."""
    return journal.withColumn(DELETED_COL, F.col("operation") == DELETE_OPERATION)


def get_net_grade_changes(journal: DataFrame) -> DataFrame:
    """Return the latest change for each grade, with a ``DELETED_COL`` flag."""
    return flag_deletes(get_latest_records(journal, ["id_note"], JOURNAL_ORDER))


def apply_grade_changes(school: School, changes: DataFrame) -> DataFrame:
    """Apply net changes (upserts and deletes) to the school's grades."""
    return apply_changes(school["note"], changes, "id_note")


def filter_to_changed_grades(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter ``df`` to the grade IDs present in ``changes``.

    Grades are stored sorted by ID, so a selective scan skips most files and pages.
    """
    return filter_by_keys(df, changes, "id_note")


def build_student_versions(school: School) -> DataFrame:
    """Build numbered student versions (SCD Type 2) with contiguous, non-overlapping periods.

    No-op updates do not create a version. A student with no journal entries gets one version from
    the student table, with a null validity period.
    """
    tracked_cols = [*STUDENT_DETAIL_COLUMNS, "id_classe"]
    history = (
        build_student_timeline(school)
        .with_previous(previous=F.struct(*tracked_cols))
        .where(~F.struct(*tracked_cols).eqNullSafe(F.col("previous")))
        .with_number("version")
        .with_next(valid_to=F.col("modifie_le"))
        .select(
            "id_etudiant",
            F.col("version").cast("int"),
            *tracked_cols,
            F.col("modifie_le").alias("valid_from"),
            "valid_to",
        )
    )
    ids_with_history = school["etudiant_journal"].select("id_etudiant").distinct()
    without_history = even_join(
        school["etudiant"], ids_with_history, "id_etudiant", "left_anti"
    )
    return history.unionByName(
        without_history.withColumn("version", F.lit(1)), allowMissingColumns=True
    )


def build_student_timeline(school: School) -> Timeline:
    """Build a timeline of each student's updates, keeping the last journal entry per timestamp."""
    updates = get_latest_records(
        school["etudiant_journal"], ["id_etudiant", "modifie_le"], ["id_journal"]
    )
    events = stage_unless_small(updates).withColumn(
        "second", ntz_epoch_seconds(F.col("modifie_le"))
    )
    return Timeline.of(events, "id_etudiant", "second")
