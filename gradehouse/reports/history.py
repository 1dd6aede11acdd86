"""History reports built from the change journals: class membership and grade corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.dates import school_year
from gradehouse.functions.grades import PASS_MARK
from gradehouse.operators.changes import get_latest_records
from gradehouse.operators.joins import lookup
from gradehouse.operators.numbering import add_row_numbers
from gradehouse.operators.staging import stage_unless_small
from gradehouse.operators.timelines import Timeline
from gradehouse.plans.facts import get_grades_with_credit, get_enrolled_students
from gradehouse.plans.journals import (
    DELETE_OPERATION,
    filter_to_changed_grades,
    build_student_timeline,
)
from gradehouse.sources.schemas import JOURNAL_ORDER
from gradehouse.sources.school import Source, open_school

# Sentinel that sorts before any date expressed in epoch days.
_MIN_EVENT_TIME = -(10**11)


def class_at_grade_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact with the student's class as of the assessment date.

    Journal entries from the assessment date are included. Falls back to the current class if there
    is no entry by that date. The as-of join unions enrolments, journal entries and grades into one
    timeline per student, which shuffles the grades once and avoids pairing each with every entry.
    """
    school = open_school(spark, source)
    enrolments = get_enrolled_students(school).select(
        "id_etudiant",
        F.lit(float(_MIN_EVENT_TIME)).alias("day"),
        F.col("id_classe").alias("enrolment"),
    )
    journal = school["etudiant_journal"].select(
        "id_etudiant", "id_classe", *JOURNAL_ORDER
    )
    journal_with_day = journal.withColumn(
        "day", F.unix_date(F.col("modifie_le").cast("date"))
    )
    daily_versions = stage_unless_small(
        get_latest_records(journal_with_day, ["id_etudiant", "day"], JOURNAL_ORDER)
    ).select(
        "id_etudiant", F.col("day").cast("double"), F.struct("id_classe").alias("save")
    )
    # Salt each grade with a fraction of a day so that a skewed day can also be split.
    # The offset is positive, so grades sort after that day's journal entry.
    day_offset = (F.pmod(F.hash("id_note"), 999_999) + 1) / 1_000_000
    grades = get_grades_with_credit(school).select(
        F.col("id_note").alias("id_fait"),
        "id_etudiant",
        "date_evaluation",
        (F.unix_date("date_evaluation") + day_offset).alias("day"),
    )

    class_events = enrolments.unionByName(daily_versions, allowMissingColumns=True)
    events = grades.unionByName(class_events, allowMissingColumns=True).where(
        F.isnotnull("id_etudiant")
    )
    return (
        Timeline.of(events, "id_etudiant", "day", probe=school["note"])
        .with_previous(current_class=F.col("enrolment"), then=F.col("save"))
        .select(
            "id_fait",
            "id_etudiant",
            "date_evaluation",
            "current_class",
            F.nvl2("then", "then.id_classe", "current_class").alias("class_then"),
            F.isnotnull("then").alias("from_history"),
        )
        .dropna(subset=["id_fait", "current_class"])
    )


def class_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count class transfers per school year, by origin and destination level and track.

    A transfer is a journal entry whose class differs from the student's last recorded class.
    Entries with a null class are skipped, and an unknown class has a null level and track.
    """
    school = open_school(spark, source)
    year = school_year(F.col("modifie_le").cast("date")).alias("school_year")
    transfers = stage_unless_small(
        build_student_timeline(school)
        .with_previous(left=F.col("id_classe"))
        .select(
            year,
            "id_etudiant",
            "id_journal",
            "left",
            F.col("id_classe").alias("joined"),
        )
        .where(F.col("left") != F.col("joined"))
    )
    group_columns = []
    for join_key, prefix in (("left", "from"), ("joined", "to")):
        classes = school["classe"].toDF(
            join_key, f"{prefix}_niveau", f"{prefix}_filiere"
        )
        transfers = lookup(transfers, classes, join_key, "left", spread_by="id_journal")
        group_columns += classes.columns[1:]
    return transfers.groupBy("school_year", *group_columns).agg(
        F.count("*").alias("transfers"),
        F.count_distinct("id_etudiant").alias("students"),
    )


def grade_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return each journal entry that changed an existing grade, with the old and new values.

    ``effect`` is ``now_passes`` or ``now_fails`` when the change crosses the pass mark, which an
    exam board must confirm, and otherwise ``raised``, ``lowered`` or ``withdrawn``. Changes with
    the same timestamp are ordered by journal id. A value that follows a null or a delete is
    compared with the last non-null value.
    """
    school = open_school(spark, source)
    value = F.when(F.col("operation") != DELETE_OPERATION, F.col("valeur")).alias(
        "valeur"
    )
    journal = school["note_journal"].select("id_note", *JOURNAL_ORDER, value)
    original_grades = filter_to_changed_grades(school["note"], journal).select(
        "id_note", "valeur"
    )
    versions = journal.distinct().unionByName(original_grades, allowMissingColumns=True)
    # Unlike timestamps, row numbers are unique, so even simultaneous changes can be split by range.
    versions = add_row_numbers(
        stage_unless_small(versions), [*JOURNAL_ORDER, "id_note"], "turn"
    )

    old, new = F.col("last_mark"), F.col("valeur")
    effect = (
        F.when(
            old.isNull() | (old == new) | new.eqNullSafe(F.col("before.valeur")), None
        )
        .when(new.isNull(), "withdrawn")
        .when((old < PASS_MARK) & (new >= PASS_MARK), "now_passes")
        .when((old >= PASS_MARK) & (new < PASS_MARK), "now_fails")
        .when(new > old, "raised")
        .otherwise("lowered")
    )
    return (
        Timeline.of(versions, "id_note", "turn")
        .with_previous(before=F.struct("valeur"), last_mark=F.col("valeur"))
        .select(
            "id_journal",
            "id_note",
            "modifie_le",
            old.alias("old_valeur"),
            new.alias("new_valeur"),
            effect.alias("effect"),
        )
        .dropna(subset="effect")
    )
