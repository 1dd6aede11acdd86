"""Parsing and validation of the raw feeds: grade sheets and JSON student documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.text import is_blank, parse_date, parse_integer, parse_number
from gradehouse.operators.changes import get_latest_records
from gradehouse.operators.documents import (
    to_json_document,
    profile_fields,
    parse_documents,
)
from gradehouse.sources.schemas import STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import School, Source, open_school

# Matches numbers from 0 to 20 as text, since a double cannot tell 20.000000000000000001 from 20.
VALID_GRADE_PATTERN = r"\A(\+?0*(1?[0-9](\.[0-9]+)?|20(\.0+)?)|-0+(\.0+)?)\z"

_RAW_DETAILS_SCHEMA = ", ".join(f"{name} string" for name in STUDENT_DETAIL_COLUMNS)


def cast_sheet_lines(lines: DataFrame) -> DataFrame:
    """Cast grade sheet lines to the warehouse types. Unparseable values become null."""
    return lines.select(
        "id_ligne",
        parse_integer(F.trim("id_note")).alias("id_fait"),
        "type_evaluation",
        parse_date(F.trim("date_evaluation")).alias("date_evaluation"),
        parse_number(F.trim("valeur")).alias("note"),
        "id_etudiant",
        parse_integer(F.trim("id_matiere")).alias("id_matiere"),
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``, naming each line's first invalid column, if any. Blank grades are valid."""
    rejection_rules = {
        "id_note": parse_integer(F.trim("id_note")).isNull(),
        "type_evaluation": is_blank(F.col("type_evaluation")),
        "date_evaluation": parse_date(F.trim("date_evaluation")).isNull(),
        "valeur": ~(
            is_blank(F.col("valeur")) | F.trim("valeur").rlike(VALID_GRADE_PATTERN)
        ),
        "id_etudiant": is_blank(F.col("id_etudiant")),
        "id_matiere": parse_integer(F.trim("id_matiere")).isNull(),
    }
    reason = F.coalesce(
        *(F.when(failed, column) for column, failed in rejection_rules.items())
    )
    return lines.withColumn("reason", reason)


def get_latest_student_documents(school: School) -> DataFrame:
    """Return the latest document for each student, with its fields as unvalidated strings.

    Payloads that are not JSON objects with a string ``id_etudiant`` are ignored.
    """
    schema = f"id_etudiant variant, {_RAW_DETAILS_SCHEMA}"
    student_id = F.col("document.id_etudiant")
    documents = (
        parse_documents(school["etudiant_json"], "contenu", schema)
        .where(F.schema_of_variant(student_id) == "STRING")
        .select(
            student_id.cast("string").alias("id_etudiant"),
            *(f"document.{name}" for name in STUDENT_DETAIL_COLUMNS),
            "id_envoi",
        )
    )
    return get_latest_records(documents, ["id_etudiant"], ["id_envoi"]).drop("id_envoi")


def typed_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Convert all grade sheet lines to the warehouse schema. Unparseable values become null."""
    return cast_sheet_lines(open_school(spark, source)["note_texte"])


def rows_to_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each student to a JSON document, preserving null fields."""
    document = to_json_document("id_etudiant", *STUDENT_DETAIL_COLUMNS)
    return open_school(spark, source)["etudiant"].select(
        "id_etudiant", document.alias("document")
    )


def documents_to_rows(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Each delivered student document as a typed row, flagged if it is not a JSON object.

    With ``strict``, such a delivery fails the job instead.
    """
    payloads = open_school(spark, source)["etudiant_json"]
    parsed = parse_documents(
        payloads, "contenu", f"id_etudiant string, {_RAW_DETAILS_SCHEMA}"
    )
    is_valid = F.col("document").isNotNull()
    if strict:
        message = F.format_string("delivery %s is not a JSON object", "id_envoi")
        parsed = parsed.where(F.when(is_valid, True).otherwise(F.raise_error(message)))
    return parsed.select(
        "id_envoi",
        is_valid.alias("valid"),
        "document.id_etudiant",
        "document.nom",
        "document.prenom",
        parse_date(F.col("document.date_naissance")).alias("date_naissance"),
        "document.sexe",
    ).distinct()


def document_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile field presence and null rates in the student documents."""
    return profile_fields(
        open_school(spark, source)["etudiant_json"].distinct(), "contenu"
    )
