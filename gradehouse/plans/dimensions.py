"""Builders for the six dimension tables. Strings are not normalized and compare by code point."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.functions.dates import calendar_parts
from gradehouse.operators.numbering import add_row_numbers, assign_surrogate_keys
from gradehouse.operators.staging import stage_unless_small
from gradehouse.sources.schemas import STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import School

STUDENT_DIM_TABLE = "dim_etudiant"
TEACHER_DIM_TABLE = "dim_enseignant"
CLASS_DIM_TABLE = "dim_classe"
SUBJECT_DIM_TABLE = "dim_matiere"


@dataclass(frozen=True)
class DerivedDimension:
    """A dimension derived from the distinct values of one column of the grades table."""

    table: str
    column: str
    key: str
    attributes: Callable[[Column], dict[str, Column]] | None = None

    def members(self, grades: DataFrame, start: int = 1) -> DataFrame:
        """Return distinct values with surrogate keys from ``start``, ascending with nulls last."""
        keyed = assign_surrogate_keys(grades, self.column, self.key, start)
        return (
            keyed.withColumns(self.attributes(F.col(self.column)))
            if self.attributes
            else keyed
        )


TIME_DIMENSION = DerivedDimension(
    "dim_temps", "date_evaluation", "id_DimTemps", calendar_parts
)
EVALUATION_TYPE_DIMENSION = DerivedDimension(
    "dim_type_evaluation", "type_evaluation", "id_DimTypeEvaluation"
)
DERIVED_DIMENSIONS = (TIME_DIMENSION, EVALUATION_TYPE_DIMENSION)


def get_derived_dimension_values(grades: DataFrame) -> DataFrame:
    """Return distinct (date, evaluation type) pairs, so both dimensions can share one scan."""
    columns = (dimension.column for dimension in DERIVED_DIMENSIONS)
    return stage_unless_small(grades.select(*columns).distinct())


def build_student_members(students: DataFrame, start: int = 1) -> DataFrame:
    """Build student dimension rows with surrogate keys from ``start``, in student ID order.

    The class is omitted because it is stored on the fact table.
    """
    details = students.select("id_etudiant", *STUDENT_DETAIL_COLUMNS)
    return add_row_numbers(details, ["id_etudiant"], "id_DimEtudiant", start)


def student_dimension(school: School) -> DataFrame:
    """Build the student dimension, including students with no class or grades."""
    return build_student_members(school["etudiant"])


def teacher_dimension(school: School) -> DataFrame:
    """Build the teacher dimension, keyed by source ID."""
    teachers = school["professeur"].withColumnRenamed("id_professeur", "id_enseignant")
    return _with_natural_key(teachers, "id_DimEnseignant")


def class_dimension(school: School) -> DataFrame:
    """Build the class dimension with level and track, keyed by source ID."""
    return _with_natural_key(school["classe"], "id_DimClasse")


def subject_dimension(school: School) -> DataFrame:
    """Build the subject dimension, keyed by source ID, with the coefficient as ``credit``."""
    subjects = school["matiere"].withColumnRenamed("coefficient", "credit")
    return _with_natural_key(subjects, "id_DimMatiere")


def time_dimension(school: School) -> DataFrame:
    """Build the time dimension (year, month, half-year) from all grades, even rejected ones."""
    return TIME_DIMENSION.members(school["note"])


def evaluation_type_dimension(school: School) -> DataFrame:
    """Build the evaluation type dimension from all grades, even rejected ones.

    Different spellings are treated as distinct types.
    """
    return EVALUATION_TYPE_DIMENSION.members(school["note"])


DIMENSION_BUILDERS: dict[str, Callable[[School], DataFrame]] = {
    STUDENT_DIM_TABLE: student_dimension,
    TEACHER_DIM_TABLE: teacher_dimension,
    CLASS_DIM_TABLE: class_dimension,
    SUBJECT_DIM_TABLE: subject_dimension,
    TIME_DIMENSION.table: time_dimension,
    EVALUATION_TYPE_DIMENSION.table: evaluation_type_dimension,
}


def _with_natural_key(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(df.columns[0]).alias(key), "*")
