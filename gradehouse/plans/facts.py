"""Build the fact table from source grades.

A grade is loaded as a fact if it has a date and an evaluation type, its subject exists, and its
student exists and belongs to an existing class. Null and out-of-range values are accepted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.joins import lookup
from gradehouse.operators.portions import in_portions
from gradehouse.operators.sizes import is_broadcastable
from gradehouse.operators.skew import find_hot_keys, get_slice_count
from gradehouse.operators.staging import stage
from gradehouse.plans.dimensions import DERIVED_DIMENSIONS, get_derived_dimension_values
from gradehouse.sources.school import School, Source, open_school

FACT_TABLE = "fait_notes"

# Maps each fact column to its source column. The student foreign key is the source ID, so facts
# join to dim_etudiant.id_etudiant. Grades do not reference a teacher.
FACT_COLUMNS = {
    "id_fait": "id_note",
    "note": "note",
    "credit": "credit",
    "id_DimTemps_Fk": "id_DimTemps",
    "id_DimTypeEvaluation_FK": "id_DimTypeEvaluation",
    "id_DimEtudiant_FK": "id_etudiant",
    "id_DimMatiere_FK": "id_matiere",
    "id_DimClasse_FK": "id_classe",
}

# Both surrogate key mappings share one aggregation of the grades. The student and class joins
# salt their hot keys to mitigate skew.
FACT_QUERY = """
WITH observed AS (
    SELECT DISTINCT date_evaluation, type_evaluation FROM note
), keys AS (
    SELECT date_evaluation, type_evaluation,
           dense_rank() OVER (ORDER BY date_evaluation NULLS LAST) AS day_key,
           dense_rank() OVER (ORDER BY type_evaluation NULLS LAST) AS kind_key
    FROM observed
), classes AS (
    SELECT id_classe, explode(sequence(0, {class_salts} - 1)) AS class_salt FROM classe
), students AS (
    SELECT *, pmod(hash(id_etudiant), {class_salts}) AS class_salt FROM etudiant
), enrolled AS (
    SELECT id_etudiant, id_classe, explode(sequence(0, {student_salts} - 1)) AS salt
    FROM students SEMI JOIN classes USING (id_classe, class_salt)
), grades AS (
    SELECT *, pmod(hash(id_note), {student_salts}) AS salt FROM note
)
SELECT id_note AS id_fait, valeur AS note, coefficient AS credit,
       day_key AS id_DimTemps_Fk, kind_key AS id_DimTypeEvaluation_FK,
       id_etudiant AS id_DimEtudiant_FK, id_matiere AS id_DimMatiere_FK,
       id_classe AS id_DimClasse_FK
FROM grades
JOIN enrolled USING (id_etudiant, salt)
JOIN matiere USING (id_matiere)
JOIN keys USING (date_evaluation, type_evaluation)
"""


def get_enrolled_students(school: School, *detail_cols: str) -> DataFrame:
    """Return the student ID, class ID and ``detail_cols`` of students in an existing class.

    ``detail_cols`` may come from the student or class table.
    """
    students = school["etudiant"]
    classes = school["classe"]
    columns = ["id_etudiant", "id_classe", *detail_cols]
    if set(detail_cols) <= set(students.columns):
        class_ids = classes.select("id_classe")
        enrolled = lookup(
            students, class_ids, "id_classe", "left_semi", spread_by="id_etudiant"
        )
        return enrolled.select(*columns)
    # Spark estimates an inner join's size as the product of its inputs; stage for the actual size.
    return stage(
        lookup(students, classes, "id_classe", spread_by="id_etudiant").select(*columns)
    )


def join_to_grades(
    school: School, grades: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows derived from the school's grades to ``lookup_df`` on a source grade column."""
    join_keys = school["note"].select(on)
    if not is_broadcastable(lookup_df) and is_broadcastable(join_keys):
        # For a small batch of grades, pre-filter the lookup table to avoid shuffling all of it.
        lookup_df = lookup_df.join(join_keys, on, "left_semi")
    return lookup(grades, lookup_df, on, how, spread_by="id_note", probe=join_keys)


def get_grades_with_credit(school: School) -> DataFrame:
    """Return grades that have a date, an evaluation type and an existing subject.

    Adds the subject's ``credit``, and the grade value cast to double as ``note``.
    """
    grades = school["note"].where(
        "date_evaluation IS NOT NULL AND type_evaluation IS NOT NULL"
    )
    subjects = school["matiere"].select(
        "id_matiere", F.col("coefficient").alias("credit")
    )
    joined = join_to_grades(school, grades, subjects, "id_matiere")
    return joined.withColumn("note", F.col("valeur").cast("double"))


def with_surrogate_keys(
    school: School, grades: DataFrame, dim_dfs: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Add time and evaluation type surrogate keys from ``dim_dfs``, which are built if omitted."""
    if dim_dfs is None:
        values = get_derived_dimension_values(school["note"])
        dim_dfs = [dimension.members(values) for dimension in DERIVED_DIMENSIONS]
    for dimension, dim_df in zip(DERIVED_DIMENSIONS, dim_dfs, strict=True):
        key_mapping = dim_df.select(dimension.column, dimension.key)
        grades = join_to_grades(school, grades, key_mapping, dimension.column)
    return grades


def fact_table(
    school: School, dim_dfs: Sequence[DataFrame] | None = None, by_student: bool = False
) -> DataFrame:
    """Build the fact table.

    Args:
        dim_dfs: the time and evaluation type dimensions. Built from the grades if omitted.
        by_student: cluster facts by student. This reduces file and shuffle sizes and lets
            per-student totals be aggregated locally within each partition.
    """
    # The student join may shuffle, so run it last, after surrogate keys replace the wider strings.
    keyed = with_surrogate_keys(school, get_grades_with_credit(school), dim_dfs)
    if by_student:
        keyed = in_portions(
            keyed, ["id_etudiant"], spread_by="id_note", source=school["note"]
        )
    facts = join_to_grades(school, keyed, get_enrolled_students(school), "id_etudiant")
    if by_student:
        facts = facts.sortWithinPartitions("id_etudiant", "id_matiere", "id_note")
    return facts.select(
        *(F.col(source).alias(name) for name, source in FACT_COLUMNS.items())
    )


def fact_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Return one fact row per accepted grade, with its credit and five dimension keys."""
    return fact_table(open_school(spark, source))


def fact_grades_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Build the fact table with a single SQL statement, as an independent check of the load.

    The grade keeps its decimal type.
    """
    school = open_school(spark, source)
    query = FACT_QUERY.format(
        student_salts=_salt_count_sql(
            school["note"], school["etudiant"], "id_etudiant"
        ),
        class_salts=_salt_count_sql(school["etudiant"], school["classe"], "id_classe"),
    )
    return school.sql(query)


def _salt_count_sql(df: DataFrame, lookup_df: DataFrame, key: str) -> str:
    """Return a SQL expression for the number of salt buckets per join key value."""
    hot_keys = (
        None if is_broadcastable(lookup_df.select(key)) else find_hot_keys(df, [key])
    )
    if hot_keys is None:
        return "1"
    return f"if(xxhash64({key}) IN ({', '.join(map(str, hot_keys.hashes))}), {get_slice_count(df)}, 1)"
