"""Data quality checks on the source tables and source-to-fact reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.exact import exact_sum
from gradehouse.functions.text import folded
from gradehouse.operators.joins import even_join
from gradehouse.operators.numbering import get_top_n_per_group
from gradehouse.operators.staging import create_small_df, stage, stage_unless_small
from gradehouse.plans.dimensions import DERIVED_DIMENSIONS, DerivedDimension
from gradehouse.plans.facts import join_to_grades, get_enrolled_students
from gradehouse.plans.journals import apply_grade_changes, get_net_grade_changes
from gradehouse.sources.school import School, Source, open_school

# Foreign keys as (table, column), and the parent table that each key column references.
FOREIGN_KEYS = (
    ("note", "id_etudiant"),
    ("note", "id_matiere"),
    ("note", "id_professeur"),
    ("etudiant", "id_classe"),
    ("enseigner", "id_professeur"),
    ("enseigner", "id_matiere"),
    ("concerner", "id_matiere"),
    ("concerner", "id_classe"),
)
PARENT_TABLES = {
    "id_etudiant": "etudiant",
    "id_matiere": "matiere",
    "id_professeur": "professeur",
    "id_classe": "classe",
}


def missing_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source grades with a null value, for follow-up."""
    grades = open_school(spark, source)["note"]
    return grades.where(F.isnull("valeur")).drop("valeur", "id_professeur")


def duplicate_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate grades per student and assessment, which the indicators double-count."""
    natural_key = ["id_etudiant", "id_matiere", "date_evaluation", "type_evaluation"]
    return (
        open_school(spark, source)["note"]
        .dropna(subset=natural_key)
        .groupBy(*natural_key)
        .agg(
            F.count("*").alias("entries"),
            F.min("id_note").alias("first_id"),
            F.max("id_note").alias("last_id"),
            F.max_by("valeur", "id_note").alias("last_valeur"),
            (~F.min("valeur").eqNullSafe(F.max("valeur"))).alias("conflicting"),
        )
        .where(F.col("entries") > 1)
    )


def mistyped_student_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find unmatched student ids in the grades and suggest corrections.

    The load drops these grades. ``candidates`` counts the known ids that differ only in case and
    padding, and ``suggested_id`` is set when there is exactly one.
    """
    school = open_school(spark, source)
    known_ids = school["etudiant"].select("id_etudiant")
    grade_counts = (
        school["note"].dropna(subset="id_etudiant").groupBy("id_etudiant").count()
    )
    unmatched = even_join(grade_counts, known_ids, "id_etudiant", "left_anti")

    normalized_id = folded(F.col("id_etudiant")).alias("spelling")
    candidates = known_ids.groupBy(normalized_id).agg(
        F.count("*").alias("candidates"), F.min("id_etudiant").alias("least")
    )
    return even_join(
        unmatched.select("*", normalized_id), candidates, "spelling", "left"
    ).select(
        "id_etudiant",
        F.col("count").alias("dropped_rows"),
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("least")).alias("suggested_id"),
    )


def source_fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile source grades with facts per subject: dropped rows, null and non-null facts."""
    is_fact, value = F.col("is_fact"), F.col("valeur")
    return (
        _with_fact_flag(open_school(spark, source))
        .groupBy("id_matiere")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(~is_fact).alias("dropped_rows"),
            F.count_if(is_fact & value.isNull()).alias("null_facts"),
            F.count_if(is_fact & value.isNotNull()).alias("nb_notes"),
            F.zeroifnull(exact_sum(value)).alias("source_sum"),
            F.zeroifnull(exact_sum(F.when(is_fact, value))).alias("fact_sum"),
        )
    )


def referential_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null rows, orphans and unreferenced parent rows for each foreign key.

    Child and parent key counts for all foreign keys are unioned and aggregated to avoid joins.
    """
    school = open_school(spark, source)

    def count_key_values(
        table: str, column: str, fk_name: str, is_child: bool
    ) -> DataFrame:
        counts = school[table].groupBy(column).count()
        return counts.select(
            F.lit(fk_name).alias("link"),
            F.col(column).cast("string").alias("value"),
            (F.col("count") * int(is_child)).alias("children"),
            (F.col("count") * int(not is_child)).alias("parents"),
        )

    foreign_keys = {
        f"{table}.{column}": (table, column) for table, column in FOREIGN_KEYS
    }
    count_dfs = [
        count_key_values(table, column, fk_name, is_child)
        for fk_name, (child_table, column) in foreign_keys.items()
        for table, is_child in ((child_table, True), (PARENT_TABLES[column], False))
    ]
    # A zero-count row keeps a foreign key in the report even if both its tables are empty.
    zero_counts = create_small_df(
        spark,
        [(fk_name, None, 0, 0) for fk_name in foreign_keys],
        count_dfs[0].schema.toDDL(),
    )
    key_counts = (
        reduce(DataFrame.unionByName, count_dfs, zero_counts)
        .groupBy("link", "value")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    child_count = F.col("children")
    parent_count = F.col("parents")
    is_orphan = F.isnotnull("value") & (parent_count == 0)
    return key_counts.groupBy("link").agg(
        F.sum(child_count).alias("child_rows"),
        F.sum(F.when(F.isnull("value"), child_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(is_orphan, child_count).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.sum(F.when(child_count == 0, parent_count).otherwise(0)).alias(
            "unused_parents"
        ),
    )


def surrogate_key_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find dates and types whose surrogate keys in the facts would go stale on a blocked refresh.

    A blocked refresh rebuilds the dimensions from the updated grades but keeps the old facts. A
    null ``new_key`` means that the member no longer exists in the dimension.
    """
    school = open_school(spark, source)
    columns = [dimension.column for dimension in DERIVED_DIMENSIONS]
    fact_counts = (
        _with_fact_flag(school)
        .groupBy(*columns)
        .agg(F.count_if("is_fact").alias("facts"))
    )
    changes = stage_unless_small(get_net_grade_changes(school["note_journal"]))
    updated_values = apply_grade_changes(school, changes).select(*columns).distinct()
    combined = stage(fact_counts.unionByName(updated_values, allowMissingColumns=True))
    before = combined.where(F.isnotnull("facts"))
    after = combined.where(F.isnull("facts"))

    def detect_key_drift(dimension: DerivedDimension) -> DataFrame:
        old_keys = dimension.members(before).withColumnRenamed(dimension.key, "old_key")
        new_keys = dimension.members(after).withColumnRenamed(dimension.key, "new_key")
        return (
            before.where(F.col("facts") > 0)
            .groupBy(dimension.column)
            .agg(F.sum("facts").alias("nb_faits"))
            .join(old_keys, dimension.column)
            .join(new_keys, dimension.column, "left")
            .where(~F.col("old_key").eqNullSafe(F.col("new_key")))
            .select(
                F.lit(dimension.table).alias("dimension"),
                F.col(dimension.column).cast("string").alias("member"),
                "old_key",
                "new_key",
                "nb_faits",
            )
        )

    return reduce(DataFrame.unionByName, map(detect_key_drift, DERIVED_DIMENSIONS))


def audit_sample(
    spark: SparkSession, source: Source, count: int = 20, seed: int = 42
) -> DataFrame:
    """Return a random sample of grades stratified by subject, to check against the graded papers.

    Rows are selected by a hash of the seed and grade id, so the sample is reproducible on any
    cluster.
    """
    grades = open_school(spark, source)["note"].where(F.isnotnull("id_matiere"))
    subject_counts = grades.groupBy("id_matiere").agg(
        F.count("*").alias("subject_rows")
    )
    hashed_grades = grades.withColumn("ticket", F.xxhash64(F.lit(seed), "id_note"))
    sample = get_top_n_per_group(
        hashed_grades, "id_matiere", ["ticket", "id_note"], count, "draw"
    )
    return sample.join(subject_counts, "id_matiere").select(
        "id_matiere", "draw", "subject_rows", "id_note", "id_etudiant", "valeur"
    )


def _with_fact_flag(school: School) -> DataFrame:
    """Return all grades, with ``is_fact`` flagging those that the load accepts."""
    grades = school["note"]
    subjects = school["matiere"].select(
        "id_matiere", F.lit(True).alias("subject_known")
    )
    students = get_enrolled_students(school).select(
        "id_etudiant", F.lit(True).alias("enrolled")
    )
    for lookup_table, join_key in ((subjects, "id_matiere"), (students, "id_etudiant")):
        grades = join_to_grades(school, grades, lookup_table, join_key, "left")
    required_columns = (
        "date_evaluation",
        "type_evaluation",
        "subject_known",
        "enrolled",
    )
    return grades.withColumn(
        "is_fact", reduce(and_, map(F.isnotnull, required_columns))
    )
