"""School-wide summary metrics and spot checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.grades import PASS_MARK, grade_total_aggs
from gradehouse.plans.gradebook import FactSource, open_gradebook
from gradehouse.sources.school import Source, open_school


def source_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students, subjects and grades in the source, for reconciling a load."""
    school = open_school(spark, source)
    tables = {"etudiants": "etudiant", "matieres": "matiere", "notes": "note"}
    counts = (
        school[table].agg(F.count("*").alias(name)) for name, table in tables.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    return combined.agg(*(F.max(name).alias(name) for name in tables))


def passing_grade_count(
    spark: SparkSession, source: FactSource, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Count all facts and passing facts. A null grade never counts as a pass."""
    return (
        open_gradebook(spark, source)
        .facts()
        .agg(
            F.count("*").alias("nb_faits"),
            F.count_if(F.col("note") >= pass_mark).alias("nb_reussites"),
        )
    )


def global_mean(spark: SparkSession, source: FactSource) -> DataFrame:
    """Return the unrounded mean of all facts with a non-null grade, or null if there are none."""
    totals = open_gradebook(spark, source).marked().agg(*grade_total_aggs())
    return totals.select(
        F.try_divide("total_cents", F.col("nb_notes") * 100).alias("moyenne")
    )


def sample_document(spark: SparkSession, source: FactSource) -> DataFrame:
    """Return the fact with the lowest id, as a spot check that is deterministic across loads."""
    return open_gradebook(spark, source).fact_table().orderBy("id_fait").limit(1)
