"""Grade count, mean, min, max and pass rate per subject and per student.

Null grades are excluded, so a group with only null grades produces no row. Means are unweighted,
and values outside the grading scale are included.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.grades import (
    PASS_MARK,
    mean_grade,
    merge_grade_totals,
    pass_rate,
    grade_total_aggs,
)
from gradehouse.plans.gradebook import FactSource, open_gradebook


@dataclass(frozen=True)
class IndicatorTable:
    """An indicator table, with one row per value of the fact column ``key``."""

    table: str
    key: str
    with_credits: bool

    def measures(self, pass_mark: float = PASS_MARK) -> list[Column]:
        """Return the aggregate expressions. Credits are summed over all grades, passing or not."""
        min_max = [F.min("note").alias("note_min"), F.max("note").alias("note_max")]
        credits = [F.sum("credit").alias("credits_total")] if self.with_credits else []
        return [*grade_total_aggs(pass_mark), *min_max, *credits]

    def published(self, totals: DataFrame, *group_cols: str) -> DataFrame:
        """Select ``group_cols``, then the table's output columns, from ``measures`` results."""
        credits = ["credits_total"] if self.with_credits else []
        stats = ["nb_notes", mean_grade(), "note_min", "note_max"]
        return totals.select(
            *group_cols, self.key, *stats, *credits, "nb_reussites", pass_rate()
        )

    def merged(self, partials: DataFrame, *group_cols: str) -> DataFrame:
        """Merge partial ``measures`` aggregates computed on disjoint subsets of the facts."""
        min_max = [
            F.min("note_min").alias("note_min"),
            F.max("note_max").alias("note_max"),
        ]
        credits = (
            [F.sum("credits_total").alias("credits_total")] if self.with_credits else []
        )
        return partials.groupBy(*group_cols, self.key).agg(
            *merge_grade_totals(), *min_max, *credits
        )

    def of(self, facts: DataFrame, pass_mark: float = PASS_MARK) -> DataFrame:
        """Compute the indicators for ``facts``."""
        graded = facts.where(F.col("note").isNotNull())
        return self.published(graded.groupBy(self.key).agg(*self.measures(pass_mark)))


SUBJECT_INDICATORS = IndicatorTable(
    "agg_moyenne_par_matiere", "id_DimMatiere_FK", with_credits=False
)
STUDENT_INDICATORS = IndicatorTable(
    "agg_moyenne_par_etudiant", "id_DimEtudiant_FK", with_credits=True
)


def subject_indicators(
    spark: SparkSession, source: FactSource, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Compute the grade count, mean, min, max and pass rate per subject."""
    facts = open_gradebook(spark, source).facts()
    return SUBJECT_INDICATORS.of(
        facts.withColumnRenamed("id_matiere", SUBJECT_INDICATORS.key), pass_mark
    )


def student_indicators(
    spark: SparkSession, source: FactSource, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Compute the grade count, mean, min, max, total credits and pass rate per student."""
    totals = open_gradebook(spark, source).per_student(
        STUDENT_INDICATORS.measures(pass_mark)
    )
    return STUDENT_INDICATORS.published(
        totals.withColumnRenamed("id_etudiant", STUDENT_INDICATORS.key)
    )
