"""Data quality metrics: grade null rates, which can block a load, and dimension null profiles."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.dates import calendar_parts
from gradehouse.functions.exact import percentage, rounded_ratio
from gradehouse.functions.text import quoted_col
from gradehouse.plans.dimensions import (
    CLASS_DIM_TABLE,
    DIMENSION_BUILDERS,
    EVALUATION_TYPE_DIMENSION,
    STUDENT_DIM_TABLE,
    SUBJECT_DIM_TABLE,
    TEACHER_DIM_TABLE,
    TIME_DIMENSION,
)
from gradehouse.sources.schemas import STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import Source, open_school

# Table and ID of the latest report, its status values, and the maximum allowed grade null rate.
REPORTS_TABLE = "qc_report"
LATEST_REPORT = "dernier_rapport"
STATUS_PASSED = "OK"
STATUS_FAILED = "ANOMALIE"
DEFAULT_THRESHOLD = 0.20


def count_missing_grades(
    grades: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count total and null grades per group."""
    return grades.groupBy(*group_cols).agg(
        F.count("*").alias("note_total"),
        F.count_if(F.isnull("valeur")).alias("valeur_null"),
    )


def compute_missing_rates(
    grades: DataFrame,
    group_cols: Sequence[Column | str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the grade count, null count, null rate and quality status per group."""
    return with_quality_status(count_missing_grades(grades, group_cols), threshold)


def with_quality_status(counts: DataFrame, threshold: float) -> DataFrame:
    """Add the null rate and quality status to the output of ``count_missing_grades``.

    The rate is rounded to four decimal places before comparison with ``threshold``. Zero grades
    count as 100% missing, so that an empty source cannot wipe the warehouse.
    """
    null_rate = F.coalesce(
        rounded_ratio(F.col("valeur_null"), F.col("note_total"), 4), F.lit(1.0)
    )
    status = F.when(null_rate > threshold, STATUS_FAILED).otherwise(STATUS_PASSED)
    return counts.withColumns({"valeur_null_rate": null_rate, "statut": status})


def build_quality_report(
    counts: DataFrame, threshold: float, run_time: datetime
) -> DataFrame:
    """Build the single-row quality report.

    ``counts`` is the output of ``count_missing_grades`` over all grades, with any grouping.
    """
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("note_total", "valeur_null")
    )
    return with_quality_status(counts.agg(*totals), threshold).select(
        F.lit(LATEST_REPORT).alias("_id"),
        F.lit(run_time.astimezone(UTC).isoformat(timespec="microseconds")).alias(
            "horodatage"
        ),
        "note_total",
        "valeur_null",
        "valeur_null_rate",
        F.lit(float(threshold)).alias("seuil_null_rate"),
        "statut",
    )


def null_field_stats(fields: Sequence[str]) -> Column:
    """Aggregate null counts and percentages into an array, omitting fields with no nulls."""
    names, row_count = sorted(fields), F.count("*")

    def build_field_stats(field: Column, non_null_count: Column) -> Column:
        return F.struct(
            field.alias("field"),
            (row_count - non_null_count).alias("null_count"),
            row_count.alias("row_count"),
            percentage(row_count - non_null_count, row_count, places=1).alias(
                "null_pct"
            ),
        )

    counts = F.array(*(F.count(quoted_col(name)) for name in names))
    return F.filter(
        F.zip_with(F.lit(names), counts, build_field_stats), lambda x: x.null_count > 0
    )


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null counts and percentages for the fields with nulls in the six dimensions."""
    school = open_school(spark, source)
    dates = school["note"].select(TIME_DIMENSION.column).distinct()
    # Surrogate keys are never null, so skip generating them for profiling.
    dim_dfs = {
        STUDENT_DIM_TABLE: school["etudiant"].select(*STUDENT_DETAIL_COLUMNS),
        **{
            table: DIMENSION_BUILDERS[table](school)
            for table in (TEACHER_DIM_TABLE, CLASS_DIM_TABLE, SUBJECT_DIM_TABLE)
        },
        TIME_DIMENSION.table: dates.withColumns(
            calendar_parts(F.col(TIME_DIMENSION.column))
        ),
        EVALUATION_TYPE_DIMENSION.table: school["note"]
        .select(EVALUATION_TYPE_DIMENSION.column)
        .distinct(),
    }
    profiles = (
        dim_df.agg(null_field_stats(dim_df.columns).alias("fields")).select(
            F.lit(table).alias("table_name"), F.inline("fields")
        )
        for table, dim_df in dim_dfs.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def quality_by_subject_month(
    spark: SparkSession, source: Source, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Check the grade null rate per subject and month to find gaps the overall rate hides."""
    month_cols = [
        F.year("date_evaluation").alias("annee"),
        F.month("date_evaluation").alias("mois"),
    ]
    return compute_missing_rates(
        open_school(spark, source)["note"], ["id_matiere", *month_cols], threshold
    )
