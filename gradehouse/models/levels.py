"""Student mean grades, adjusted for subject difficulty.

Each grade is modelled as the global mean plus a student effect plus a subject effect, and all
effects are fitted jointly by ridge regression. Given the subject effects, each student effect is a
regularized mean, so only the subject effects need an iterative solver. The conjugate gradient
method runs on Spark tables, in the same way for any number of students and subjects.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gradehouse.functions.grades import is_valid_grade
from gradehouse.models.expectations import get_attributed_grades
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.portions import in_portions
from gradehouse.operators.staging import stage, stage_in_buckets
from gradehouse.sources.school import Source, open_school

DEFAULT_PENALTY = 5.0

# The solver has converged once refitting any one subject would change its effect by less than this.
TOLERANCE = 1e-5


def adjusted_grade_levels(
    spark: SparkSession, source: Source, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute each student's mean over valid grades, adjusted to average subject difficulty."""
    if penalty <= 0:
        raise ValueError("without a positive penalty, the effects are not unique")
    grades_df = get_attributed_grades(open_school(spark, source)).where(
        is_valid_grade(F.col("valeur"))
    )
    grades_df = in_portions(grades_df, ["id_etudiant"], spread_by="id_note")
    agg_exprs = F.count("*").alias("n"), F.sum("note").alias("total")
    # Bucket by student to avoid reshuffling the totals, as long as the subjects can be broadcast.
    totals_df = stage_in_buckets(
        grades_df.groupBy("id_etudiant", "id_matiere").agg(*agg_exprs), "id_etudiant"
    )
    (global_mean,) = totals_df.agg(F.zeroifnull(F.sum("total") / F.sum("n"))).first()
    centred_total = F.col("total") - F.col("n") * global_mean

    effects_df = _solve_subject_effects(totals_df, centred_total, penalty)
    student_effect = F.sum(centred_total - F.col("n") * F.col("effect")) / (
        F.sum("n") + penalty
    )
    return (
        lookup(totals_df, effects_df, "id_matiere", spread_by="id_etudiant")
        .groupBy("id_etudiant")
        .agg(
            F.sum("n").alias("nb_notes"),
            (global_mean + student_effect).alias("adjusted_mean"),
        )
    )


def _compute_subject_residuals(
    totals_df: DataFrame, target: Column, penalty: float
) -> DataFrame:
    """Fit student effects to ``target`` and sum the residuals per subject.

    The result has the grade count in ``n`` and the residual sum in ``left``.
    """
    student_window = Window.partitionBy("id_etudiant")
    student_effect = F.sum(target).over(student_window) / (
        F.sum("n").over(student_window) + penalty
    )
    return (
        totals_df.withColumn("left", target - F.col("n") * student_effect)
        .groupBy("id_matiere")
        .agg(F.sum("n").alias("n"), F.sum("left").alias("left"))
    )


def _solve_subject_effects(
    totals_df: DataFrame, centred_total: Column, penalty: float
) -> DataFrame:
    """Solve the normal equations for the subject effects, with the student effects eliminated.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989): each iteration makes one
    pass over the totals, and both inner products are observed while its result is written.
    """
    residual = F.col("residual")
    response = F.col("response")
    preconditioned_residual = residual / (F.col("n") + penalty)
    subjects_df = (
        stage(_compute_subject_residuals(totals_df, centred_total, penalty))
        .withColumnRenamed("left", "residual")
        .withColumns(dict.fromkeys(("effect", "direction", "pull"), F.lit(0.0)))
    )
    error = step_size = None
    while True:
        trial_df = subjects_df.select(
            "id_matiere", preconditioned_residual.alias("trial")
        )
        joined_df = lookup(totals_df, trial_df, "id_matiere", spread_by="id_etudiant")
        residuals_df = _compute_subject_residuals(
            joined_df, F.col("n") * F.col("trial"), penalty
        ).drop("n")
        observation = Observation()
        subjects_df = stage(
            even_join(residuals_df, subjects_df, "id_matiere")
            .withColumn("response", F.col("left") + penalty * preconditioned_residual)
            .drop("left")
            .observe(
                observation,
                F.zeroifnull(F.max(F.abs(preconditioned_residual))).alias(
                    "largest_refit"
                ),
                F.sum(residual * preconditioned_residual).alias("error"),
                F.sum(response * preconditioned_residual).alias("curvature"),
            )
        )
        metrics = observation.get
        if metrics["largest_refit"] < TOLERANCE:
            return subjects_df.select("id_matiere", "effect")
        momentum = metrics["error"] / error if error else 0.0
        error = metrics["error"]
        step_size = error / (
            metrics["curvature"] - (momentum * error / step_size if step_size else 0.0)
        )
        direction = preconditioned_residual + momentum * F.col("direction")
        direction_matvec = response + momentum * F.col("pull")
        subjects_df = subjects_df.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
                "direction": direction,
                "pull": direction_matvec,
            }
        )
