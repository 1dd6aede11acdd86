"""Anomaly detection for assessments whose grades suggest a data entry error or irregular marking.

An assessment is one class's grades for one subject, date and evaluation type. Its grades are
compared with the expected grades for the same students and subject, so a weak class or a hard
subject is not an anomaly. Normal variation is then estimated across all assessments using
quartiles, which are robust to outliers. Small assessments have more sampling noise, so they need
a larger deviation to be flagged.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.grades import is_valid_grade
from gradehouse.models.expectations import GradeModel, get_attributed_grades
from gradehouse.operators.joins import even_join
from gradehouse.operators.portions import in_portions
from gradehouse.operators.sizes import is_broadcastable
from gradehouse.operators.skew import find_hot_keys
from gradehouse.operators.staging import stage, stage_in_buckets
from gradehouse.sources.school import School, Source, open_school

ASSESSMENT_KEY = ("id_classe", "id_matiere", "date_evaluation", "type_evaluation")

# A standard normal variable exceeds this threshold about 3 times in a million.
DEFAULT_Z_THRESHOLD = 4.5

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SCALE = 0.05


def unusual_marking_detection(
    spark: SparkSession, source: Source, limit: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return every assessment, however small, with an anomaly ``score`` in standard deviations.

    Scores above ``limit`` are ``flagged``, and ``reasons`` lists the anomaly types: ``too_high``,
    ``too_low``, ``too_uniform``, ``too_erratic``, ``many_missing`` or ``many_off_scale``.
    """
    school = open_school(spark, source)
    grades_df = _bucket_grades_by_student(school)
    model = GradeModel.fit(grades_df.where(is_valid_grade(F.col("valeur"))))
    # Attach the class id to the student effects, so grades are joined to students only once.
    classes_df = school["etudiant"].select("id_etudiant", "id_classe")
    students_df = stage(even_join(classes_df, model.students, "id_etudiant", "left"))
    predictions_df = replace(model, students=students_df).predict(grades_df, "expected")
    # Each class is now spread over all tasks, so partial aggregates would be larger than the input.
    keyed_df = predictions_df.dropna(subset=ASSESSMENT_KEY)
    keyed_df = in_portions(
        keyed_df, ASSESSMENT_KEY, spread_by="id_note", source=school["note"]
    )
    assessments_df = stage(_summarize_assessments(keyed_df))

    z_scores = _anomaly_z_scores(assessments_df)
    scored_df = assessments_df.withColumns(z_scores).withColumn(
        "score", F.greatest(F.lit(0.0), *z_scores)
    )
    return scored_df.select(
        *ASSESSMENT_KEY,
        *(
            "nb_rows",
            "nb_missing",
            "nb_off_scale",
            "moyenne",
            "expected_mean",
            "std_dev",
            "score",
        ),
        (F.col("score") > limit).alias("flagged"),
        F.concat_ws(
            ",", *(F.when(F.col(name) > limit, name) for name in z_scores)
        ).alias("reasons"),
    )


def _bucket_grades_by_student(school: School) -> DataFrame:
    """Bucket the attributed grades so that model fitting and the student join share one shuffle.

    A hot student key would skew a bucket, so the grades are then left as is and the join is salted.
    """
    grades_df = get_attributed_grades(school)
    if is_broadcastable(school["note"]) or find_hot_keys(grades_df, ["id_etudiant"]):
        return grades_df
    bucketed_df = stage_in_buckets(
        grades_df.drop("id_note", "note", "id_professeur"), "id_etudiant"
    )
    # The id is costly to store and only used to salt hot keys, so a row hash works just as well.
    bucketed_df = bucketed_df.withColumn("id_note", F.xxhash64(*bucketed_df.columns))
    return get_attributed_grades(school.replacing(note=bucketed_df))


def _summarize_assessments(grades_df: DataFrame) -> DataFrame:
    valid_grade = F.when(is_valid_grade(F.col("note")), F.col("note"))
    residual = valid_grade - F.col("expected")
    return grades_df.groupBy(*ASSESSMENT_KEY).agg(
        F.count("*").alias("nb_rows"),
        F.count(valid_grade).alias("nb_valid"),
        F.count_if(F.isnull("note")).alias("nb_missing"),
        F.count_if(~is_valid_grade(F.col("note"))).alias("nb_off_scale"),
        F.avg(valid_grade).alias("moyenne"),
        (F.avg(valid_grade) - F.avg(residual)).alias("expected_mean"),
        F.stddev(valid_grade).alias("std_dev"),
        F.stddev(residual).alias("scatter"),
    )


def _anomaly_z_scores(assessments_df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each anomaly type."""
    # The cube root of a variance is approximately normal (Wilson and Hilferty, 1931).
    features = {
        "shift": F.col("moyenne") - F.col("expected_mean"),
        "spread": F.col("std_dev") ** (2 / 3),
        "scatter": F.col("scatter") ** (2 / 3),
    }
    count_cols = ("nb_missing", "nb_off_scale")
    baseline = assessments_df.agg(
        *(
            _rounded_quantile(value, 0.5).alias(name)
            for name, value in features.items()
        ),
        _robust_scale(features["shift"]).alias("shift_scale"),
        _rounded_quantile(F.col("nb_valid"), 0.5).alias("size"),
        *(
            ((F.sum(name) + 1) / (F.sum("nb_rows") + 2)).alias(name)
            for name in count_cols
        ),
    ).first()

    # The variance of a mean has a between-assessment component, independent of the number of
    # grades, and a within-assessment component from per-grade noise.
    within_var = (baseline.scatter or 0.0) ** 3
    between_var = max(
        baseline.shift_scale**2 - within_var / (baseline.size or 1), _MIN_SCALE**2
    )
    sqrt_dof = F.sqrt(F.col("nb_valid") - 1)
    inverse_std_error = 1 / F.sqrt(
        between_var + F.try_divide(F.lit(within_var), "nb_valid")
    )
    weights = {"shift": inverse_std_error, "spread": sqrt_dof, "scatter": sqrt_dof}
    weighted = {
        name: (features[name] - F.lit(baseline[name])) * weights[name]
        for name in features
    }
    scale_exprs = (_robust_scale(value).alias(name) for name, value in weighted.items())
    scales = assessments_df.agg(*scale_exprs).first()
    shift, spread, scatter = (value / scales[name] for name, value in weighted.items())
    return {
        "too_high": shift,
        "too_low": -shift,
        "too_uniform": -spread,
        "too_erratic": scatter,
        "many_missing": _positive_deviance_residual(
            F.col("nb_missing"), F.lit(baseline["nb_missing"])
        ),
        "many_off_scale": _positive_deviance_residual(
            F.col("nb_off_scale"), F.lit(baseline["nb_off_scale"])
        ),
    }


def _rounded_quantile(value: Column, probabilities: float | list[float]) -> Column:
    """Compute quantiles weighted by valid grade count. Rounding limits the aggregation state."""
    return F.percentile(F.round(value, 2), probabilities, F.col("nb_valid"))


def _robust_scale(value: Column) -> Column:
    quartiles = _rounded_quantile(value, [0.25, 0.75])
    return F.greatest((quartiles[1] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SCALE))


def _positive_deviance_residual(count: Column, rate: Column) -> Column:
    """Return the binomial deviance residual of a count above its baseline rate, otherwise 0."""
    row_count = F.col("nb_rows")

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    deviance = 2 * (
        deviance_term(count, row_count * rate)
        + deviance_term(row_count - count, row_count * (1 - rate))
    )
    return F.when(count > row_count * rate, F.sqrt(F.abs(deviance))).otherwise(0.0)
