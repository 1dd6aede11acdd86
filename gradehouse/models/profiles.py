"""K-means clustering of students into profiles by their homework and exam results.

Clusters are initialized from quantiles of overall score rather than from random centroids. The
cost never increases between iterations, and the result is deterministic.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.exact import to_cents
from gradehouse.functions.grades import EXAM, HOMEWORK, is_valid_grade
from gradehouse.functions.text import folded
from gradehouse.operators.staging import stage
from gradehouse.sources.school import Source, open_school

# Stop once an iteration reduces the sum of squared distances by less than this fraction.
MIN_GAIN = 0.005


class Group(NamedTuple):
    """A cluster's centroid, maximum coordinates, and sum of squared distances to the centroid."""

    label: int
    homework: float
    exam: float
    top_homework: float
    top_exam: float
    cost: float


def student_profile_clusters(
    spark: SparkSession, source: Source, profiles: int = 4
) -> DataFrame:
    """Assign students with valid homework and exam grades to profiles numbered from 1 (weakest)."""
    features_df = stage(_build_student_features(open_school(spark, source)["note"]))
    label = _initial_cluster_labels(features_df, profiles)
    clusters = _groups(features_df, label)
    while (previous_cost := _total_cost(clusters)) > 0:
        label = _nearest_centroid(_compute_centroids(clusters, profiles))
        clusters = _groups(features_df, label)
        # While a cluster is empty, keep iterating as long as the cost improves at all.
        required_gain = MIN_GAIN if len(clusters) == profiles else 0
        if _total_cost(clusters) >= (1 - required_gain) * previous_cost:
            break

    ranked_clusters = sorted(
        clusters, key=lambda cluster: cluster.homework + cluster.exam
    )
    labels = F.lit([cluster.label for cluster in ranked_clusters]).cast("array<bigint>")
    return features_df.withColumn(
        "profile", F.array_position(labels, label).cast("int")
    )


def _build_student_features(grades_df: DataFrame) -> DataFrame:
    def mean_grade(evaluation_type: str) -> Column:
        return (
            F.avg(F.when(F.col("kind") == evaluation_type, to_cents(F.col("valeur"))))
            / 100
        )

    return (
        grades_df.where(F.isnotnull("id_etudiant") & is_valid_grade(F.col("valeur")))
        .withColumn("kind", folded(F.col("type_evaluation")))
        .groupBy("id_etudiant")
        .agg(
            mean_grade(HOMEWORK).alias("homework_mean"),
            mean_grade(EXAM).alias("exam_mean"),
        )
        .dropna()
    )


def _initial_cluster_labels(features_df: DataFrame, n_clusters: int) -> Column:
    """Return labels that split students by overall score into clusters of roughly equal size."""
    # In hundredths there are at most 4,001 scores, which bounds the state of an exact percentile.
    score = F.floor(100 * (F.col("homework_mean") + F.col("exam_mean")))
    probabilities = [index / n_clusters for index in range(1, n_clusters + 1)]
    boundaries = features_df.agg(F.percentile(score, probabilities)).first()[0] or []
    return sum(
        ((score > boundary).cast("long") for boundary in boundaries),
        F.lit(0).cast("long"),
    )


def _groups(features_df: DataFrame, label: Column) -> list[Group]:
    feature_cols = "homework_mean", "exam_mean"
    cost = (F.var_pop("homework_mean") + F.var_pop("exam_mean")) * F.count("*")
    stats_df = features_df.groupBy(label).agg(
        *map(F.avg, feature_cols), *map(F.max, feature_cols), cost
    )
    return sorted(Group(*row) for row in stats_df.collect())


def _total_cost(clusters: list[Group]) -> float:
    return sum(cluster.cost for cluster in clusters)


def _compute_centroids(
    clusters: list[Group], n_clusters: int
) -> list[tuple[float, float]]:
    """Return the centroids. If a cluster is empty, add one that splits the highest-cost cluster."""
    centroids = [(cluster.homework, cluster.exam) for cluster in clusters]
    if len(clusters) < n_clusters:
        costliest = max(clusters, key=lambda cluster: cluster.cost)
        if (
            costliest.top_homework - costliest.homework
            > costliest.top_exam - costliest.exam
        ):
            centroids.append((costliest.top_homework, costliest.exam))
        else:
            centroids.append((costliest.homework, costliest.top_exam))
    return centroids


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Return the 1-based index of the nearest centroid."""
    homework = F.col("homework_mean")
    exam = F.col("exam_mean")
    distances = F.array(*((homework - x) ** 2 + (exam - y) ** 2 for x, y in centroids))
    return F.array_position(distances, F.array_min(distances))
