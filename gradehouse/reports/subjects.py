"""Grading reports by subject. All reports include every non-null grade, even if out of range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradehouse.functions.dates import school_year
from gradehouse.functions.exact import to_cents, percentage, rounded_quotient
from gradehouse.functions.grades import (
    EXAM,
    MAX_GRADE,
    HOMEWORK,
    MIN_GRADE,
    PASS_MARK,
    RESIT,
    mean_cents,
    mean_grade,
    pass_rate,
    grade_total_aggs,
)
from gradehouse.functions.text import folded
from gradehouse.operators.cross_products import compute_cross_products
from gradehouse.operators.histograms import (
    build_histogram,
    interpolated_quantile,
    with_mean_and_stddev,
)
from gradehouse.operators.joins import lookup
from gradehouse.operators.numbering import get_top_n_per_group
from gradehouse.operators.staging import stage
from gradehouse.plans.gradebook import FactSource, open_gradebook

# Critical value of the scaled two-sample Kolmogorov-Smirnov statistic at alpha = 0.001.
KS_CRITICAL_VALUE = 1.95


def monthly_subject_trend(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute each subject's monthly mean and pass rate, with a running count and mean."""
    month_cols = [
        F.year("date_evaluation").alias("annee"),
        F.month("date_evaluation").alias("mois"),
    ]
    monthly_totals = (
        open_gradebook(spark, source)
        .marked()
        .groupBy("id_matiere", *month_cols)
        .agg(*grade_total_aggs())
    )
    running_window = Window.partitionBy("id_matiere").orderBy("annee", "mois")
    running_count = F.sum("nb_notes").over(running_window)
    running_total = F.sum("total_cents").over(running_window)
    return monthly_totals.select(
        "id_matiere",
        "annee",
        "mois",
        "nb_notes",
        mean_grade(),
        pass_rate(),
        running_count.alias("running_notes"),
        (rounded_quotient(running_total, running_count) / 100).alias("running_mean"),
    )


def exam_homework_gap(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compare exam and homework grade counts and means for each subject.

    Assessment types are matched ignoring case and padding.
    """
    assessment_types = {"homework": HOMEWORK, "exam": EXAM}
    facts = open_gradebook(spark, source).marked()
    totals_by_raw_type = facts.groupBy("id_matiere", "type_evaluation").agg(
        *grade_total_aggs()
    )
    normalized_type = folded(F.col("type_evaluation"))

    counts, means = {}, {}
    for name, type_value in assessment_types.items():
        count = F.sum(
            F.when(normalized_type == type_value, F.col("nb_notes")).otherwise(0)
        )
        counts[name] = count
        means[name] = rounded_quotient(
            F.sum(F.when(normalized_type == type_value, F.col("total_cents"))), count
        )
    return (
        totals_by_raw_type.groupBy("id_matiere")
        .agg(
            *(count.alias(f"{name}_notes") for name, count in counts.items()),
            *((mean / 100).alias(f"{name}_mean") for name, mean in means.items()),
            ((means["exam"] - means["homework"]) / 100).alias("gap"),
        )
        .where(F.col("homework_notes") + F.col("exam_notes") > 0)
    )


def resit_outcomes(spark: SparkSession, source: FactSource) -> DataFrame:
    """Count students who failed the exam, resat it and then passed, per subject and school year.

    Uses each student's best exam and best resit grade of the year. ``mean_gain`` is the mean
    improvement among students who resat.
    """
    normalized_type = folded(F.col("type_evaluation"))
    grade_cents = to_cents(F.col("note"))
    best_grade_aggs = [
        F.max(F.when(normalized_type == name, grade_cents)).alias(name)
        for name in (EXAM, RESIT)
    ]
    group_cols = [
        "id_matiere",
        school_year(F.col("date_evaluation")).alias("school_year"),
    ]
    best_grades = open_gradebook(spark, source).per_student(
        best_grade_aggs, group_cols, only=normalized_type.isin(EXAM, RESIT)
    )

    exam, resit = F.col(EXAM), F.col(RESIT)
    resit_count = F.count(resit)
    passed_count = F.count_if(resit >= PASS_MARK * 100)
    return (
        best_grades.where(exam < PASS_MARK * 100)
        .groupBy("id_matiere", "school_year")
        .agg(
            F.count("*").alias("failed"),
            resit_count.alias("resat"),
            passed_count.alias("recovered"),
            percentage(passed_count, resit_count).alias("recovery_pct"),
            (rounded_quotient(F.sum(resit - exam), resit_count) / 100).alias(
                "mean_gain"
            ),
        )
    )


def marking_drift(
    spark: SparkSession, source: FactSource, min_distance: float = 0.1
) -> DataFrame:
    """Measure the drift in each subject's grade distribution from the previous school year.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two years'
    empirical CDFs. A subject has ``drifted`` if the distance is both statistically significant and
    at least ``min_distance``, since even tiny differences are significant in large samples.
    """
    year = school_year(F.col("date_evaluation")).alias("year")
    counts = (
        open_gradebook(spark, source)
        .marked()
        .groupBy("id_matiere", year, "note")
        .count()
    )
    # Use each year's counts twice: as that year's sample and as the next year's baseline.
    paired = counts.withColumn(
        "school_year", F.explode(F.array("year", F.col("year") + 1))
    )
    is_current = F.col("year") == F.col("school_year")
    current_count, previous_count = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (is_current, ~is_current)
    )

    window = Window.partitionBy("id_matiere", "school_year")
    cdfs = [
        F.try_divide(n.over(window.orderBy("note")), n.over(window))
        for n in (current_count, previous_count)
    ]
    critical_distance = KS_CRITICAL_VALUE * F.sqrt(
        1 / F.col("nb_notes") + 1 / F.col("previous_notes")
    )
    return (
        paired.withColumn("gap", F.abs(cdfs[0] - cdfs[1]))
        .groupBy("id_matiere", "school_year")
        .agg(
            current_count.alias("nb_notes"),
            previous_count.alias("previous_notes"),
            F.max("gap").alias("distance"),
        )
        .where(F.isnotnull("distance"))
        .withColumn(
            "drifted",
            F.col("distance") >= F.greatest(critical_distance, F.lit(min_distance)),
        )
    )


def grade_distribution(spark: SparkSession, source: FactSource) -> DataFrame:
    """Bin each subject's grades into one-point bands. Bands -1 and 21 hold out-of-range values."""
    grade = F.col("note")
    band = (
        F.when(grade < MIN_GRADE, MIN_GRADE - 1)
        .when(grade > MAX_GRADE, MAX_GRADE + 1)
        .otherwise(grade.cast("int"))
    )
    return build_histogram(
        open_gradebook(spark, source).marked(), ["id_matiere"], band
    ).select(
        "id_matiere",
        F.col("value").alias("band"),
        F.col("tied").alias("nb_notes"),
        percentage(F.col("tied"), F.col("total")).alias("share_pct"),
        percentage(F.col("at_most"), F.col("total")).alias("cumulative_pct"),
    )


def subject_grade_quartiles(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute the exact grade median, quartiles and population standard deviation per subject."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return (
        _build_grade_histogram(open_gradebook(spark, source).marked())
        .groupBy("id_matiere")
        .agg(
            F.max("total").alias("nb_notes"),
            *(
                (interpolated_quantile(q) / 100).alias(name)
                for name, q in quartiles.items()
            ),
            (F.max("deviation") / 100).alias("std_dev"),
        )
    )


def grade_percentile_ranks(spark: SparkSession, source: FactSource) -> DataFrame:
    """Compute each grade's percentile and T-score within its subject, for cross-subject comparison.

    The T-score is 50 at the subject's mean and changes by 10 per standard deviation.
    """
    gradebook = open_gradebook(spark, source)
    facts = gradebook.marked()
    z_score = F.try_divide(F.col("value") - F.col("mean"), "deviation")
    score_lookup = _build_grade_histogram(facts).select(
        "id_matiere",
        "value",
        (100 * F.col("at_most") / F.col("total")).alias("percentile"),
        (50 + 10 * F.zeroifnull(z_score)).alias("t_score"),
    )
    scored_facts = lookup(
        facts.withColumn("value", to_cents(F.col("note"))),
        stage(score_lookup),
        ["id_matiere", "value"],
        spread_by="id_note",
        probe=gradebook.unjoined().withColumn("value", to_cents(F.col("note"))),
    )
    return scored_facts.select(
        F.col("id_note").alias("id_fait"), "id_matiere", "note", "percentile", "t_score"
    )


def top_students_per_subject(
    spark: SparkSession, source: FactSource, count: int = 10
) -> DataFrame:
    """Return the top ``count`` students per subject, ranked by mean, then grade count, then id."""
    student_totals = open_gradebook(spark, source).per_student(
        grade_total_aggs(), ["id_matiere"]
    )
    means = student_totals.select("id_matiere", "id_etudiant", "nb_notes", mean_grade())
    order_by = [F.desc("moyenne"), F.desc("nb_notes"), "id_etudiant"]
    top_students = get_top_n_per_group(means, "id_matiere", order_by, count, "place")
    return top_students.select(
        "id_matiere", "place", "id_etudiant", "nb_notes", "moyenne"
    )


def subject_correlations(
    spark: SparkSession, source: FactSource, min_students: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of students' mean grades for each pair of subjects.

    Each correlation covers the students graded in both subjects, and is null if either side has
    zero variance. The underlying sums use exact integer arithmetic.
    """
    student_totals = open_gradebook(spark, source).per_student(
        grade_total_aggs(), ["id_matiere"]
    )
    mean = mean_cents()
    entry = F.struct(
        F.col("id_matiere").alias("item"),
        F.lit(1).alias("one"),
        mean.alias("mean"),
        (mean * mean).alias("square"),
    )
    # The collected list is bounded: a student has at most one entry per subject in the catalogue.
    vectors = student_totals.groupBy("id_etudiant").agg(
        F.sort_array(F.collect_list(entry))
    )
    products = {
        "n": ("one", "one"),
        "a": ("mean", "one"),
        "b": ("one", "mean"),
        "aa": ("square", "one"),
        "bb": ("one", "square"),
        "ab": ("mean", "mean"),
    }
    sums = compute_cross_products(
        vectors.drop("id_etudiant"), products, "decimal(28,0)", each_pair_once=True
    )
    n, a, b, aa, bb, ab = map(F.col, products)
    denominator = F.sqrt(
        (n * aa - a * a).cast("double") * (n * bb - b * b).cast("double")
    )
    return sums.where(n >= min_students).select(
        F.col("item_a").alias("subject_a"),
        F.col("item_b").alias("subject_b"),
        n.cast("long").alias("students"),
        F.try_divide((n * ab - a * b).cast("double"), denominator).alias("correlation"),
    )


def _build_grade_histogram(facts: DataFrame) -> DataFrame:
    """Build each subject's grade histogram, with mean and standard deviation, in hundredths."""
    return with_mean_and_stddev(
        build_histogram(facts, ["id_matiere"], to_cents(F.col("note"))), ["id_matiere"]
    )
