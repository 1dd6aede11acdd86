"""Tests on physical plans, to catch performance regressions that results alone would not show."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from gradehouse.jobs.refresh import warehouse_refresh
from gradehouse.operators.joins import MAX_HASH_JOIN_BYTES, even_join
from gradehouse.operators.sizes import shuffle_tasks
from gradehouse.operators.staging import stage
from gradehouse.plans.facts import fact_grades, fact_grades_sql
from gradehouse.plans.facts_sql import FACTS_CTE
from gradehouse.plans.gradebook import SourceGradebook
from gradehouse.plans.indicators import student_indicators, subject_indicators
from gradehouse.plans.journals import filter_to_changed_grades
from gradehouse.reports.audits import audit_sample, missing_grades
from gradehouse.reports.history import class_at_grade_date
from gradehouse.reports.students import bottom_k_students
from gradehouse.reports.subjects import monthly_subject_trend, top_students_per_subject
from gradehouse.sources.school import open_school
from tests.comparing import assert_matches_sql
from tests.conditions import NO_BROADCAST_CONF, NO_COALESCING_CONF, configured


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_grade_scans(df):
    """Return the descriptions of the plan nodes that scan the source grades."""
    return [
        node for node in get_query_plan(df).split("\n\n") if "/note.parquet" in node
    ]


@pytest.mark.parametrize(
    ("share", "join"),
    [(0.001, "BroadcastHashJoin"), (1, "ShuffledHashJoin"), (1.1, "SortMergeJoin")],
)
def test_hash_join_is_used_only_when_build_side_fits_per_task(spark, share, join):
    left_df = spark.range(10**12)
    right_df = spark.range(
        int(share * MAX_HASH_JOIN_BYTES * shuffle_tasks(left_df) / 8)
    )
    assert join in get_query_plan(even_join(left_df, right_df, "id"))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_school):
    [scan] = get_grade_scans(subject_indicators(spark, small_school))
    assert "IsNotNull(valeur)" in scan
    assert "id_note" not in scan and "id_professeur" not in scan
    [scan] = get_grade_scans(missing_grades(spark, small_school))
    assert "IsNull(valeur)" in scan


def test_changed_grades_filter_pushes_down_id_range(spark, small_school):
    changes_df = spark.range(700, 900).toDF("id_note")
    [scan] = get_grade_scans(
        filter_to_changed_grades(open_school(spark, small_school)["note"], changes_df)
    )
    assert "GreaterThanOrEqual(id_note,700), LessThanOrEqual(id_note,899)" in scan


def test_sparse_key_lookup_skips_files_in_sorted_table(spark, warehouse):
    unsorted_df = spark.range(8000).toDF("id_note").repartition(8)
    with configured(spark, NO_COALESCING_CONF):
        warehouse.upsert("states", unsorted_df, "id_note", in_key_order=True)
    matched_df = filter_to_changed_grades(
        warehouse.read("states"), unsorted_df.where("id_note IN (3, 5, 7990)")
    )
    assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 8000 / 3


def test_sql_fact_query_scans_grades_twice(spark, small_school):
    assert len(get_grade_scans(fact_grades_sql(spark, small_school))) == 2


def test_refresh_scans_grades_twice(spark, worked_school, warehouse):
    school = open_school(spark, worked_school)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = school["note"].mapInArrow(count_rows, school["note"].schema)
    warehouse_refresh(spark, school.replacing(note=instrumented_df), warehouse)
    assert rows_read.value == 2 * school["note"].count()


def test_small_dimensions_are_broadcast(spark, small_school):
    assert set(
        re.findall(r"\w+Join", get_query_plan(fact_grades(spark, small_school)))
    ) == {"BroadcastHashJoin"}


def test_small_batch_prefilters_students_with_broadcast_semi_join(spark, medium_school):
    school = open_school(spark, medium_school)
    batch_df = stage(school["note"].where("id_note < 200"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        facts_df = SourceGradebook(school.replacing(note=batch_df)).facts()
        semi_join_pattern = r"BroadcastHashJoin\nLeft keys \[1\]: \[id_etudiant.*\n.*\nJoin type: LeftSemi"
        assert re.search(semi_join_pattern, get_query_plan(facts_df))
        expected_sql = (
            f"{FACTS_CTE} SELECT id_note, id_classe FROM facts WHERE id_note < 200"
        )
        assert_matches_sql(
            facts_df.select("id_note", "id_classe"), medium_school, expected_sql
        )


def test_grades_are_aggregated_before_student_join(spark, small_school):
    plan = get_query_plan(student_indicators(spark, small_school))
    assert plan.index("partial_count") < plan.index("Left keys [1]: [id_etudiant")


@pytest.mark.parametrize("report", [audit_sample, top_students_per_subject])
def test_window_group_limit_is_applied_before_shuffle(spark, small_school, report):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(report(spark, small_school))
    )


def test_bottom_k_students_avoids_full_sort(spark, small_school):
    assert "TakeOrderedAndProject" in get_query_plan(
        bottom_k_students(spark, small_school)
    )


def test_warehouse_report_does_not_read_student_dimension(
    spark, worked_school, warehouse
):
    warehouse_refresh(spark, worked_school, warehouse)
    tables = {
        file.split("/")[-3]
        for file in monthly_subject_trend(spark, warehouse).inputFiles()
    }
    assert tables == {"fait_notes", "dim_temps", "dim_type_evaluation"}


@pytest.mark.parametrize("query", [fact_grades, fact_grades_sql, class_at_grade_date])
def test_hot_student_key_does_not_skew_partitions(spark, crowded_school, query):
    # Simulate a large school: only tables that AQE finds to be tiny at runtime are broadcast.
    settings = (
        NO_BROADCAST_CONF | NO_COALESCING_CONF | {"spark.sql.shuffle.partitions": "16"}
    )
    with configured(
        spark, settings | {"spark.sql.adaptive.autoBroadcastJoinThreshold": "16k"}
    ):
        partition_counts = (
            query(spark, crowded_school)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    partition_sizes = [row["count"] for row in partition_counts]
    assert max(partition_sizes) < sum(partition_sizes) / 5
