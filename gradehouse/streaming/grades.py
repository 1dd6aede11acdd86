"""Streaming jobs that ingest new grade files. Late-arriving grades are never dropped."""

from pyspark.sql import DataFrame, SparkSession

from gradehouse.jobs.keys import (
    ensure_surrogate_keys,
    extend_surrogate_keys,
    get_key_generations,
)
from gradehouse.plans.facts import FACT_TABLE, fact_table
from gradehouse.plans.gradebook import SourceGradebook
from gradehouse.plans.indicators import SUBJECT_INDICATORS
from gradehouse.sinks.warehouse import Target, open_warehouse
from gradehouse.sources.school import Source, open_school
from gradehouse.streaming.running import AVAILABLE_NOW, Pace

SUBJECT_TOTALS_TABLE = "cumuls_par_matiere"


def stream_fact_load(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append facts as grades arrive, exactly once across restarts.

    Surrogate keys for dates and evaluation types are assigned up front from the existing grades.
    New values are added to their dimension as they arrive, so a missing key never drops a grade.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    ensure_surrogate_keys(school, warehouse)

    def process_batch(grades_df: DataFrame, batch_id: int) -> None:
        facts_df = fact_table(
            school.replacing(note=grades_df),
            extend_surrogate_keys(warehouse, grades_df),
        )
        if FACT_TABLE not in warehouse:
            warehouse.replace(
                FACT_TABLE, facts_df, batch_id, get_key_generations(warehouse)
            )
        elif warehouse.holds_only_batches(FACT_TABLE):
            warehouse.append(FACT_TABLE, facts_df, batch_id)
        else:
            # Upsert to avoid duplicates: another job has loaded facts, possibly from the same files.
            warehouse.upsert(FACT_TABLE, facts_df, "id_fait", batch=batch_id)

    return pace.follow(school, "note", warehouse, FACT_TABLE, process_batch)


def stream_subject_indicators(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the subject indicators as grades arrive, without double counting.

    The state is one row of exact totals per subject, into which each batch is merged once. Joining
    per micro-batch allows skewed student keys to be detected and salted, unlike a streaming join.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)

    def process_batch(grades_df: DataFrame, batch_id: int) -> None:
        facts_df = SourceGradebook(school.replacing(note=grades_df)).marked()
        by_subject = facts_df.groupBy(
            facts_df["id_matiere"].alias(SUBJECT_INDICATORS.key)
        )
        totals_df = by_subject.agg(*SUBJECT_INDICATORS.measures())
        if SUBJECT_TOTALS_TABLE in warehouse:
            totals_df = SUBJECT_INDICATORS.merged(
                totals_df.unionByName(warehouse.read(SUBJECT_TOTALS_TABLE))
            )
        warehouse.replace(SUBJECT_TOTALS_TABLE, totals_df, batch_id)
        warehouse.replace(
            SUBJECT_INDICATORS.table,
            SUBJECT_INDICATORS.published(warehouse.read(SUBJECT_TOTALS_TABLE)),
        )

    return pace.follow(
        school, "note", warehouse, SUBJECT_INDICATORS.table, process_batch
    )
