"""Daily refresh of the whole warehouse, or of only its facts and indicators."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.grades import PASS_MARK
from gradehouse.jobs.gate import check_quality_gate, publish_report
from gradehouse.jobs.keys import (
    extend_surrogate_keys,
    load_missing_key_dimensions,
    replace_facts,
)
from gradehouse.jobs.loading import load_dimensions, run_concurrently
from gradehouse.operators.staging import create_small_df, stage
from gradehouse.plans.dimensions import DIMENSION_BUILDERS, DERIVED_DIMENSIONS
from gradehouse.plans.facts import FACT_TABLE
from gradehouse.plans.indicators import (
    STUDENT_INDICATORS,
    SUBJECT_INDICATORS,
    IndicatorTable,
)
from gradehouse.plans.quality import (
    DEFAULT_THRESHOLD,
    REPORTS_TABLE,
    count_missing_grades,
)
from gradehouse.sinks.warehouse import Target, Warehouse, open_warehouse
from gradehouse.sources.school import School, Source, open_school

log = logging.getLogger(__name__)

# The ten warehouse tables. The first column of each is its primary key.
OUTPUT_TABLES = (
    *DIMENSION_BUILDERS,
    REPORTS_TABLE,
    FACT_TABLE,
    SUBJECT_INDICATORS.table,
    STUDENT_INDICATORS.table,
)


def warehouse_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
    run_time: datetime | None = None,
    gate_dimensions: bool = False,
) -> DataFrame:
    """Rebuild the warehouse: dimensions, quality report, quality gate, then facts and indicators.

    Returns each table's stored row count, and whether it was ``written`` or ``skipped``. A run
    blocked by the quality gate exits normally and leaves the previous facts and indicators in
    place. To recover from an interrupted run, rerun the job.

    Args:
        threshold: the maximum fraction of missing grades that passes the quality gate.
        gate_dimensions: apply the quality gate to the dimensions too. Otherwise a blocked run may
            reassign date and type keys that the existing facts still reference.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    # Scan the grades once for the quality report and both the date and type dimensions.
    grade_counts = stage(
        count_missing_grades(
            school["note"], [dimension.column for dimension in DERIVED_DIMENSIONS]
        )
    )
    aggregated_school = school.replacing(note=grade_counts)
    load_reports = (
        [] if gate_dimensions else load_dimensions(aggregated_school, warehouse)
    )
    publish_report(warehouse, grade_counts, threshold, run_time)
    gate_passed, _ = check_quality_gate(warehouse)
    if gate_passed and gate_dimensions:
        load_reports = load_dimensions(aggregated_school, warehouse)

    written_counts = {report.table: report.stored for report in load_reports} | {
        REPORTS_TABLE: warehouse.count(REPORTS_TABLE)
    }
    if gate_passed:
        written_counts |= publish_facts(school, warehouse)
    summary = (
        (
            (table, written_counts[table], "written")
            if table in written_counts
            else (table, warehouse.count(table), "skipped")
        )
        for table in OUTPUT_TABLES
    )
    return create_small_df(
        spark, summary, "table_name string, row_count bigint, status string"
    )


def publish_facts(school: School, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the fact table and both indicator tables, and return their row counts."""
    row_counts = {FACT_TABLE: replace_facts(school, warehouse)} | publish_indicators(
        warehouse
    )
    log.info("rows stored: %s", row_counts)
    return row_counts


def publish_indicators(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild both indicator tables from the stored facts, and return their row counts.

    Requires no joins. Also use this to update the indicators after an incremental or streaming load.
    """
    facts = warehouse.read(FACT_TABLE)

    def publish_table(indicators: IndicatorTable) -> tuple[str, int]:
        return indicators.table, warehouse.replace(
            indicators.table, indicators.of(facts)
        )

    return dict(
        run_concurrently(
            warehouse.spark, publish_table, (SUBJECT_INDICATORS, STUDENT_INDICATORS)
        )
    )


def fact_and_indicator_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reload the facts and both indicator tables, bypassing the quality gate.

    The time and type dimensions supply the surrogate keys. They are loaded if missing, and
    otherwise extended with any new dates or types. Returns control totals for the three tables,
    whose grade and pass counts match.
    """
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    if len(load_missing_key_dimensions(school, warehouse)) < len(DERIVED_DIMENSIONS):
        extend_surrogate_keys(warehouse, school["note"])
    publish_facts(school, warehouse)
    fact_measures = {
        "nb_notes": F.isnotnull("note"),
        "nb_reussites": F.col("note") >= PASS_MARK,
    }

    def compute_control_totals(table: str) -> DataFrame:
        df = warehouse.read(table)
        return (df.withColumns(fact_measures) if table == FACT_TABLE else df).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            *(
                F.zeroifnull(F.sum(F.col(name).cast("long"))).alias(name)
                for name in fact_measures
            ),
        )

    tables = FACT_TABLE, SUBJECT_INDICATORS.table, STUDENT_INDICATORS.table
    return reduce(DataFrame.unionByName, map(compute_control_totals, tables))
