"""Source data quality check, and the quality gate that blocks a load when the check fails."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.staging import create_small_df
from gradehouse.plans.quality import (
    DEFAULT_THRESHOLD,
    STATUS_FAILED,
    LATEST_REPORT,
    REPORTS_TABLE,
    count_missing_grades,
    build_quality_report,
)
from gradehouse.sinks.warehouse import NotStoredError, Target, Warehouse, open_warehouse
from gradehouse.sources.school import Source, open_school

log = logging.getLogger(__name__)

# Timestamp of the 2025-26 year-end run, and a threshold that allows almost no missing grades.
YEAR_END_RUN = datetime.fromisoformat("2026-07-15T02:30:00.250000+00:00")
STRICT_THRESHOLD = 0.01


class MissingReportError(NotStoredError):
    """Raised when the quality gate is evaluated before any quality check has run."""


def quality_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    threshold: float = DEFAULT_THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute the null rate of the source grades and publish it as the latest quality report.

    The report timestamp is ``run_time``, which defaults to now. Other stored reports are kept.
    """
    warehouse = open_warehouse(spark, target)
    counts = count_missing_grades(open_school(spark, source)["note"])
    publish_report(warehouse, counts, threshold, run_time)
    return read_latest_report(warehouse)


def publish_report(
    warehouse: Warehouse, counts: DataFrame, threshold: float, run_time: datetime | None
) -> None:
    """Upsert the latest report, given the ``count_missing_grades`` result for all grades."""
    report = build_quality_report(counts, threshold, run_time or datetime.now(UTC))
    materialized_report = create_small_df(
        warehouse.spark, [report.first()], report.schema.toDDL()
    )
    warehouse.upsert(REPORTS_TABLE, materialized_report, "_id")


def year_end_quality_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the year-end quality report with a fixed timestamp, so reruns are reproducible."""
    return quality_report(spark, source, target, run_time=YEAR_END_RUN)


def gate_verdict(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Look up the quality gate's metrics by key, running the check only if it has never run."""
    warehouse = open_warehouse(spark, target)
    if REPORTS_TABLE not in warehouse:
        quality_report(spark, source, warehouse)
    return read_latest_report(warehouse).drop("horodatage")


def read_latest_report(warehouse: Warehouse) -> DataFrame:
    """Read the latest stored quality report."""
    return warehouse.read(REPORTS_TABLE).where(F.col("_id") == LATEST_REPORT)


def check_quality_gate(warehouse: Warehouse) -> tuple[bool, Row]:
    """Return ``(gate_passed, report)``, based solely on the latest stored quality report.

    Only an explicit failure status blocks the load. Report freshness is not checked.
    """
    report = (
        read_latest_report(warehouse).first() if REPORTS_TABLE in warehouse else None
    )
    if report is None:
        raise MissingReportError(
            f"no quality report in {warehouse.root}; run the check first"
        )
    gate_passed = report.statut != STATUS_FAILED
    log.log(
        logging.INFO if gate_passed else logging.WARNING,
        "quality gate: %s",
        report.asDict(),
    )
    return gate_passed, report


def quality_gate(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD, STRICT_THRESHOLD),
) -> DataFrame:
    """Run the quality check and gate for each threshold, and count the grades allowed to load."""
    school = open_school(spark, source)
    warehouse = open_warehouse(spark, target)
    results = []
    for run_number, threshold in enumerate(thresholds, start=1):
        quality_report(spark, school, warehouse, threshold)
        gate_passed, report = check_quality_gate(warehouse)
        report_values = report.seuil_null_rate, report.valeur_null_rate, report.statut
        results.append(
            (
                run_number,
                *report_values,
                gate_passed,
                school["note"].count() if gate_passed else 0,
            )
        )
    return create_small_df(
        spark,
        results,
        "run int, seuil_null_rate double, valeur_null_rate double, statut string, "
        "proceed boolean, released_rows bigint",
    )
