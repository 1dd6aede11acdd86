"""Command-line interface. Each command starts a Spark session and calls a library function."""

import logging
import os
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradehouse.catalog import JOBS, REPORTS, STREAMS
from gradehouse.jobs.backfill import capture_changes
from gradehouse.jobs.gate import check_quality_gate, quality_report
from gradehouse.jobs.keys import StaleKeysError
from gradehouse.jobs.publishing import (
    migrate_to_store,
    mirror_warehouse,
    table_migration,
)
from gradehouse.jobs.refresh import (
    fact_and_indicator_load,
    publish_indicators,
    warehouse_refresh,
)
from gradehouse.jobs.verification import warehouse_audit, warehouse_census
from gradehouse.operators.staging import stage, temporary_staging
from gradehouse.options import (
    EXIT_AUDIT_FAILED,
    EXIT_QUALITY_GATE_FAILED,
    MONGO_URI_ENV_VAR,
    PASSWORD_ENV_VAR,
    parse_options,
)
from gradehouse.session import build_session
from gradehouse.sinks.document_store import MongoStore
from gradehouse.sinks.warehouse import NotStoredError, Warehouse
from gradehouse.sources.database import Database
from gradehouse.sources.school import Source, open_school
from gradehouse.streaming.running import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gradehouse").setLevel(logging.INFO)
    spark = build_session(f"gradehouse {options.command}")
    warehouse = (
        Warehouse(spark, options.target, options.format) if options.target else None
    )
    try:
        with temporary_staging():
            return _run_command(spark, options, warehouse)
    except (NotStoredError, StaleKeysError) as error:
        raise SystemExit(f"gradehouse: {error}") from error


def _run_command(
    spark: SparkSession, options: Namespace, warehouse: Warehouse | None
) -> int:
    match options.command:
        case "gate":
            gate_passed, _ = check_quality_gate(warehouse)
            return 0 if gate_passed else EXIT_QUALITY_GATE_FAILED
        case "audit":
            audit_results = stage(warehouse_audit(spark, warehouse))
            audit_results.orderBy("table_name", "rule").show(
                options.show, truncate=False
            )
            return (
                0
                if audit_results.where("violations > 0").isEmpty()
                else EXIT_AUDIT_FAILED
            )
        case "obsolete":
            for table in warehouse.tables():
                for folder in warehouse.obsolete_folders(table):
                    print(folder)
        case _:
            _get_result(spark, options, warehouse).show(options.show, truncate=False)
    return 0


def _get_result(
    spark: SparkSession, options: Namespace, warehouse: Warehouse | None
) -> DataFrame:
    source = _resolve_source(options)
    job_args = spark, source, warehouse
    match options.command:
        case "refresh":
            summary = warehouse_refresh(
                *job_args, options.threshold, options.run_time, options.gate_dimensions
            )
            if options.mirror:
                written_tables = (
                    row.table_name
                    for row in summary.collect()
                    if row.status == "written"
                )
                mirror_warehouse(
                    warehouse, _create_mongo_store(options), written_tables
                )
            return summary
        case "qc":
            return quality_report(*job_args, options.threshold, options.run_time)
        case "load":
            return fact_and_indicator_load(*job_args)
        case "migrate" if options.mirror:
            return migrate_to_store(
                spark,
                source,
                options.query,
                _create_mongo_store(options),
                options.collection,
                options.split_by,
            )
        case "migrate":
            return table_migration(
                *job_args, options.query, options.collection, options.split_by
            )
        case "capture":
            old_df, new_df = (
                open_school(spark, src)[options.table]
                for src in (options.previous, source)
            )
            return capture_changes(
                warehouse, options.table, old_df, new_df, key=new_df.columns[0]
            )
        case "indicators":
            return warehouse_census(
                spark, warehouse, only=publish_indicators(warehouse)
            )
        case "census":
            return warehouse_census(spark, warehouse)
        case "sql":
            return (open_school(spark, source) if source else warehouse).sql(
                options.query
            )
        case "mirror":
            return mirror_warehouse(warehouse, _create_mongo_store(options))
        case "job":
            return JOBS[options.name](*job_args, **options.settings)
        case "stream":
            trigger_config = Pace(options.every, options.files_per_batch)
            return STREAMS[options.name](*job_args, trigger_config, **options.settings)
    report = REPORTS[options.name](spark, source or warehouse, **options.settings)
    if warehouse is None:
        return report
    warehouse.replace(options.name, report)
    return warehouse.read(options.name)


def _resolve_source(options: Namespace) -> Source | None:
    source_uri = options.source
    if source_uri and source_uri.startswith("jdbc:"):
        return Database(
            source_uri, options.user, os.getenv(PASSWORD_ENV_VAR), options.connections
        )
    return source_uri


def _create_mongo_store(options: Namespace) -> MongoStore:
    return MongoStore(os.environ[MONGO_URI_ENV_VAR], options.mirror)
