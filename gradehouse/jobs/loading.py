"""Full reloads of individual tables, with null profiling."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import NamedTuple, Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.staging import stage
from gradehouse.plans.dimensions import (
    CLASS_DIM_TABLE,
    DIMENSION_BUILDERS,
    EVALUATION_TYPE_DIMENSION,
    DERIVED_DIMENSIONS,
    STUDENT_DIM_TABLE,
    SUBJECT_DIM_TABLE,
    TEACHER_DIM_TABLE,
    TIME_DIMENSION,
)
from gradehouse.plans.quality import null_field_stats
from gradehouse.sinks.warehouse import GENERATION, Target, Warehouse, open_warehouse
from gradehouse.sources.school import School, Source, open_school

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


class LoadReport(NamedTuple):
    """Extracted and stored row counts of a reload, with statistics for fields containing nulls."""

    table: str
    extracted: int
    stored: int
    nulls: list[Row]

    def logged(self) -> Self:
        """Log the row counts and a warning for each field containing nulls, then return self."""
        for field_stats in self.nulls:
            log.warning(
                "%s.%s is null in %d of %d rows (%.1f%%)", self.table, *field_stats
            )
        log.info(
            "%s: %d rows extracted, %d stored", self.table, self.extracted, self.stored
        )
        return self


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def observe_load_metrics(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that collects ``rows`` and ``nulls`` on write."""
    observation = Observation()
    metrics = F.count("*").alias("rows"), null_field_stats(df.columns).alias("nulls")
    return df.observe(observation, *metrics), observation


def reload_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    metadata: Mapping[str, object] | None = None,
) -> LoadReport:
    """Overwrite a table, then count its rows. Nulls are reported but never block the write."""
    df, observation = observe_load_metrics(df)
    warehouse.replace(table, df, marks=metadata)
    stored_count = warehouse.recount(table)
    return LoadReport(
        table, observation.get["rows"], stored_count, list(observation.get["nulls"])
    ).logged()


def reload_dimension(school: School, warehouse: Warehouse, table: str) -> LoadReport:
    """Rebuild a dimension table.

    The date and type dimensions keep their generation unless a member is removed or renumbered.
    Stored facts stay valid while the generation is unchanged. No fact references the null member.
    """
    members = DIMENSION_BUILDERS[table](school)
    metadata = {}
    join_keys = {
        dimension.table: [dimension.key, dimension.column]
        for dimension in DERIVED_DIMENSIONS
    }.get(table)
    if join_keys and table in warehouse:
        members = stage(members)
        existing_members = warehouse.read(table).dropna(subset=join_keys)
        if existing_members.join(members, join_keys, "left_anti").isEmpty():
            metadata[GENERATION] = warehouse.generation(table)
    return reload_table(warehouse, table, members, metadata)


def load_dimensions(
    school: School, warehouse: Warehouse, tables: Iterable[str] = DIMENSION_BUILDERS
) -> list[LoadReport]:
    """Rebuild the given dimensions concurrently (all six by default)."""

    def load_dimension(table: str) -> LoadReport:
        return reload_dimension(school, warehouse, table)

    return run_concurrently(school.spark, load_dimension, tables)


def dim_student(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reload the student dimension, with consecutive surrogate keys ordered by student id."""
    return _reload_and_read(spark, source, target, STUDENT_DIM_TABLE)


def dim_teacher(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reload the teacher dimension. Facts do not reference it, since grades have no teacher id."""
    return _reload_and_read(spark, source, target, TEACHER_DIM_TABLE)


def dim_class(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Reload the class dimension, with level and track."""
    return _reload_and_read(spark, source, target, CLASS_DIM_TABLE)


def dim_subject(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reload the subject dimension, with label and credit."""
    return _reload_and_read(spark, source, target, SUBJECT_DIM_TABLE)


def dim_time(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Reload the time dimension from the distinct evaluation dates."""
    return _reload_and_read(spark, source, target, TIME_DIMENSION.table)


def dim_evaluation_type(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reload the evaluation type dimension from the distinct types in the grades."""
    return _reload_and_read(spark, source, target, EVALUATION_TYPE_DIMENSION.table)


def _reload_and_read(
    spark: SparkSession, source: Source, target: Target, table: str
) -> DataFrame:
    warehouse = open_warehouse(spark, target)
    reload_dimension(open_school(spark, source), warehouse, table)
    return warehouse.read(table)
