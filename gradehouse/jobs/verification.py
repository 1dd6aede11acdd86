"""Read-only validation checks to run against a warehouse after a load."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.jobs.refresh import OUTPUT_TABLES, warehouse_refresh
from gradehouse.operators.staging import create_small_df
from gradehouse.plans.dimensions import (
    CLASS_DIM_TABLE,
    EVALUATION_TYPE_DIMENSION,
    DERIVED_DIMENSIONS,
    STUDENT_DIM_TABLE,
    SUBJECT_DIM_TABLE,
    TIME_DIMENSION,
)
from gradehouse.plans.facts import FACT_TABLE
from gradehouse.plans.gradebook import StoredGradebook
from gradehouse.plans.indicators import (
    STUDENT_INDICATORS,
    SUBJECT_INDICATORS,
    IndicatorTable,
)
from gradehouse.sinks.warehouse import Target, open_warehouse
from gradehouse.sources.school import Source

# Maps each foreign key of the fact table to the dimension table and column it references.
FACT_FOREIGN_KEYS = {
    "id_DimTemps_Fk": (TIME_DIMENSION.table, TIME_DIMENSION.key),
    "id_DimTypeEvaluation_FK": (
        EVALUATION_TYPE_DIMENSION.table,
        EVALUATION_TYPE_DIMENSION.key,
    ),
    "id_DimEtudiant_FK": (STUDENT_DIM_TABLE, "id_etudiant"),
    "id_DimMatiere_FK": (SUBJECT_DIM_TABLE, "id_DimMatiere"),
    "id_DimClasse_FK": (CLASS_DIM_TABLE, "id_DimClasse"),
}


def warehouse_census(
    spark: SparkSession, target: Target, only: Collection[str] = ()
) -> DataFrame:
    """Recount the rows of every table in the warehouse, or of those listed in ``only``."""
    warehouse = open_warehouse(spark, target)
    tables = [table for table in warehouse.tables() if not only or table in only]
    row_counts = (
        warehouse.read(table).agg(F.lit(table), F.count("*")) for table in tables
    )
    empty_df = create_small_df(spark, [], "table_name string, row_count bigint")
    return reduce(DataFrame.union, row_counts, empty_df)


def warehouse_audit(spark: SparkSession, target: Target) -> DataFrame:
    """Return the ``checked`` and ``violations`` counts for each star schema integrity rule.

    Checks that primary keys are unique, fact foreign keys exist in their dimensions, date and type
    surrogate keys have not been reassigned, and each indicator table reconciles with the facts.
    A blocked or interrupted refresh can violate every rule except primary key uniqueness.
    """
    warehouse = open_warehouse(spark, target)
    tables = {table: warehouse.read(table) for table in OUTPUT_TABLES}
    renumbered_count = len(StoredGradebook(warehouse).renumbered())
    check_results = [
        create_small_df(
            spark,
            [
                (
                    FACT_TABLE,
                    "keys keep their meaning",
                    len(DERIVED_DIMENSIONS),
                    renumbered_count,
                )
            ],
            "table_name string, rule string, checked bigint, violations bigint",
        ),
        *(_check_unique_key(table, df) for table, df in tables.items()),
        *(
            _check_foreign_key(
                tables[FACT_TABLE], foreign_key, tables[dimension].select(key)
            )
            for foreign_key, (dimension, key) in FACT_FOREIGN_KEYS.items()
        ),
        *(
            _reconcile_indicators(
                tables[FACT_TABLE], indicators, tables[indicators.table]
            )
            for indicators in (SUBJECT_INDICATORS, STUDENT_INDICATORS)
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def census_after_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh a warehouse regardless of missing grades, then count the rows of its tables."""
    warehouse = open_warehouse(spark, target)
    warehouse_refresh(spark, source, warehouse, threshold=1)
    return warehouse_census(spark, warehouse)


def audit_after_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh a warehouse regardless of missing grades, then audit its keys and indicators."""
    warehouse = open_warehouse(spark, target)
    warehouse_refresh(spark, source, warehouse, threshold=1)
    return warehouse_audit(spark, warehouse)


def _check_unique_key(table: str, df: DataFrame) -> DataFrame:
    primary_key = df.columns[0]
    violations = F.col("count") - F.isnotnull(primary_key).cast("long")
    return _summarize_check(
        df.groupBy(primary_key).count(), table, "unique key", violations
    )


def _check_foreign_key(
    facts: DataFrame, foreign_key: str, dimension_keys: DataFrame
) -> DataFrame:
    known_keys = (
        dimension_keys.toDF(foreign_key).distinct().withColumn("known", F.lit(True))
    )
    key_counts = (
        facts.groupBy(foreign_key).count().join(known_keys, foreign_key, "left")
    )
    return _summarize_check(
        key_counts,
        FACT_TABLE,
        f"{foreign_key} resolves",
        F.when(F.isnull("known"), F.col("count")),
    )


def _reconcile_indicators(
    facts: DataFrame, indicators: IndicatorTable, stored_df: DataFrame
) -> DataFrame:
    expected_df = indicators.of(facts).select(
        indicators.key, F.struct("*").alias("fresh")
    )
    stored_df = stored_df.select(indicators.key, F.struct("*").alias("stored"))
    joined_df = expected_df.join(stored_df, indicators.key, "full").withColumn(
        "count", F.lit(1)
    )
    is_mismatch = ~F.col("fresh").eqNullSafe(F.col("stored"))
    return _summarize_check(
        joined_df, indicators.table, "matches the facts", is_mismatch.cast("long")
    )


def _summarize_check(
    key_counts: DataFrame, table: str, rule: str, violations: Column
) -> DataFrame:
    """Aggregate the per-key row ``count`` and violations into one summary row for a rule."""
    return key_counts.agg(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.zeroifnull(F.sum("count")).alias("checked"),
        F.zeroifnull(F.sum(violations)).alias("violations"),
    )
