"""Maintain the date and type surrogate keys so that stored facts stay valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.jobs.loading import load_dimensions, run_concurrently
from gradehouse.operators.buckets import BucketSpec
from gradehouse.operators.portions import is_bucketable
from gradehouse.operators.sizes import estimate_partition_count
from gradehouse.operators.staging import stage_unless_small
from gradehouse.plans.dimensions import (
    DERIVED_DIMENSIONS,
    DerivedDimension,
    get_derived_dimension_values,
)
from gradehouse.plans.facts import FACT_TABLE, fact_table
from gradehouse.plans.gradebook import STALE_KEYS_MESSAGE, StoredGradebook
from gradehouse.sinks.warehouse import Warehouse
from gradehouse.sources.school import School


class StaleKeysError(RuntimeError):
    """Raised when new facts would use surrogate keys inconsistent with the stored facts."""


def load_missing_key_dimensions(school: School, warehouse: Warehouse) -> list[str]:
    """Load the time and evaluation type dimensions if missing, and return the names loaded."""
    missing_tables = [
        dimension.table
        for dimension in DERIVED_DIMENSIONS
        if dimension.table not in warehouse
    ]
    if missing_tables:
        load_dimensions(
            school.replacing(note=get_derived_dimension_values(school["note"])),
            warehouse,
            missing_tables,
        )
    return missing_tables


def ensure_surrogate_keys(school: School, warehouse: Warehouse) -> None:
    """Ensure that valid date and type surrogate keys exist before facts are added.

    Raises:
        StaleKeysError: if a key has been reassigned since the stored facts were loaded.
    """
    load_missing_key_dimensions(school, warehouse)
    if FACT_TABLE in warehouse and StoredGradebook(warehouse).renumbered():
        raise StaleKeysError(STALE_KEYS_MESSAGE)


def replace_facts(school: School, warehouse: Warehouse) -> int:
    """Overwrite the fact table using the stored date and type keys, and return its row count."""
    dimension_dfs = [
        warehouse.read(dimension.table) for dimension in DERIVED_DIMENSIONS
    ]
    facts = fact_table(school, dimension_dfs, by_student=True)
    grades, bucket_spec = school["note"], None
    if is_bucketable(grades, "id_etudiant"):
        sort_columns = "id_DimMatiere_FK", "id_fait"
        bucket_spec = BucketSpec(
            estimate_partition_count(grades), "id_DimEtudiant_FK", sort_columns
        )
    return warehouse.replace(
        FACT_TABLE, facts, marks=get_key_generations(warehouse), buckets=bucket_spec
    )


def get_key_generations(warehouse: Warehouse) -> dict[str, str | None]:
    """Return the current generations of the date and type dimensions, as fact table metadata."""
    return {
        dimension.table: warehouse.generation(dimension.table)
        for dimension in DERIVED_DIMENSIONS
    }


def extend_surrogate_keys(warehouse: Warehouse, grades: DataFrame) -> list[DataFrame]:
    """Append new dates and types in ``grades`` to the stored dimensions, and return the dimensions.

    New members are numbered after the highest existing key, so the keys in stored facts stay valid.
    """
    observed_values = get_derived_dimension_values(grades)

    def extend_dimension(dimension: DerivedDimension) -> DataFrame:
        existing_members = warehouse.read(dimension.table)
        distinct_values = observed_values.select(dimension.column).dropna().distinct()
        new_values = stage_unless_small(
            distinct_values.join(existing_members, dimension.column, "left_anti")
        )
        if new_values.isEmpty():
            return existing_members
        new_members = dimension.members(
            new_values, get_next_surrogate_key(existing_members, dimension.key)
        )
        warehouse.append(dimension.table, new_members)
        return warehouse.read(dimension.table)

    return run_concurrently(warehouse.spark, extend_dimension, DERIVED_DIMENSIONS)


def get_next_surrogate_key(dimension_df: DataFrame, key_column: str) -> int:
    """Return the highest surrogate key plus one, or 1 if the dimension is empty."""
    return (dimension_df.agg(F.max(key_column)).first()[0] or 0) + 1
