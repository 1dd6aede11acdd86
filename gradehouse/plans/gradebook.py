"""The facts as reports see them: worked out from the source, or read from a loaded warehouse.

Matching every grade with its student is the costliest step of a report on the source. A refresh
has done that once for all, so the same report on the warehouse is little more than a scan.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.portions import in_portions
from gradehouse.plans.dimensions import (
    CLASS_DIM_TABLE,
    DERIVED_DIMENSIONS,
    STUDENT_DIM_TABLE,
    DerivedDimension,
)
from gradehouse.plans.facts import (
    FACT_COLUMNS,
    FACT_TABLE,
    join_to_grades,
    get_grades_with_credit,
    get_enrolled_students,
    fact_table,
)
from gradehouse.sinks.warehouse import Warehouse
from gradehouse.sources.schemas import STUDENT_DETAIL_COLUMNS
from gradehouse.sources.school import School, Source, open_school

STALE_KEYS_MESSAGE = "dates or types were numbered anew after the facts were loaded; load the facts again"


class Gradebook(ABC):
    """Exposes facts with their source column names, plus ``note``, ``credit`` and ``id_classe``."""

    @abstractmethod
    def facts(self, *detail_cols: str) -> DataFrame:
        """Return all facts with the requested student or class columns."""

    @abstractmethod
    def per_student(
        self,
        measures: Sequence[Column],
        group_cols: Sequence[Column | str] = (),
        *,
        unmarked: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        """Aggregate facts by student and ``group_cols``, and add the student's class.

        Args:
            unmarked: include facts with a null grade, which are excluded by default.
            only: a filter applied to the facts before aggregation.
        """

    @abstractmethod
    def fact_table(self) -> DataFrame:
        """Return all facts in the warehouse schema, with surrogate keys."""

    @abstractmethod
    def unjoined(self) -> DataFrame:
        """Scan the subject and ``note`` of all facts without joins. May include rejected grades."""

    @abstractmethod
    def classes(self) -> DataFrame:
        """Return the ID, level and track of each class."""

    def marked(self, *detail_cols: str) -> DataFrame:
        """Return facts with a non-null grade. Only these count toward indicators."""
        return self.facts(*detail_cols).where(F.isnotnull("note"))

    def _grouped(
        self, grades: DataFrame, group_cols: Sequence[Column | str], only: Column | None
    ) -> GroupedData:
        """Group by student and ``group_cols``.

        With extra grouping columns, cardinality is too high for map-side aggregation in the scan.
        """
        if only is not None:
            grades = grades.where(only)
        if group_cols:
            source = self.unjoined()
            grades = in_portions(
                grades, ["id_etudiant"], spread_by="id_note", source=source
            )
        return grades.groupBy("id_etudiant", *group_cols)


@dataclass(frozen=True)
class SourceGradebook(Gradebook):
    """Computes the same facts as a warehouse load, directly from the source tables."""

    school: School

    def facts(self, *detail_cols: str) -> DataFrame:
        students = get_enrolled_students(self.school, *detail_cols)
        return join_to_grades(
            self.school, get_grades_with_credit(self.school), students, "id_etudiant"
        )

    def per_student(
        self,
        measures: Sequence[Column],
        group_cols: Sequence[Column | str] = (),
        *,
        unmarked: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        # Aggregate before joining to students, so the join shuffles totals instead of individual
        # grades and students with very many grades do not cause skew.
        grades = get_grades_with_credit(self.school)
        if not unmarked:
            grades = grades.where(F.isnotnull("valeur"))
        totals = self._grouped(grades, group_cols, only).agg(*measures)
        return even_join(totals, get_enrolled_students(self.school), "id_etudiant")

    def fact_table(self) -> DataFrame:
        return fact_table(self.school)

    def unjoined(self) -> DataFrame:
        return self.school["note"].withColumn("note", F.col("valeur").cast("double"))

    def classes(self) -> DataFrame:
        return self.school["classe"]


@dataclass(frozen=True)
class StoredGradebook(Gradebook):
    """Reads facts from a warehouse and joins them to its current dimensions.

    If a dimension is ``renumbered``, reports using its column fail instead of returning wrong data.
    """

    warehouse: Warehouse

    def renumbered(self) -> list[DerivedDimension]:
        """Return the dimensions whose surrogate keys were reassigned after the fact load."""
        loaded_generations = self.warehouse.marks(FACT_TABLE)
        get_generation = self.warehouse.generation
        return [
            dim
            for dim in DERIVED_DIMENSIONS
            if loaded_generations.get(dim.table) != get_generation(dim.table)
        ]

    def facts(self, *detail_cols: str) -> DataFrame:
        return self.described(self.unjoined(), *detail_cols)

    def described(self, facts: DataFrame, *detail_cols: str) -> DataFrame:
        """Enrich rows derived from ``unjoined`` with date, evaluation type and ``detail_cols``."""
        # Maps each dimension table to its join key and the columns to select.
        join_specs = {
            dim.table: (dim.key, [dim.column]) for dim in DERIVED_DIMENSIONS
        } | {
            STUDENT_DIM_TABLE: (
                "id_etudiant",
                [name for name in detail_cols if name in STUDENT_DETAIL_COLUMNS],
            ),
            CLASS_DIM_TABLE: (
                "id_classe",
                [name for name in detail_cols if name not in STUDENT_DETAIL_COLUMNS],
            ),
        }
        stored_facts = self.unjoined()
        for table, (key, columns) in join_specs.items():
            if columns:
                dim_df = self.warehouse.read(table).select(key, *columns)
                facts = lookup(
                    facts, dim_df, key, "left", spread_by="id_note", probe=stored_facts
                )
        for dimension in self.renumbered():
            stale_key_error = F.coalesce(
                F.raise_error(STALE_KEYS_MESSAGE), dimension.column
            )
            facts = facts.withColumn(dimension.column, stale_key_error)
        return facts

    def per_student(
        self,
        measures: Sequence[Column],
        group_cols: Sequence[Column | str] = (),
        *,
        unmarked: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        # A student's class can differ between loads, so use the class on the latest grade.
        latest_class = F.max_by("id_classe", "id_note").alias("id_classe")
        facts = self.facts() if unmarked else self.marked()
        return self._grouped(facts, group_cols, only).agg(*measures, latest_class)

    def fact_table(self) -> DataFrame:
        return self.warehouse.read(FACT_TABLE)

    def unjoined(self) -> DataFrame:
        return self.fact_table().withColumnsRenamed(FACT_COLUMNS)

    def classes(self) -> DataFrame:
        return self.warehouse.read(CLASS_DIM_TABLE).drop("id_DimClasse")


FactSource = Source | Warehouse


def open_gradebook(spark: SparkSession, source: FactSource) -> Gradebook:
    """Return a gradebook backed by a school's source tables or by a ``Warehouse``."""
    if isinstance(source, Warehouse):
        return StoredGradebook(source)
    return SourceGradebook(open_school(spark, source))
