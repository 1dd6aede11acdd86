"""Access a school's source tables by name, regardless of the storage backend."""

import threading
from abc import ABC, abstractmethod
from copy import copy
from os import PathLike, fspath
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradehouse.files import Files
from gradehouse.operators.staging import stage
from gradehouse.operators.statements import run_sql
from gradehouse.sources.database import Database
from gradehouse.sources.schemas import SCHEMAS


class School(ABC):
    """Source table catalog. ``school["note"]`` returns that table as defined in ``SCHEMAS``."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}
        self._opening = threading.Lock()

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._replaced:
            return self._replaced[table]
        with self._opening:
            if table not in self._opened:
                self._opened[table] = self._open(table)
            return self._opened[table]

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden, e.g. to process only new grades."""
        school_copy = copy(self)
        school_copy._replaced = self._replaced | overrides
        return school_copy

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that can reference the school's tables by name."""
        return run_sql(self.spark, query, self._tables(), self.__getitem__)

    def extract(self, query: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the source's SQL dialect, pushing it down where possible.

        Database reads are range-partitioned on ``split_by`` or the highest-cardinality column.
        """
        return self.sql(query)

    def stream(self, table: str, **options: str) -> DataFrame:
        """Read a table as a stream. ``options`` are passed to Spark's file source."""
        raise ValueError("only a folder of Parquet files can be read as a stream")

    def _tables(self) -> list[str]:
        return list(SCHEMAS)

    @abstractmethod
    def _open(self, table: str) -> DataFrame:
        """Read a snapshot of a table. The result must yield the same rows on every evaluation."""


class FolderSchool(School):
    """Tables stored at ``<folder>/<table>.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    def stream(self, table: str, **options: str) -> DataFrame:
        # The braces turn the path into a glob, which can match either a file or a directory.
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(**options)
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def _tables(self) -> list[str]:
        file_names = Files(self.spark, self.folder).names(self.folder)
        return [table for table in SCHEMAS if f"{table}.parquet" in file_names]

    def _open(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )


class DatabaseSchool(School):
    """Tables stored in a relational database.

    Each table is staged to shared storage once. This avoids repeated database scans and ensures
    that the quality check and the load see the same snapshot of the grades.
    """

    def __init__(self, spark: SparkSession, database: Database) -> None:
        super().__init__(spark)
        self.database = database

    def extract(self, query: str, split_by: str | None = None) -> DataFrame:
        return self.database.read_large_query(self.spark, query, split_by)

    def _open(self, table: str) -> DataFrame:
        df = self.database.read_table(self.spark, table)
        schema = StructType.fromDDL(SCHEMAS[table])
        return stage(
            df.select(*(F.col(field.name).try_cast(field.dataType) for field in schema))
        )


Source = str | PathLike | Database | School


def open_school(spark: SparkSession, source: Source) -> School:
    """Return a ``School`` backed by the given folder or database."""
    if isinstance(source, School):
        return source
    if isinstance(source, Database):
        return DatabaseSchool(spark, source)
    return FolderSchool(spark, fspath(source))
