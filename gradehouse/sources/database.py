"""JDBC source with range-partitioned parallel reads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from gradehouse.operators.statements import as_subquery

# Default maximum number of concurrent JDBC connections per read.
DEFAULT_CONNECTIONS = 4

# Without a fetch size, some databases return a task's entire result set at once.
FETCH_SIZE = 10_000

# Each partition spans roughly _BINS_PER_RANGE histogram bins or more. Oversized bins are split into
# at least _MIN_SPLIT sub-bins, so refinement converges in a few passes even with outliers.
_BINS_PER_RANGE = 8
_MIN_SPLIT = 256

# Column types that databases can sort. Large object types are excluded.
_SORTABLE_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)
_SORTABLE_TEXT_TYPES = (
    "bpchar",
    "char",
    "nchar",
    "nvarchar",
    "text",
    "uuid",
    "varchar",
    "varchar2",
)


class _Bin(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, credentials and additional Spark JDBC options.

    Table names, column names and queries are interpolated into SQL, so they must be trusted.
    Each partition is read in its own transaction, so use a replica or an idle database.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table, preserving the source column types.

        The read is partitioned on the highest-cardinality column in the first rows, usually the
        primary key. It uses one partition if no column is sortable or ``connections`` is 1.
        """
        df = spark.read.load(format="jdbc", dbtable=table, **self._options())
        partition_column = (
            _choose_partition_column(df) if self.connections > 1 else None
        )
        if partition_column is None:
            return _lowercase_column_names(df)
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return self.read_ranges(spark, table, dialect.quoteIdentifier(partition_column))

    def read_large_query(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a query result in parallel, partitioned on ``split_by`` or as in ``read_table``.

        The database runs the query several times to find the partition boundaries, then once per
        partition. Use ``connections=1`` for non-deterministic queries.
        """
        subquery = f"({as_subquery(query)}) extracted"
        if split_by:
            return self.read_ranges(spark, subquery, split_by)
        return self.read_table(spark, subquery)

    def read_query(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Run a query in the database, reading it as one partition unless ``split_by`` is set."""
        if split_by:
            return self.read_large_query(spark, query, split_by)
        return self._read(spark, query=as_subquery(query))

    def key_bounds(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """Return one row of ``min_id``, ``max_id`` and ``row_count``, computed in the database."""
        bounds_df = self.read_query(
            spark,
            f"SELECT MIN({column}) AS min_id, MAX({column}) AS max_id, COUNT(*) AS row_count "
            f"FROM {table}",
        )
        return bounds_df.select(
            *(F.col(name).cast("long") for name in bounds_df.columns)
        )

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        bounds: tuple[int, int] | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read a full table in parallel, range-partitioned on a sortable column.

        Without ``bounds``, the value distribution is queried to balance row counts across
        partitions. With integer ``(min, max)`` bounds, the ranges have equal width. Nulls and
        out-of-range values are always included. An all-null column results in a single partition.
        """
        num_partitions = num_partitions or self.connections
        if bounds:
            partition_options = {
                "lowerBound": bounds[0],
                "upperBound": bounds[1],
                "numPartitions": num_partitions,
            }
            return self._read(
                spark, dbtable=table, partitionColumn=column, **partition_options
            )
        [key_field] = self.read_query(
            spark, f"SELECT {column} AS k FROM {table}"
        ).schema
        find_boundaries = (
            self._even_cuts
            if isinstance(key_field.dataType, IntegralType)
            else self._ranked_cuts
        )
        boundaries = find_boundaries(spark, table, column, num_partitions)
        if not boundaries:
            return self._read(spark, dbtable=table)
        predicates = [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]
        reader = spark.read.options(**self._options())
        return _lowercase_column_names(
            reader.jdbc(self.url, table, predicates=predicates)
        )

    def _even_cuts(
        self, spark: SparkSession, table: str, column: str, num_partitions: int
    ) -> list[int]:
        """Return the lower bound of each partition after the first, using a pushed-down histogram.

        Oversized bins are repeatedly split and recounted, down to single values if necessary.
        """
        aggregates = f"MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n, COUNT(*) AS m"
        low, high, non_null_count, row_count = self.read_query(
            spark, f"SELECT {aggregates} FROM {table}"
        ).first()
        bins = [_Bin(low, high, non_null_count)] if non_null_count else []
        max_bin_rows = row_count / (num_partitions * _BINS_PER_RANGE)
        while oversized_bins := [
            b for b in bins if b.rows > max_bin_rows and b.low < b.high
        ]:
            sub_bins = self.read_query(
                spark,
                _build_histogram_query(table, column, oversized_bins, max_bin_rows),
            ).collect()
            bins = sorted(
                {*bins} - {*oversized_bins} | {_Bin(*map(int, row)) for row in sub_bins}
            )

        cumulative_rows = list(
            accumulate((b.rows for b in bins), initial=row_count - non_null_count)
        )
        boundaries, start_bin, assigned_rows = [], 0, 0
        for remaining in range(min(num_partitions, len(bins)), 1, -1):
            target_offset = assigned_rows + (row_count - assigned_rows) / remaining
            candidates = range(start_bin + 1, len(bins) - remaining + 2)
            start_bin = min(
                (abs(cumulative_rows[i] - target_offset), i) for i in candidates
            )[1]
            boundaries.append(bins[start_bin].low)
            assigned_rows = cumulative_rows[start_bin]
        return boundaries

    def _ranked_cuts(
        self, spark: SparkSession, table: str, column: str, num_partitions: int
    ) -> list[str]:
        """Return partition boundaries for any sortable type, as subqueries that select by rank.

        The values stay in the database, so all comparisons use its own collation and calendar.
        """
        count_query = f"SELECT COUNT({column}) AS n, COUNT(*) AS m FROM {table}"
        non_null_count, row_count = map(
            int, self.read_query(spark, count_query).first()
        )
        ranks = {
            max(0, row_count * i // num_partitions - (row_count - non_null_count))
            for i in range(1, num_partitions)
        }
        sorted_query = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        return [
            f"({sorted_query} OFFSET {rank} ROWS FETCH NEXT 1 ROW ONLY)"
            for rank in sorted(ranks)
            if rank < non_null_count
        ]

    def _read(self, spark: SparkSession, **read_options: str | int) -> DataFrame:
        return _lowercase_column_names(
            spark.read.load(format="jdbc", **self._options() | read_options)
        )

    def _options(self) -> dict[str, str | int]:
        connection_options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
        }
        provided_options = {
            name: value
            for name, value in connection_options.items()
            if value is not None
        }
        return {"fetchsize": FETCH_SIZE, **self.options, **provided_options}


def _choose_partition_column(df: DataFrame) -> str | None:
    """Return the sortable column with the most distinct values in the first ``FETCH_SIZE`` rows.

    Integer columns get double weight because their partition boundaries are cheaper to compute.
    """
    sortable_fields = list(filter(_is_sortable, df.schema))
    if not sortable_fields:
        return None
    sample_df = df.toDF(*map(str, range(len(df.columns)))).limit(FETCH_SIZE)
    scores = sample_df.select(
        [
            F.count_distinct(str(df.columns.index(candidate.name)))
            * (2 if isinstance(candidate.dataType, IntegralType) else 1)
            for candidate in sortable_fields
        ]
    ).first()
    return sortable_fields[scores.index(max(scores))].name


def _is_sortable(column: StructField) -> bool:
    jdbc_type = column.metadata.get("jdbcClientType", "").lower()
    return (
        isinstance(column.dataType, _SORTABLE_TYPES)
        or jdbc_type in _SORTABLE_TEXT_TYPES
    )


def _build_histogram_query(
    table: str, column: str, oversized_bins: Sequence[_Bin], max_bin_rows: float
) -> str:
    """Build SQL that splits each oversized bin into equal-width sub-bins.

    Sub-bins are sized to stay within ``max_bin_rows`` if values are uniformly distributed.
    """
    cases = []
    for b in oversized_bins:
        width = max(
            1, (b.high - b.low) // max(_MIN_SPLIT, int(2 * b.rows / max_bin_rows))
        )
        cases.append((f"WHEN {column} BETWEEN {b.low} AND {b.high}", width))
    bin_cases = " ".join(f"{case} THEN {i}" for i, (case, _) in enumerate(cases))
    sub_bin_cases = " ".join(
        f"{case} THEN {column} - MOD({column}, {width})" for case, width in cases
    )
    return (
        "SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(*) AS n "
        f"FROM (SELECT {column} AS k, CASE {bin_cases} END AS a, CASE {sub_bin_cases} END AS b FROM {table}) t "
        "WHERE a IS NOT NULL GROUP BY a, b"
    )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all-uppercase column names, since some databases uppercase unquoted identifiers."""
    return df.toDF(*(name.lower() if name.isupper() else name for name in df.columns))
