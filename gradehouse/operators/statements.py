"""Run user-supplied SQL against tables that are not registered in the session catalog."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def as_subquery(query: str) -> str:
    """Prepare a statement for use as a subquery, handling a trailing semicolon or comment."""
    return query.strip().rstrip(";") + "\n"


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Iterable[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Run Spark SQL that references ``tables`` by name, without changing the session's views.

    Only tables whose names appear in the query are loaded.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    table_dfs = {
        table: read_table(table) for table in tables if table.lower() in tokens
    }
    if not table_dfs:
        return spark.sql(query)
    ctes = ", ".join(
        f"`{table}` AS (SELECT * FROM {{rows_of_{table}}})" for table in table_dfs
    )
    subquery = as_subquery(query).replace("{", "{{").replace("}", "}}")
    bindings = {f"rows_of_{table}": df for table, df in table_dfs.items()}
    return spark.sql(f"WITH {ctes} SELECT * FROM ({subquery})", **bindings)
