"""Large intermediate tables on shared storage, deleted as soon as they are no longer needed."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gradehouse.files import Files
from gradehouse.operators.staging import register_cleanup, make_temp_path

_WRITE_CONF = {
    # Once a table is written, retries no longer need its upstream shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let sort-merge joins use the existing bucket order instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class ScratchTable:
    """Rows written to a new folder under ``spark.checkpoint.dir``, and read back as ``rows``.

    With ``sorted_by``, they are stored in ``buckets`` hash buckets of that column, each sorted by
    it. Two such tables join on the column without a shuffle or a sort.
    """

    def __init__(
        self, rows: DataFrame, bucket_column: str | None = None, buckets: int = 1
    ) -> None:
        spark = rows.sparkSession
        self._folder = make_temp_path(spark, "table")
        self.rows = write_table(rows, self._folder, bucket_column, buckets)
        register_cleanup(spark, self._folder)

    def discard(self) -> None:
        """Delete this table's folder. ``rows`` cannot be read afterwards."""
        files = Files(self.rows.sparkSession, self._folder)
        files.system.delete(files.path(self._folder), True)


class PersistentTable(NamedTuple):
    """A table in a caller-managed folder that persists after the application ends."""

    folder: str
    rows: DataFrame

    def discard(self) -> None:
        """Do nothing: only the folder's owner may delete it."""


def write_table(
    rows: DataFrame, folder: str, bucket_column: str | None = None, buckets: int = 1
) -> DataFrame:
    """Write rows to a new folder as Parquet, optionally bucketed and sorted, and read them back."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(path=folder, compression="zstd")
    with _override_write_conf(spark):
        if bucket_column is None:
            writer.save()
            return spark.read.schema(rows.schema).parquet(folder)
        writer.bucketBy(buckets, bucket_column).sortBy(bucket_column).saveAsTable(
            table_name
        )
        return _read_and_unregister_table(spark, table_name)


def read_bucketed_table(
    spark: SparkSession, folder: str, schema: str, bucket_column: str, buckets: int
) -> DataFrame:
    """Read a table written by ``write_table``, restoring its bucketing for shuffle-free joins."""
    table_name = f"scratch_{uuid.uuid4().hex}"
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({bucket_column}) "
        f"SORTED BY ({bucket_column}) INTO {buckets:d} BUCKETS LOCATION '{location}'"
    )
    return _read_and_unregister_table(spark, table_name)


def _read_and_unregister_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an external table as a DataFrame and drop it from the catalog.

    The DataFrame retains the bucketing metadata, and the data files are not deleted.
    """
    rows = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return rows


@contextmanager
def _override_write_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
