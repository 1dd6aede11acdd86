"""Parquet directories bucketed by a key, so they can be joined without a shuffle."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """A layout of ``number`` buckets by ``key``, each sorted by the key and then by ``order``.

    Spark tracks bucketing only in its catalog, so the directory is briefly registered as an
    external table. Dropping that table leaves the files in place.
    """

    number: int
    key: str
    order: Sequence[str] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new directory. Input already partitioned to match yields one file per bucket."""
        table_name = f"buckets_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.number, self.key).sortBy(self.key, *self.order)
        writer.saveAsTable(table_name, "parquet", path=path)
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory created by ``write``."""
        table_name = f"buckets_{uuid.uuid4().hex}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{self.key}`) INTO {self.number} BUCKETS LOCATION '{escaped_path}'"
        )
        df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return df
