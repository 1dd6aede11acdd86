"""Helpers for reading corpus tables and filtering documents by operator results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.llm.columns import document_key
from gradehouse.operators.joins import even_join
from gradehouse.operators.picking import exclude_by_keys
from gradehouse.operators.sizes import estimate_size_bytes
from gradehouse.operators.staging import stage

# A file up to this size is usually a single row group, which Spark cannot split across tasks.
_ROW_GROUP_BYTES = 2**27
_MIN_TASK_BYTES = 2**20


def read_table(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read ``<base_path>/<table>.parquet``, a file or directory on any Spark-supported storage."""
    return spark.read.parquet(f"{base_path}/{table}.parquet")


def read_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single file that would run as one task."""
    documents = read_table(spark, base_path, "documents")
    size_bytes = estimate_size_bytes(documents)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if (
        n_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(documents.inputFiles()) == 1
    ):
        return stage(documents.repartition(n_partitions))
    return documents


def pack_rows_with_key(documents: DataFrame) -> DataFrame:
    """Return ``(document, row)``, nesting each row in a struct to avoid column name collisions."""
    return documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``exclusions.document``, preserving all columns."""
    keys = stage(exclusions.select("document").distinct())
    return exclude_by_keys(pack_rows_with_key(documents), keys, "document").select(
        "row.*"
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each row's ``doc_id`` to ``results``, which has at most one row per document key."""
    keys = documents.select("doc_id", document_key().alias("document"))
    return even_join(keys, stage(results), "document", "left").drop("document")
