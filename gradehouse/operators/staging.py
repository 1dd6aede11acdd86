"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradehouse.files import Files
from gradehouse.operators.sizes import is_broadcastable, estimate_partition_count

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """A new path inside the shared folder that ``spark.checkpoint.dir`` names."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and read them back.

    The result has no lineage, survives executor loss and gives the optimizer an accurate size.
    """
    spark = rows.sparkSession
    path = make_temp_path(spark, "stage")
    rows.write.parquet(path)
    register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Stage rows bucketed by ``key`` so that grouping on it needs no shuffle. Assumes no skew."""
    spark = rows.sparkSession
    path = make_temp_path(spark, "stage")
    table_name = f"stage_{uuid.uuid4().hex}"
    num_buckets = estimate_partition_count(rows)
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=path)
    register_cleanup(spark, path)
    staged_df = spark.table(table_name)
    # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


@contextmanager
def temporary_staging() -> Iterator[None]:
    """Delete the data staged inside this context on exit.

    Data staged outside it is left in place, since a returned DataFrame may still read it.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def stage_unless_small(rows: DataFrame) -> DataFrame:
    """Stage rows unless their input is small enough that recomputing them is cheaper.

    Spark estimates an aggregation's size from its input. Staging exposes the actual, smaller size,
    so that joining to the result does not shuffle the other side.
    """
    return rows if is_broadcastable(rows) else stage(rows)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as a job summary."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_cleanup(spark: SparkSession, path: str) -> None:
    """Register a newly written ``make_temp_path`` path for deletion by ``temporary_staging``."""
    if (stack := _cleanup_stack.get()) is not None:
        files = Files(spark, path)
        stack.callback(files.system.delete, files.path(path), True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradehouse-"))
    return sc.getCheckpointDir()
