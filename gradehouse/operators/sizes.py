"""Size checks for choosing a query plan. They use Spark's plan statistics and trigger no jobs."""

from pyspark.sql import DataFrame

# Bounds on the on-disk bytes per task that groups or sorts all its rows, which take about 20x as
# much in memory.
MIN_PARTITION_BYTES = 2**20
MAX_PORTION_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the on-disk size of the columns read.

    Filters and aggregations do not reduce it and joins multiply it, so it tends to overestimate.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the source tables, regardless of how they are joined."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def shuffle_tasks(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, adjusted to keep partition sizes within bounds."""
    size_bytes = estimate_size_bytes(df)
    default_count = min(shuffle_tasks(df), 1 + size_bytes // MIN_PARTITION_BYTES)
    return max(default_count, 1 + size_bytes // MAX_PORTION_BYTES)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan with no transformations."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.children().isEmpty() and bool(df.inputFiles())
