"""Connected components of a graph.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a path of length n takes about log n iterations.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gradehouse.operators.joins import lookup
from gradehouse.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node connected to another, given pairs of non-null ids.

    The root is the minimum node id in the component.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = stage(edges.where(F.col("node") != F.col("parent")).distinct())
    steps = cycle((_merge_parents, _shortcut_to_grandparents))
    unchanged_steps = 0
    while unchanged_steps < 2:
        edges, change_count = _stage_and_count_changes(next(steps)(edges))
        unchanged_steps = 0 if change_count else unchanged_steps + 1
    roots_df = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots_df).withColumnRenamed("parent", "root")


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents_df, "parent", "left", spread_by="node").select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    is_moved = F.col("parent") != F.col("least")
    return (
        lookup(edges, _get_min_parents(edges), "node", spread_by="parent")
        .groupBy(
            F.when(is_moved, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("parent"),
        )
        .agg(F.max(is_moved).alias("moved"))
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _stage_and_count_changes(edges: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    staged_df = stage(
        edges.observe(observation, F.count_if("moved").alias("moves")).drop("moved")
    )
    return staged_df, observation.get["moves"]
