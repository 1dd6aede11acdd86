"""Detection of likely duplicate student records created by repeated enrolment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.functions.text import folded
from gradehouse.operators.components import connected_components
from gradehouse.operators.joins import lookup
from gradehouse.operators.staging import stage, stage_unless_small
from gradehouse.sources.school import Source, open_school

MATCH_COLUMNS = ("nom", "prenom", "date_naissance", "id_classe")


def duplicate_student_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Transitively group records that match on three of surname, given name, birth date and class.

    Name matching ignores case and padding; nulls and blank names never match. The group id is the
    minimum student id in the group. Records that share a blocking key are each linked to the
    block's minimum id, which connects them without pairwise comparisons.
    """
    normalized_names = {name: folded(F.col(name)) for name in ("nom", "prenom")}
    students_df = open_school(spark, source)["etudiant"].withColumns(normalized_names)
    blocking_keys = F.array(*(_blocking_key_without(name) for name in MATCH_COLUMNS))
    members_df = students_df.select("id_etudiant", F.inline(blocking_keys)).dropna()
    block_cols = members_df.columns[1:]

    agg_exprs = F.min("id_etudiant").alias("least"), F.count("*").alias("records")
    shared_blocks_df = stage(
        members_df.groupBy(*block_cols).agg(*agg_exprs).where(F.col("records") > 1)
    )
    edges_df = lookup(
        members_df, shared_blocks_df, block_cols, spread_by="id_etudiant"
    ).select("id_etudiant", "least")

    groups_df = connected_components(edges_df).toDF("id_etudiant", "group_id")
    sizes_df = stage_unless_small(
        groups_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    joined_df = lookup(groups_df, sizes_df, "group_id", spread_by="id_etudiant")
    return joined_df.select("id_etudiant", "group_id", "group_size")


def _blocking_key_without(excluded_col: str) -> Column:
    """Build a blocking key from the other three match columns, hash first for faster sorting."""
    key_cols = [
        F.col(name).cast("string") for name in MATCH_COLUMNS if name != excluded_col
    ]
    return F.struct(
        F.xxhash64(*key_cols).alias("hash"),
        F.lit(MATCH_COLUMNS.index(excluded_col)).alias("ignored"),
        *(column.alias(f"trait_{index}") for index, column in enumerate(key_cols)),
    )
