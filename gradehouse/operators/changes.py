"""Reducing a log of changes to its outcome, applying that to a table, and finding it again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.operators.joins import even_join
from gradehouse.operators.picking import rows_without_keys

DELETED = "_deleted"


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row that comes last in ``order``.

    As an aggregate it shuffles one row per key and task, however many rows a key has.
    """
    payload = F.struct(*(name for name in rows.columns if name not in key))
    winners = rows.groupBy(*key).agg(
        F.max_by(payload, F.struct(*order)).alias("_winner")
    )
    return winners.select(*key, "_winner.*")


def apply_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Insert, wholly replace or remove rows by a key that is never null.

    ``changes`` holds one row per key, with the columns of ``rows`` and the flag ``DELETED``.
    """
    untouched = rows_without_keys(rows, changes, key)
    return untouched.unionByName(changes.where(~F.col(DELETED)).select(*rows.columns))


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The inserts (``I``), updates (``U``) and deletes (``D``) that turn one table into another.

    Both are unique in ``key``, which is never null. A change has the key, its ``operation``, the
    new values, and for an update the ``changed_fields``. Null equals only null.
    """
    fields = [name for name in new.columns if name != key]
    sides = (
        rows.select(key, F.struct(*fields).alias(side))
        for rows, side in ((old, "_old"), (new, "_new"))
    )
    before, after = F.col("_old"), F.col("_new")
    operation = F.when(before.isNull(), "I").when(after.isNull(), "D").otherwise("U")
    changed = (F.when(~before[name].eqNullSafe(after[name]), name) for name in fields)
    return (
        even_join(*sides, key, "full")
        .where(~before.eqNullSafe(after))
        .select(
            key,
            operation.alias("operation"),
            "_new.*",
            F.when(operation == "U", F.concat_ws(",", *changed)).alias(
                "changed_fields"
            ),
        )
    )
