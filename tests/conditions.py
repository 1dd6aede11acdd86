"""Test helpers for Spark config overrides, fault injection and query plan inspection."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradehouse.sinks.warehouse import Version, Warehouse

# Disable automatic broadcast joins so that small inputs use the same plans as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
PARIS_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Europe/Paris"}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class FailingWarehouse(Warehouse):
    """A warehouse that raises after writing a given table's files, before or after the commit."""

    def __init__(
        self, warehouse: Warehouse, table: str, committed: bool = False
    ) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.file_format)
        self.table, self.committed = table, committed

    def commit(self, version: Version) -> None:
        should_fail = version.folder.split("/")[-2] == self.table
        if self.committed or not should_fail:
            super().commit(version)
        if should_fail:
            raise RuntimeError("stopped on purpose")


def get_shuffle_keys(df: DataFrame) -> list[tuple[list[str], bool]]:
    """Return the keys of each planned hash shuffle and whether a partial aggregate precedes it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning(.*)\n(?=(.*))", plan)
    return [
        (re.findall(r"(\w+)#", keys), "partial_" in child) for keys, child in shuffles
    ]
