"""Run checkpointed, restartable streaming queries that write to a warehouse.

Checkpoints are stored alongside the tables, so a later run on the same target resumes from them.
Spark replays interrupted batches, so every batch handler must be idempotent. Only the source feed
is streamed; other tables are snapshots taken when the run first reads them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gradehouse.operators.staging import create_small_df, temporary_staging
from gradehouse.sinks.warehouse import Warehouse
from gradehouse.sources.schemas import SCHEMAS
from gradehouse.sources.school import School

# By default Spark ignores files over a week older than the newest, which could skip restored files.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming job.

    Attributes:
        every: Processing-time interval, such as ``"1 minute"``. If set, the job runs until
            stopped. Otherwise it processes all available files and exits.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def follow(
        self,
        school: School,
        source_table: str,
        warehouse: Warehouse,
        target_table: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Stream ``source_table`` through ``process_batch``, then return ``target_table``."""
        rate_limit_options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            school.stream(
                source_table, **_NO_FILE_AGE_LIMIT_OPTIONS, **rate_limit_options
            )
            .writeStream.option(
                "checkpointLocation", f"{warehouse.root}/_streams/{target_table}"
            )
            .trigger(**trigger)
            .foreachBatch(temporary_staging()(process_batch))
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if target_table not in warehouse:
            # No files have arrived yet. Process an empty batch to create the table with its schema.
            process_batch(create_small_df(school.spark, [], SCHEMAS[source_table]), -1)
        return warehouse.read(target_table)


AVAILABLE_NOW = Pace()
