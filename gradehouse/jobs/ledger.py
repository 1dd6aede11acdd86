"""Track which journal changes have been applied to a table, to avoid writing them twice."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gradehouse.operators.joins import even_join
from gradehouse.operators.staging import stage
from gradehouse.sinks.warehouse import Warehouse


@contextmanager
def unapplied(
    warehouse: Warehouse, table: str, changes: DataFrame, of: str
) -> Iterator[DataFrame]:
    """Yield a table's pending changes, and record them as applied when the block succeeds.

    If the job fails before they are recorded, the next run yields them again, so applying them must
    be idempotent. The ledger is a table of journal ids, reset whenever ``table`` is replaced.

    Args:
        changes: the latest change for each key, with its ``id_journal``.
        of: the journal name, needed because each journal has its own id sequence.
    """
    ledger_table = f"{table}_{of}_vus"
    metadata = {"table_generation": warehouse.generation(table)}
    is_current = (
        ledger_table in warehouse
        and metadata.items() <= warehouse.marks(ledger_table).items()
    )
    if is_current:
        changes = even_join(
            changes, warehouse.read(ledger_table), "id_journal", "left_anti"
        )
    pending = stage(changes)
    yield pending
    if not is_current:
        warehouse.replace(ledger_table, pending.select("id_journal"), marks=metadata)
    elif not pending.isEmpty():
        warehouse.append(ledger_table, pending.select("id_journal"))
