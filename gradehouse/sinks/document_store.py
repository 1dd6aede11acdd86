"""Batched writes from Spark executors to a document store.

Failed tasks may be retried, so every write is idempotent. Batches go to a draft (a staging
collection), which replaces the live collection once its document count has been verified.
"""

import json
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain
from typing import NamedTuple, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from gradehouse.files import Files
from gradehouse.functions.text import quoted_col
from gradehouse.operators.documents import to_json_document
from gradehouse.operators.sizes import is_broadcastable, is_file_scan
from gradehouse.operators.staging import stage
from gradehouse.sinks.warehouse import GENERATION, Version, Warehouse

# Pickle the senders below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents per request.
BATCH_SIZE = 1000

# Maps Hadoop URI schemes to Arrow's, for the file systems that Arrow can write to.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

# Opened once per task. Yields a function that writes the task's n-th batch of JSON strings.
SenderFactory = Callable[
    [], AbstractContextManager[Callable[[int, tuple[str, ...]], None]]
]


class WriteStats(NamedTuple):
    """Metrics for a write. Retried batches are counted once."""

    documents: int
    batches: int
    largest_batch: int


class CollectionStats(NamedTuple):
    """A collection's document count and per-field counts of explicit nulls."""

    documents: int
    nulls: dict[str, int]


class IncompleteWriteError(RuntimeError):
    """The stored and sent document counts differ, so the live collection was left unchanged."""


class DocumentStore(Protocol):
    """Interface for a store of named JSON document collections."""

    def new_draft(self, collection: str) -> str:
        """Return a new staging location for a collection, invisible to readers."""

    def sender(self, draft: str, key: str | None) -> SenderFactory:
        """Return a sender factory. Documents are identified by ``key``, or else by position."""

    def count_draft(self, draft: str) -> int:
        """Count the documents written to a draft."""

    def publish(
        self, draft: str, collection: str, schema: StructType, document_count: int
    ) -> None:
        """Replace the live collection with a complete draft."""

    def upsert(self, collection: str, df: DataFrame, key: str) -> None:
        """Upsert whole documents into the live collection, leaving other documents unchanged."""

    def census(self, collection: str, fields: Sequence[str] = ()) -> CollectionStats:
        """Count the live collection's documents and the explicit nulls in each of ``fields``."""


def replace_collection(
    store: DocumentStore,
    collection: str,
    df: DataFrame,
    key: str | None,
    batch_size: int = BATCH_SIZE,
) -> WriteStats:
    """Overwrite a collection with the rows of ``df``.

    ``key`` must be unique in ``df``. Without a key, documents are identified by position.

    Raises:
        IncompleteWriteError: if the draft's document count differs from the number sent.
    """
    draft = store.new_draft(collection)
    stats = send_documents(df, key, store.sender(draft, key), batch_size)
    if (stored_count := store.count_draft(draft)) != stats.documents:
        raise IncompleteWriteError(
            f"{draft} holds {stored_count} of {stats.documents} documents"
        )
    store.publish(draft, collection, df.schema, stats.documents)
    return stats


def send_documents(
    df: DataFrame,
    key: str | None,
    sender_factory: SenderFactory,
    batch_size: int = BATCH_SIZE,
) -> WriteStats:
    """Send each partition as batches of JSON documents. Its last batch may be partial."""

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        json_docs = chain.from_iterable(
            record_batch.column(0).to_pylist() for record_batch in record_batches
        )
        batch_sizes = []
        with sender_factory() as send:
            for batch_index, batch in enumerate(batched(json_docs, batch_size)):
                send(batch_index, batch)
                batch_sizes.append(len(batch))
        yield pa.record_batch([pa.array(batch_sizes, pa.int64())], ["size"])

    documents = _ensure_deterministic_order(df, key).select(to_json_document("*"))
    batch_sizes_df = documents.mapInArrow(send_partition, "size long")
    totals = batch_sizes_df.agg(F.sum("size"), F.count("size"), F.max("size")).first()
    return WriteStats(*(total or 0 for total in totals))


@dataclass(frozen=True)
class FolderStore:
    """Document store backed by warehouse tables, with one JSON Lines file per batch.

    Executors write through Arrow, which supports mounted file systems, HDFS, S3 and GCS.
    """

    warehouse: Warehouse

    def new_draft(self, collection: str) -> str:
        return self.warehouse.new_folder(collection)

    def sender(self, draft: str, key: str | None) -> SenderFactory:
        fs_uri, path = Files(self.warehouse.spark, draft).create_folder(draft)
        scheme, _, authority = fs_uri.partition("://")
        if scheme not in ARROW_SCHEMES:
            raise ValueError(f"batches of documents cannot be written to {fs_uri}")
        return partial(
            _open_file_sender, f"{ARROW_SCHEMES[scheme]}://{authority}{quote(path)}"
        )

    def count_draft(self, draft: str) -> int:
        spark = self.warehouse.spark
        return (
            spark.read.text(draft).count() if Files(spark, draft).exists(draft) else 0
        )

    def publish(
        self, draft: str, collection: str, schema: StructType, document_count: int
    ) -> None:
        marks = {GENERATION: uuid.uuid4().hex}
        self.warehouse.commit(
            Version(draft, "full", "json", schema, document_count, marks=marks)
        )

    def upsert(self, collection: str, df: DataFrame, key: str) -> None:
        self.warehouse.for_documents().upsert(collection, df, key)

    def census(self, collection: str, fields: Sequence[str] = ()) -> CollectionStats:
        # Read as VARIANT to distinguish explicit nulls from missing fields.
        schema = StructType(
            [StructField(name, VariantType()) for name in fields]
        ).toDDL()
        null_counts = (
            F.count_if(F.is_variant_null(quoted_col(name))) for name in fields
        )
        total, *null_counts = (
            self.warehouse.read(collection, schema)
            .agg(F.count("*"), *null_counts)
            .first()
        )
        return CollectionStats(total, dict(zip(fields, null_counts, strict=True)))


@dataclass(frozen=True)
class MongoStore:
    """Document store backed by a MongoDB database. Requires ``pymongo`` on every node.

    A document's ``_id`` is its key or position, so retries do not create duplicates.
    """

    uri: str = field(repr=False)
    database: str

    def new_draft(self, collection: str) -> str:
        return f"{collection}.draft_{uuid.uuid4().hex}"

    def sender(self, draft: str, key: str | None) -> SenderFactory:
        return partial(_open_mongo_sender, self.uri, self.database, draft, key)

    def count_draft(self, draft: str) -> int:
        return self.census(draft).documents

    def publish(
        self, draft: str, collection: str, schema: StructType, document_count: int
    ) -> None:
        from pymongo import MongoClient

        with MongoClient(self.uri) as client:
            if not document_count:
                client[self.database].create_collection(draft)
            client[self.database][draft].rename(collection, dropTarget=True)

    def upsert(self, collection: str, df: DataFrame, key: str) -> None:
        send_documents(df, key, self.sender(collection, key))

    def census(self, collection: str, fields: Sequence[str] = ()) -> CollectionStats:
        from pymongo import MongoClient

        with MongoClient(self.uri) as client:
            count = client[self.database][collection].count_documents
            return CollectionStats(
                count({}), {name: count({name: {"$type": "null"}}) for name in fields}
            )


def _ensure_deterministic_order(df: DataFrame, key: str | None) -> DataFrame:
    """Make the row order deterministic, so that a retried task produces the same batches.

    Sorting buffers a whole partition, so only small inputs are sorted. Others stream from files.
    """
    if key and is_broadcastable(df):
        return df.sortWithinPartitions(key)
    return df if is_file_scan(df) else stage(df)


@contextmanager
def _open_file_sender(address: str) -> Iterator[Callable]:
    fs, folder = FileSystem.from_uri(address)
    fs.create_dir(folder)
    task_context = TaskContext.get()

    def send(batch_index: int, json_docs: tuple[str, ...]) -> None:
        # Readers skip files with a leading underscore, so partial writes are never visible.
        temp_path = f"{folder}/_attempt-{task_context.taskAttemptId()}-{batch_index}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write("\n".join((*json_docs, "")).encode())
        fs.move(
            temp_path,
            f"{folder}/batch-{task_context.partitionId():06d}-{batch_index:06d}.json",
        )

    yield send


@contextmanager
def _open_mongo_sender(
    uri: str, database: str, collection: str, key: str | None
) -> Iterator[Callable]:
    from pymongo import MongoClient, ReplaceOne

    partition_id = TaskContext.get().partitionId()
    with MongoClient(uri) as client:

        def send(batch_index: int, json_docs: tuple[str, ...]) -> None:
            requests = [
                ReplaceOne(
                    {"_id": doc[key] if key else f"{partition_id}-{batch_index}-{i}"},
                    doc,
                    upsert=True,
                )
                for i, doc in enumerate(map(json.loads, json_docs))
            ]
            client[database][collection].bulk_write(requests, ordered=False)

        yield send
