"""Versioned file-based tables with atomic commits, so an interrupted job cannot corrupt them.

Each write is an ordinary Spark write to a new folder ``<root>/<table>/<version>``, followed by a
commit file. Readers skip uncommitted folders. Nothing is overwritten or deleted, so updates are
atomic even on an object store, and a job may read the table that it is replacing. Concurrent
writes to the same table are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from os import PathLike, fspath
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradehouse.files import Files
from gradehouse.operators.buckets import BucketSpec
from gradehouse.operators.changes import DELETED_COL, apply_changes
from gradehouse.operators.documents import WRITE_OPTIONS, to_json_document
from gradehouse.operators.joins import even_join
from gradehouse.operators.picking import exclude_by_keys
from gradehouse.operators.sizes import get_input_bytes
from gradehouse.operators.staging import make_temp_path
from gradehouse.operators.statements import run_sql

# An upsert writes only a patch: the rows changed since the last full write. Once the total rows
# written to patches reach this fraction of the table, the next upsert compacts the table instead.
MAX_PATCH_RATIO = 0.25

# Likewise, an append compacts the table once a read would have to open this many folders.
MAX_PARTS = 1000

# Every document repeats its field names, so even the fastest gzip level compresses well. Gzip files
# are not splittable, hence the cap on records per file. Output from small inputs stays
# uncompressed, so it can be opened in any editor.
MAX_UNCOMPRESSED_INPUT_BYTES = 2**20
COMPRESSED_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}

# Metadata keys managed by the warehouse: an id assigned when the table is replaced, and whether
# every write since then was a streaming micro-batch.
GENERATION = "generation"
_STREAMED = "streamed"

_COMMIT_FILE = "_commit.json"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_VERSION_NAME_PATTERN = re.compile(r"[0-9]{10}-[0-9a-f]{8}")


class NotStoredError(LookupError):
    """The warehouse is missing data that an upstream job should have written."""


@dataclass(frozen=True)
class Version:
    """One committed write: the whole table (``full``), new rows (``append``) or a ``patch``.

    ``marks`` holds table-level metadata, which appends, patches and compactions carry forward.
    """

    folder: str
    kind: str
    file_format: str
    schema: StructType
    rows: int
    key: str | None = None
    batch: int | None = None
    marks: Mapping[str, object] = field(default_factory=dict)
    buckets: Sequence | None = None


class Warehouse:
    """Versioned tables under ``root``. New tables are written as ``parquet`` or ``json`` documents.

    A write may pass a streaming micro-batch id as ``batch``. The write is then idempotent: it is
    skipped if that batch has already been committed to the table.
    """

    def __init__(
        self, spark: SparkSession, root: str | PathLike, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = fspath(root).rstrip("/")
        self.file_format = file_format
        self._files = Files(spark, self.root)
        self._commits: dict[str, Version] = {}

    def __contains__(self, table: str) -> bool:
        return any(self._history(table))

    def for_documents(self) -> Self:
        """Return a view of this warehouse that writes new tables as JSON documents."""
        view = copy(self)
        view.file_format = "json"
        return view

    def tables(self) -> list[str]:
        """List the tables that have at least one committed version."""
        names = filter(_TABLE_NAME_PATTERN.fullmatch, self._files.names(self.root))
        return [name for name in names if name in self]

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read the table's current snapshot, using ``schema`` if given or else the stored schema.

        Later writes do not change the result.
        """
        parts, patches = self._current(table)
        output_schema = StructType.fromDDL(schema) if schema else parts[0].schema
        if not patches:
            return self._scan(parts, output_schema)
        key = patches[-1].key
        read_schema = (
            output_schema
            if key in output_schema.names
            else StructType([parts[0].schema[key], *output_schema])
        )
        patch = self._scan(
            patches[-1:], StructType(list(read_schema)).add(DELETED_COL, "boolean")
        )
        merged = apply_changes(self._scan(parts, read_schema), patch, key)
        return merged if read_schema is output_schema else merged.drop(key)

    def read_in_buckets(self, table: str) -> DataFrame:
        """Like ``read``, but if the table is bucketed, bucket-key joins shuffle only the patch."""
        [base, *appends], patches = self._current(table)
        if appends or not base.buckets:
            return self.read(table)
        buckets = BucketSpec(*base.buckets)
        base_df = buckets.read(
            self.spark, self._files.qualified(base.folder), base.schema
        )
        if not patches:
            return base_df
        patch = self._scan(
            patches[-1:], StructType(list(base.schema)).add(DELETED_COL, "boolean")
        )
        upserts = patch.where(~F.col(DELETED_COL)).drop(DELETED_COL)
        unchanged = exclude_by_keys(base_df, patch, patches[-1].key)
        return unchanged.unionByName(upserts.repartition(buckets.number, buckets.key))

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that can reference the stored tables by name."""
        return run_sql(self.spark, query, self.tables(), self.read)

    def count(self, table: str) -> int:
        """Return the table's row count, or 0 if the table does not exist."""
        parts, patches = self._current(table) if table in self else ([], [])
        return self.read(table).count() if patches else sum(part.rows for part in parts)

    def recount(self, table: str) -> int:
        """Count rows by scanning the table's files, ignoring the counts in commit metadata."""
        return self.read(table).count()

    def documents(self, table: str) -> DataFrame:
        """Read the table as one JSON string column, ``document``, using stored JSON if possible."""
        parts, patches = self._current(table)
        if parts[0].file_format == "json" and not patches:
            return self.spark.read.text([part.folder for part in parts]).toDF(
                "document"
            )
        return self.read(table).select(to_json_document("*").alias("document"))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        batch: int | None = None,
        marks: Mapping[str, object] | None = None,
        buckets: BucketSpec | None = None,
    ) -> int:
        """Replace the table's data and schema with ``rows`` and return the number of rows written.

        ``marks`` is metadata committed with the rows. A new ``GENERATION`` is assigned unless it
        supplies one. ``buckets`` applies only to Parquet tables and lasts until the next full write.
        """
        return self._write(
            table, rows, "full", None, batch, marks=marks, buckets=buckets
        )

    def append(self, table: str, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows``, which must not already be in the table."""
        if table not in self:
            self.replace(table, rows, batch)
            return
        parts, patches = self._current(table)
        if patches:
            self.upsert(table, rows, patches[-1].key, batch=batch)
        elif len(parts) < MAX_PARTS:
            self._write(table, rows, "append", parts[0], batch)
        else:
            merged = self.read(table).unionByName(rows)
            self._write(table, merged, "full", parts[0], batch)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        among: DataFrame | None = None,
        batch: int | None = None,
        in_key_order: bool = False,
    ) -> None:
        """Upsert whole rows by ``key``, leaving other keys unchanged.

        Keys in ``rows`` must be unique and non-null. ``among`` lists the distinct keys that were
        reprocessed: any that are missing from ``rows`` are deleted. With ``in_key_order``, full
        writes are sorted by key, so that selective reads can skip the files and pages they do not
        need.
        """

        def sort_if_requested(df: DataFrame) -> DataFrame:
            return df.orderBy(key) if in_key_order else df

        if table not in self:
            self.replace(table, sort_if_requested(rows), batch)
            return
        parts, patches = self._current(table)
        changes = rows.select(*parts[0].schema.names).withColumn(
            DELETED_COL, F.lit(False)
        )
        if among is not None:
            changes = changes.join(among.select(key), key, "full").fillna(
                {DELETED_COL: True}
            )

        patch_row_count = sum(patch.rows for patch in patches)
        compaction_threshold = MAX_PATCH_RATIO * sum(part.rows for part in parts)
        if patch_row_count + 1 >= compaction_threshold or any(
            patch.key != key for patch in patches
        ):
            merged = sort_if_requested(apply_changes(self.read(table), changes, key))
            self._write(table, merged, "full", parts[0], batch)
            return
        if patches:
            previous_patch = self._scan(patches[-1:], patches[-1].schema)
            changes = even_join(
                previous_patch, changes.select(key), key, "left_anti"
            ).unionByName(changes)
        self._write(table, changes, "patch", parts[0], batch, key)

    def marks(self, table: str) -> Mapping[str, object]:
        """Return the table-level metadata recorded since the table was last replaced."""
        parts, patches = self._current(table)
        return (patches or parts)[-1].marks

    def generation(self, table: str) -> str | None:
        """Return the table's generation id, which changes on replace but not on append or upsert."""
        return self.marks(table).get(GENERATION)

    def holds_only_batches(self, table: str) -> bool:
        """Return whether all of the table's current data, if any, came from its stream."""
        return table not in self or self.marks(table).get(_STREAMED, False)

    def obsolete_folders(self, table: str) -> list[str]:
        """List folders that new reads no longer use. They can be expired once active reads end."""
        parts, _ = self._current(table)
        return [folder for folder in self._folders(table) if folder < parts[0].folder]

    def new_folder(self, table: str) -> str:
        """Return the path for the table's next version. Readers ignore it until it is committed."""
        folders = self._folders(table)
        next_version = (
            int(folders[-1].rpartition("/")[2].partition("-")[0]) + 1 if folders else 1
        )
        return f"{self.root}/{table}/{next_version:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, version: Version) -> None:
        """Create the commit file for a fully written version, making it visible to readers."""
        record = vars(version) | {"schema": version.schema.jsonValue()}
        folder = record.pop("folder")
        self._files.create_text(f"{folder}/{_COMMIT_FILE}", json.dumps(record))

    def _write(
        self,
        table: str,
        rows: DataFrame,
        kind: str,
        base: Version | None,
        batch: int | None,
        key: str | None = None,
        marks: Mapping[str, object] | None = None,
        buckets: BucketSpec | None = None,
    ) -> int:
        """Write and commit a version. With a ``base``, the table keeps its format and metadata."""
        if batch is not None and self._has_had(table, batch):
            return 0
        folder = self.new_folder(table)
        file_format = base.file_format if base else self.file_format
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        should_compress = (
            file_format == "json"
            and get_input_bytes(rows) > MAX_UNCOMPRESSED_INPUT_BYTES
        )
        compression_options = COMPRESSED_WRITE_OPTIONS if should_compress else {}
        buckets = buckets if file_format == "parquet" else None
        if buckets:
            buckets.write(observed_df, self._files.qualified(folder))
        else:
            observed_df.write.save(
                folder, file_format, **WRITE_OPTIONS, **compression_options
            )
        row_count = observation.get["rows"]
        marks = (
            self.marks(table)
            if base
            else {GENERATION: uuid.uuid4().hex, **(marks or {})}
        )
        is_stream_only = batch is not None and (
            base is None or self.holds_only_batches(table)
        )
        marks = {**marks, _STREAMED: is_stream_only}
        self.commit(
            Version(
                folder,
                kind,
                file_format,
                rows.schema,
                row_count,
                key,
                batch,
                marks,
                buckets,
            )
        )
        return row_count

    def _has_had(self, table: str, batch: int) -> bool:
        last_batch = next(
            (
                version.batch
                for version in self._history(table)
                if version.batch is not None
            ),
            None,
        )
        return last_batch is not None and batch <= last_batch

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        folders = [version.folder for version in versions]
        return self.spark.read.load(
            folders, versions[0].file_format, schema, mode="FAILFAST"
        )

    def _folders(self, table: str) -> list[str]:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"not a table name: {table!r}")
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch, self._files.names(f"{self.root}/{table}")
        )
        return [f"{self.root}/{table}/{name}" for name in names]

    def _history(self, table: str) -> Iterator[Version]:
        """Yield the committed versions, newest first. Commits are immutable, so they are cached."""
        for folder in reversed(self._folders(table)):
            if folder not in self._commits and self._files.exists(
                f"{folder}/{_COMMIT_FILE}"
            ):
                record = json.loads(self._files.read_text(f"{folder}/{_COMMIT_FILE}"))
                record["schema"] = StructType.fromJson(record["schema"])
                # Older commits may contain fields that are no longer used.
                known_fields = record.keys() & Version.__annotations__.keys()
                self._commits[folder] = Version(
                    folder, **{name: record[name] for name in known_fields}
                )
            if folder in self._commits:
                yield self._commits[folder]

    def _current(self, table: str) -> tuple[list[Version], list[Version]]:
        """Return the latest full version with its appends, and the later patches, oldest first."""
        parts, patches = [], []
        for version in self._history(table):
            (patches if version.kind == "patch" else parts).append(version)
            if version.kind == "full":
                return parts[::-1], patches[::-1]
        raise NotStoredError(f"no table {table} in {self.root}")


Target = str | PathLike | Warehouse | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Open the warehouse at ``target``, defaulting to an empty temporary one for a dry run."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, target or make_temp_path(spark, "warehouse"))


def open_collections(spark: SparkSession, target: Target) -> Warehouse:
    """Like ``open_warehouse``, but write JSON documents regardless of the target's format."""
    return open_warehouse(spark, target).for_documents()
