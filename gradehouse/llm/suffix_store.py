"""Persist a suffix index across applications so new batches can be added without reindexing.

A save writes only the levels and match tables missing from the folder, then commits a small
manifest listing all active tables. An interrupted save leaves the stored index unchanged. Nothing
in the folder is deleted; subfolders not referenced by the latest manifest may be expired.
Concurrent writers are not supported.
"""

import json
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gradehouse.files import Files
from gradehouse.llm.scratch import (
    PersistentTable,
    ScratchTable,
    read_bucketed_table,
    write_table,
)
from gradehouse.llm.suffix_index import (
    ENTRY_FIELDS,
    PLACE_FIELDS,
    IndexLevel,
    SuffixIndex,
)

_MANIFEST_PATTERN = re.compile(r"index-[0-9]{10}\.json")


def open_index(
    spark: SparkSession, folder: str, buckets: int, length: int = 200, depth: int = 32
) -> SuffixIndex:
    """Load the latest saved index, or return an empty one. Settings must match the saved index."""
    index = SuffixIndex(buckets, length, depth)
    files = Files(spark, folder)
    manifests = _list_manifests(files, folder)
    if not manifests:
        return index
    manifest = json.loads(files.read_text(f"{folder}/{manifests[-1]}"))
    if manifest["settings"] != _get_index_settings(index):
        raise ValueError(f"the index in {folder} was built with {manifest['settings']}")
    for num_batches, name in manifest["levels"]:
        path = f"{folder}/{name}"
        rows = read_bucketed_table(
            spark, path, f"{ENTRY_FIELDS}, first boolean", "suffix", buckets
        )
        index.levels.append(IndexLevel(num_batches, PersistentTable(path, rows)))
    for name in manifest["matches"]:
        path = f"{folder}/{name}"
        index.match_tables.append(
            PersistentTable(path, spark.read.schema(PLACE_FIELDS).parquet(path))
        )
    return index


def save_index(spark: SparkSession, index: SuffixIndex, folder: str) -> None:
    """Save the index. It must contain more batches than any index already in the folder."""
    files = Files(spark, folder)
    manifest_name = f"index-{index.batches:010d}.json"
    if any(
        existing_name >= manifest_name
        for existing_name in _list_manifests(files, folder)
    ):
        raise ValueError(
            f"the index in {folder} already holds {index.batches} batches or more"
        )

    def is_saved(table: ScratchTable | PersistentTable) -> bool:
        return isinstance(table, PersistentTable) and files.exists(
            f"{folder}/{_get_folder_name(table)}"
        )

    for i, level in enumerate(index.levels):
        if not is_saved(level.table):
            path = f"{folder}/level-{uuid.uuid4().hex}"
            entries = level.entries.withColumn("first", F.lit(True))
            rows = write_table(entries, path, "suffix", index.buckets)
            index.levels[i] = IndexLevel(level.batches, PersistentTable(path, rows))
            level.table.discard()
    for i, table in enumerate(index.match_tables):
        if not is_saved(table):
            path = f"{folder}/matches-{uuid.uuid4().hex}"
            index.match_tables[i] = PersistentTable(path, write_table(table.rows, path))
    manifest = {
        "settings": _get_index_settings(index),
        "levels": [
            (level.batches, _get_folder_name(level.table)) for level in index.levels
        ],
        "matches": [_get_folder_name(table) for table in index.match_tables],
    }
    files.create_text(f"{folder}/{manifest_name}", json.dumps(manifest))


def _list_manifests(files: Files, folder: str) -> list[str]:
    return list(filter(_MANIFEST_PATTERN.fullmatch, files.names(folder)))


def _get_index_settings(index: SuffixIndex) -> dict[str, int]:
    return {"buckets": index.buckets, "length": index.length, "depth": index.depth}


def _get_folder_name(table: PersistentTable) -> str:
    return table.folder.rpartition("/")[2]
