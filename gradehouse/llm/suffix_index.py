"""An incremental, log-structured index of sparse suffix arrays.

Each batch of documents gets a suffix array, which is merge-joined with the existing levels to find
long matches. Levels with the same batch count are then merged, like carries in a binary counter
(Bentley and Saxe, 1980). So n batches produce log n levels, and no entry is rewritten more than
log n times. Each level is a bucketed, sorted table, so scans and merges need no shuffle.

The arrays hold only the suffixes that start at minimizers (Grabowski and Raniszewski, "Sampling the
suffix array with minimizers", 2015), about one in 85. Every window of ``length`` bytes selects such
an anchor based only on its content, at least ``depth`` bytes from its end. Identical windows thus
have suffixes that share their first ``depth`` bytes, so sampling never misses a repeat.

An entry holds the suffix's first ``depth`` bytes and its location, the ``place`` struct:

* ``document``: the document key
* ``start``: the byte offset of the first window that selected the anchor
* ``windows``: the number of windows that selected it
* ``lead``: the number of bytes from ``start`` to the anchor

Text with a short period produces an anchor in every period. Such a run is a known repeat without an
index lookup, so it is emitted as one match with a null ``lead``, and only its ends are indexed.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.llm.batches import flatten_text_bytes
from gradehouse.llm.columns import document_key
from gradehouse.llm.scratch import PersistentTable, ScratchTable

DOCUMENT_FIELD = "document struct<doc_id: long, version: long>"
PLACE_FIELDS = f"{DOCUMENT_FIELD}, start int, windows int, lead int"
ENTRY_FIELDS = f"suffix binary, place struct<{PLACE_FIELDS}>"

# Windows sampled per chunk, and entries buffered for the map-side combine before a shuffle.
_WINDOWS_PER_CHUNK = 2**16
_COMBINE_BUFFER_ENTRIES = 2**18

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = 2**32 - 1


class IndexLevel(NamedTuple):
    """The suffix array for one or more batches.

    Duplicate suffixes have already been recorded as matches, so ``entries`` keeps one of each.
    """

    batches: int
    table: ScratchTable | PersistentTable

    @property
    def entries(self) -> DataFrame:
        """The deduplicated ``(suffix, place)`` rows, sorted within buckets."""
        return self.table.rows.where("first").select("suffix", "place")


class SuffixIndex:
    """The index levels of a growing corpus and the locations of the long matches found so far.

    Args:
        buckets: the number of buckets per level, and thus of tasks that scan or merge it.
        length: the length in bytes of the repeats to find.
        depth: the number of leading bytes by which suffixes are sorted. Higher values make the
            index larger and more selective.
    """

    def __init__(self, buckets: int, length: int = 200, depth: int = 32) -> None:
        if not 8 <= depth <= length:
            raise ValueError(
                "the depth is at least 8 bytes, and at most the length of a repeat"
            )
        self.buckets = buckets
        self.length = length
        self.depth = depth
        self.levels: list[IndexLevel] = []
        self.match_tables: list[ScratchTable | PersistentTable] = []

    @property
    def batches(self) -> int:
        """The number of batches added. A batch added twice counts twice and matches itself."""
        return sum(level.batches for level in self.levels)

    def add(self, documents: DataFrame) -> None:
        """Index a batch and record matches within it and against earlier batches."""
        texts = documents.select(document_key().alias("document"), "text")
        sample_fn = partial(_sample_suffixes, length=self.length, depth=self.depth)
        sampled = ScratchTable(texts.mapInArrow(sample_fn, ENTRY_FIELDS))
        new_level = IndexLevel(
            1, self._suffix_array(sampled.rows.dropna(subset="suffix"))
        )
        match_dfs = [
            sampled.rows.where(F.col("suffix").isNull()).select("place"),
            new_level.table.rows.where("has_twin").select("place"),
            *(_find_cross_level_matches(new_level, level) for level in self.levels),
        ]
        self.match_tables.append(
            ScratchTable(_union(match_dfs).dropna().select("place.*"))
        )
        sampled.discard()
        while self.levels and self.levels[-1].batches == new_level.batches:
            new_level = self._merged(self.levels.pop(), new_level)
        self.levels.append(new_level)

    def matches(self) -> DataFrame:
        """Return the locations of suffixes that match another suffix. May contain duplicates."""
        return _union([table.rows for table in self.match_tables])

    def discard_levels(self) -> None:
        """Free the levels' storage after the last batch is added. The matches stay readable."""
        while self.levels:
            self.levels.pop().table.discard()

    def _suffix_array(self, entries: DataFrame) -> ScratchTable:
        window = Window.partitionBy("suffix").orderBy("suffix")
        is_first = F.lag("suffix").over(window).isNull()
        is_last = F.lead("suffix").over(window).isNull()
        flagged_df = entries.repartition(self.buckets, "suffix").select(
            "*", is_first.alias("first"), (~(is_first & is_last)).alias("has_twin")
        )
        return ScratchTable(flagged_df, "suffix", self.buckets)

    def _merged(self, older: IndexLevel, newer: IndexLevel) -> IndexLevel:
        entries = _merge_join_levels(older, newer, "full").select(
            "suffix",
            F.coalesce("place", "other").alias("place"),
            F.lit(True).alias("first"),
        )
        table = ScratchTable(entries, "suffix", self.buckets)
        older.table.discard()
        newer.table.discard()
        return IndexLevel(older.batches + newer.batches, table)


def _merge_join_levels(left: IndexLevel, right: IndexLevel, how: str) -> DataFrame:
    right_entries = right.entries.withColumnRenamed("place", "other")
    return left.entries.hint("merge").join(right_entries, "suffix", how)


def _find_cross_level_matches(
    new_level: IndexLevel, existing_level: IndexLevel
) -> DataFrame:
    both_locations = F.explode(F.array("place", "other")).alias("place")
    return _merge_join_levels(new_level, existing_level, "inner").select(both_locations)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        for entries, periodic_runs in _build_entries(batch, length, depth):
            if len(periodic_runs):
                yield _location_only_entries(periodic_runs)
            buffer.append(entries)
            num_buffered += len(entries)
            if num_buffered >= _COMBINE_BUFFER_ENTRIES:
                yield from _combine_duplicate_entries(pa.concat_batches(buffer))
                buffer, num_buffered = [], 0
    if num_buffered:
        yield from _combine_duplicate_entries(pa.concat_batches(buffer))


def _build_entries(
    batch: pa.RecordBatch, length: int, depth: int
) -> Iterator[tuple[pa.RecordBatch, pa.StructArray]]:
    """Yield the index entries and the locations of periodic runs for each chunk."""
    data, offsets = flatten_text_bytes(batch["text"])

    def build_locations(
        starts: np.ndarray, run_lengths: np.ndarray, leads: Sequence
    ) -> pa.StructArray:
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        int_fields = (
            pa.array(values, pa.int32())
            for values in (starts - offsets[row_indices], run_lengths, leads)
        )
        return pa.StructArray.from_arrays(
            [batch["document"].take(row_indices), *int_fields],
            ["document", "start", "windows", "lead"],
        )

    for starts, run_lengths, anchors in _find_anchor_runs(data, offsets, length, depth):
        is_repeat = _flag_repeated_runs(
            data, starts, run_lengths, width=2 * length - depth
        )
        prefixes = pa.py_buffer(
            sliding_window_view(data, depth)[anchors[~is_repeat]].tobytes()
        )
        suffixes = pa.Array.from_buffers(
            pa.binary(depth), prefixes.size // depth, [None, prefixes]
        )
        locations = build_locations(starts, run_lengths, anchors - starts).filter(
            ~is_repeat
        )
        first, last = np.flatnonzero(np.diff(is_repeat, append=False)).reshape(-1, 2).T
        yield (
            pa.record_batch({"suffix": suffixes.cast(pa.binary()), "place": locations}),
            build_locations(
                starts[first],
                starts[last] + run_lengths[last] - starts[first],
                [None] * len(last),
            ),
        )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find runs of consecutive windows that share an anchor within one text.

    Yields the runs' start offsets, window counts and anchors for each chunk.
    """
    boundaries = np.union1d(offsets, offsets - length + 1)
    num_windows = len(data) - length + 1
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
        anchors = chunk_start + _minimizers(
            data[chunk_start : chunk_end + length - 1], length, depth
        )
        changes = chunk_start + 1 + np.flatnonzero(anchors[1:] != anchors[:-1])
        local_boundaries = boundaries[
            slice(*np.searchsorted(boundaries, (chunk_start, chunk_end)))
        ]
        splits = np.unique(
            np.concatenate([changes, local_boundaries, (chunk_start, chunk_end)])
        )
        row_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
        within_text = splits[:-1] + length <= offsets[row_indices + 1]
        starts = splits[:-1][within_text]
        yield starts, np.diff(splits)[within_text], anchors[starts - chunk_start]


def _flag_repeated_runs(
    data: np.ndarray, starts: np.ndarray, run_lengths: np.ndarray, width: int
) -> np.ndarray:
    """Flag runs that directly follow an identical run. A run covers at most ``width`` bytes."""
    is_repeat = np.zeros(len(starts), bool)
    is_candidate = (np.diff(starts) == run_lengths[:-1]) & (np.diff(run_lengths) == 0)
    indices = 1 + np.flatnonzero(is_candidate & (starts[1:] + width <= len(data)))
    if len(indices):
        windows = sliding_window_view(data, width)
        is_repeat[indices] = (
            windows[starts[indices]] == windows[starts[indices - 1]]
        ).all(axis=1)
    return is_repeat


def _minimizers(data: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return each window's leftmost candidate anchor whose eight bytes have the lowest hash."""
    num_positions = len(data) - depth + 1
    num_candidates = length - depth + 1
    keys = np.ndarray(num_positions, "<u8", data, strides=(1,)) * np.uint64(
        _HASH_MULTIPLIER
    )
    keys &= ~np.uint64(_POSITION_MASK)
    keys |= np.arange(num_positions, dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.view(np.int64) & _POSITION_MASK


def _combine_duplicate_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Replace entries that share a suffix with location-only entries and one suffix-only entry.

    These locations are already known matches. Combining them before the shuffle avoids bucket skew
    when many documents share a passage.
    """
    encoded = entries["suffix"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_duplicate = np.bincount(codes) > 1
    locations = entries["place"].filter(is_duplicate[codes])
    suffixes = encoded.dictionary.filter(is_duplicate)
    yield entries.filter(~is_duplicate[codes])
    yield _location_only_entries(locations)
    yield pa.record_batch(
        [suffixes, pa.nulls(len(suffixes), locations.type)], entries.schema
    )


def _location_only_entries(locations: pa.StructArray) -> pa.RecordBatch:
    return pa.record_batch(
        {"suffix": pa.nulls(len(locations), pa.binary()), "place": locations}
    )
