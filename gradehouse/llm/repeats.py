"""Suffix-array deduplication: remove every byte covered by a long repeated substring.

The suffix index identifies matching anchors. The text around each is extracted as a piece, and the
matches are extended byte by byte in both directions to find exactly which windows repeat. Pieces
are sorted to avoid pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.batches import flatten_text_bytes, rebatch_by_group
from gradehouse.llm.columns import (
    split_around_spans,
    document_key,
    merge_spans,
    null_to_empty,
)
from gradehouse.llm.scratch import ScratchTable
from gradehouse.llm.suffix_index import DOCUMENT_FIELD, SuffixIndex
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.sizes import shuffle_tasks

_COMPARISON_SCHEMA = f"{DOCUMENT_FIELD}, start int, end int, lead int, piece binary"


def remove_repeats(
    documents: DataFrame, length: int = 200, batches: int = 4, group_rows: int = 1000
) -> DataFrame:
    """Remove repeated substrings and return ``(doc_id, n_bytes, spans, kept)`` for every row.

    Text is read as UTF-8 bytes. A byte is removed if it lies in a ``length``-byte substring that
    also occurs elsewhere, in the same document or another. All occurrences are removed, including
    the first. ``spans`` holds the maximal removed ranges and ``kept`` the remaining bytes; a span
    boundary may split a multibyte character.

    Null text is treated as empty, and text is never truncated. Duplicate rows count as repeats of
    each other. Duplicates and rows with a null id each produce an output row. Other columns are
    ignored, and empty input returns no rows.

    Args:
        batches: the number of id ranges to add to the index sequentially.
        group_rows: the number of pieces with the same anchor that a task compares at once. Neither
            this nor ``batches`` affects the result.
    """
    index = SuffixIndex(
        shuffle_tasks(documents), length, depth=min(32, max(8, length // 2))
    )
    for batch in _split_by_id_range(documents, batches):
        index.add(batch)
    index.discard_levels()
    return remove_indexed_repeats(documents, index, group_rows)


def remove_indexed_repeats(
    documents: DataFrame, index: SuffixIndex, group_rows: int = 1000
) -> DataFrame:
    """Return the ``remove_repeats`` result using an index built from exactly these documents."""
    content = null_to_empty("text").cast("binary").alias("content")
    texts = documents.select("doc_id", document_key().alias("document"), content)
    positions = F.collect_set(F.struct("start", "windows", "lead")).alias("places")
    matches = ScratchTable(
        index.matches().dropna(subset="lead").groupBy("document").agg(positions)
    )
    span_length = F.col("windows") + index.length - 1
    piece = F.substring("content", F.col("start") + 1, span_length)
    pieces = (
        even_join(texts, matches.rows, "document")
        .select("document", "content", F.inline("places"))
        .select("document", "start", "lead", piece.alias("piece"))
    )
    periodic_df = index.matches().where(F.col("lead").isNull())
    repeated_spans = _find_repeated_spans(pieces, index, group_rows).unionByName(
        periodic_df.select(
            "document", "start", (F.col("start") + span_length).alias("end")
        )
    )
    merged_spans = merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    removed_spans = ScratchTable(repeated_spans.groupBy("document").agg(merged_spans))
    parts = split_around_spans(F.col("content"), F.col("spans")).cast("array<string>")
    return (
        even_join(texts, removed_spans.rows, "document", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length("content").cast("long").alias("n_bytes"),
            "spans",
            F.array_join(parts, "").cast("binary").alias("kept"),
        )
    )


def _split_by_id_range(documents: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split into similar-sized batches by id range, enabling file skipping on id-sorted input."""
    quantiles = [i / n_batches for i in range(n_batches)]
    (lower_bounds,) = documents.agg(F.percentile_approx("doc_id", quantiles)).first()
    boundaries = sorted(set(lower_bounds or ()))[1:]
    if not boundaries:
        return [documents]
    doc_id = F.col("doc_id")
    predicates = [
        (doc_id >= low) & (doc_id < high) for low, high in pairwise(boundaries)
    ]
    predicates = [
        doc_id.isNull() | (doc_id < boundaries[0]),
        *predicates,
        doc_id >= boundaries[-1],
    ]
    return [documents.where(predicate) for predicate in predicates]


def _find_repeated_spans(
    pieces: DataFrame, index: SuffixIndex, group_rows: int
) -> DataFrame:
    """Return ``(document, start, end)`` for each run of windows repeated within ``pieces``.

    Skewed groups are salted into slices. Each slice emits its distinct pieces, which are split into
    narrower bands of windows and regrouped by the longer substring those windows share. This repeats
    until no group is skewed, so equal windows are always compared, directly or through a duplicate.
    """
    if group_rows < 2:
        raise ValueError("it takes two rows to compare")
    leads = index.length - index.depth + 1
    compare = partial(_compare_slices, length=index.length, leads=leads)
    span_dfs = []
    for band_width in chain((leads, math.isqrt(leads)), repeat(1)):
        bands = ScratchTable(_split_into_bands(pieces, index.length, band_width))
        sizes = bands.rows.groupBy("group").agg(
            F.ceil(F.count("*") / group_rows).alias("slices")
        )
        skewed_groups = ScratchTable(sizes.where(F.col("slices") > 1)).rows
        salt = F.pmod(F.xxhash64("document", "start"), "slices")
        compared_df = ScratchTable(
            lookup(bands.rows, skewed_groups, "group", "left", spread_by="document")
            .withColumn("slice", F.xxhash64("group", salt))
            .drop("group")
            .repartition("slice")
            .sortWithinPartitions("slice")
            .mapInArrow(compare, _COMPARISON_SCHEMA)
        ).rows
        bands.discard()
        span_dfs.append(
            compared_df.dropna(subset="end").select("document", "start", "end")
        )
        if skewed_groups.isEmpty():
            break
        pieces = compared_df.dropna(subset="piece")
    return reduce(lambda left, right: left.unionByName(right), span_dfs)


def _split_into_bands(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces into bands by lead (window offset before the anchor), keyed by shared bytes."""
    lead, band = F.col("lead"), F.col("band")
    min_lead = lead - (F.length("piece") - length)
    bands = F.sequence(min_lead - min_lead % width, lead, F.lit(width))
    first_lead = F.least(lead, band + width - 1)
    last_lead = F.greatest(min_lead, band)
    common_substring = F.substring("piece", lead - band + 1, F.lit(length - width + 1))
    return pieces.withColumn("band", F.explode(bands)).select(
        "document",
        (F.col("start") + lead - first_lead).alias("start"),
        first_lead.alias("lead"),
        F.substring(
            "piece", lead - first_lead + 1, first_lead - last_lead + length
        ).alias("piece"),
        F.xxhash64(band, common_substring).alias("group"),
    )


def _compare_slices(
    batches: Iterator[pa.RecordBatch], length: int, leads: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans (``end`` set) and pieces to compare across slices (``piece`` set)."""
    for batch in rebatch_by_group(batches, "slice"):
        edges = np.diff(
            _find_repeated_windows(batch, length, leads), prepend=False, append=False
        )
        rows, columns = (indices.astype(np.int32) for indices in np.nonzero(edges))
        rows = rows[::2]
        min_lead = columns[::2]
        max_lead = columns[1::2] - 1
        anchors = (batch["start"].to_numpy() + batch["lead"].to_numpy())[rows]
        spans = {
            "document": batch["document"].take(rows),
            "start": anchors - max_lead,
            "end": anchors - min_lead + length,
            "lead": pa.nulls(len(rows), pa.int32()),
            "piece": pa.nulls(len(rows), batch["piece"].type),
        }
        yield pa.record_batch(spans)
        skewed_rows = batch.filter(batch["slices"].is_valid())
        codes = skewed_rows["piece"].dictionary_encode().indices.to_numpy()
        skewed_rows = skewed_rows.take(np.unique(codes, return_index=True)[1])
        skewed_rows = skewed_rows.append_column(
            "end", pa.nulls(len(skewed_rows), pa.int32())
        )
        yield pa.record_batch({name: skewed_rows[name] for name in spans})


def _find_repeated_windows(
    batch: pa.RecordBatch, length: int, leads: int
) -> np.ndarray:
    """Return a mask of duplicate windows, indexed by piece and lead (offset before the anchor)."""
    data, bounds = flatten_text_bytes(batch["piece"])
    max_lead = batch["lead"].to_numpy()
    min_lead = max_lead - (np.diff(bounds) - length)
    padded = np.pad(data, (leads, length))
    anchors = bounds[:-1] + max_lead
    left_rank, left_lcp = _rank_with_lcp(
        sliding_window_view(padded, leads)[anchors, ::-1]
    )
    right_rank, right_lcp = _rank_with_lcp(
        sliding_window_view(padded, length)[anchors + leads]
    )
    is_repeated = np.zeros((len(batch), leads), bool)
    for lead in range(leads):
        rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        left_group = np.cumsum(left_lcp < lead)[left_rank[rows]]
        right_group = np.cumsum(right_lcp < length - lead)[right_rank[rows]]
        window_keys = left_group * len(batch) + right_group
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        is_repeated[rows, lead] = counts[inverse] > 1
    return is_repeated


def _rank_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's lexicographic rank and the longest common prefix (LCP) array."""
    strings, width = np.ascontiguousarray(strings), strings.shape[1]
    order = np.argsort(strings.view(f"S{width}").ravel())
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return np.argsort(order), np.concatenate([[width], lcp])
