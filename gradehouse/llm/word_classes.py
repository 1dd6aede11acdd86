"""Brown clustering of a full vocabulary with the exchange algorithm, using corpus-wide counts.

First, the exchange algorithm runs to convergence on the most frequent words and the pools of all
other words. Their bigram counts form a fixed-size square matrix, regardless of corpus size. Then
each remaining word that is frequent enough is reassigned from its pool to the class that best fits
its neighbours. Such a word is a small part of any class, so all can be reassigned in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.exchange import (
    count_class_bigrams,
    exchange_classes,
    neighbour_gains,
)
from gradehouse.llm.tokens import in_slices, tokenize, unit_count


def cluster_words(
    texts_df: DataFrame, core: pa.Array, n_classes: int, min_count: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the class of each ``core`` lexicon unit, and ``(word, class)`` rows for other words.

    Words with fewer than ``min_count`` occurrences are omitted and keep the class of their pool.
    """
    bigrams = _collect_unit_bigrams(texts_df, core)
    classes = exchange_classes(bigrams, n_classes)
    gains = neighbour_gains(count_class_bigrams(bigrams, classes, n_classes))
    count_neighbours = partial(
        _count_neighbours, core=core, classes=classes, n_classes=n_classes
    )
    assign_classes = partial(_assign_word_classes, gains=gains, min_count=min_count)
    assignments_df = (
        texts_df.mapInArrow(
            count_neighbours, "word string, neighbours array<short>, counts array<int>"
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(assign_classes, "word string, class int")
    )
    return classes, assignments_df


def _collect_unit_bigrams(texts_df: DataFrame, core: pa.Array) -> np.ndarray:
    """Build the unit bigram count matrix, collecting at most one row per cell to the driver."""
    counts_df = texts_df.mapInArrow(
        partial(_count_bigrams, core=core), "cell int, count long"
    )
    cells = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    bigrams = np.zeros((unit_count(core), unit_count(core)))
    bigrams.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return bigrams


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], core: pa.Array
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(unit_count(core) ** 2, np.int64)
    for batch in batches:
        for chunk in in_slices(batch):
            units = tokenize(chunk["text"], core).units
            np.add.at(counts, units[:-1] * unit_count(core) + units[1:], 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "count": counts[cells]})


def _count_neighbours(
    batches: Iterator[pa.RecordBatch],
    core: pa.Array,
    classes: np.ndarray,
    n_classes: int,
) -> Iterator[pa.RecordBatch]:
    """Count how often each class follows and precedes each non-core word, per batch."""
    classes = classes.astype(np.int16)
    n_contexts = 2 * n_classes
    for batch in batches:
        words, neighbours = [], []
        for chunk in in_slices(batch):
            units, _, positions, non_core_words = tokenize(chunk["text"], core)
            words.append(non_core_words)
            neighbours.append(
                [
                    classes[units[positions + 1]],
                    classes[units[positions - 1]] + n_classes,
                ]
            )
        encoded = pa.concat_arrays(words).dictionary_encode()
        keys = encoded.indices.to_numpy().astype(np.int64) * n_contexts + np.hstack(
            neighbours
        )
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(
            keys, np.arange(len(encoded.dictionary) + 1) * n_contexts
        )
        to_list_array = partial(pa.ListArray.from_arrays, offsets.astype(np.int32))
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "neighbours": to_list_array((keys % n_contexts).astype(np.int16)),
                "counts": to_list_array(counts.astype(np.int32)),
            }
        )


def _assign_word_classes(
    batches: Iterator[pa.RecordBatch], gains: np.ndarray, min_count: int
) -> Iterator[pa.RecordBatch]:
    for words, neighbour_counts in _sum_by_word(batches, len(gains)):
        is_frequent = neighbour_counts.sum(axis=1) >= 2 * min_count
        best_classes = (neighbour_counts[is_frequent] @ gains).argmax(axis=1)
        yield pa.record_batch(
            {"word": words.filter(is_frequent), "class": best_classes.astype(np.int32)}
        )


def _sum_by_word(
    batches: Iterator[pa.RecordBatch], n_contexts: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum counts per word over word-sorted rows, carrying only a running total across batches."""
    last_word = last_sums = None
    for batch in filter(len, batches):
        encoded = batch["word"].dictionary_encode()
        words = encoded.dictionary
        word_indices = encoded.indices.take(pc.list_parent_indices(batch["counts"]))
        cells = (
            word_indices.to_numpy() * n_contexts
            + batch["neighbours"].flatten().to_numpy()
        )
        sums = np.bincount(
            cells, batch["counts"].flatten(), len(words) * n_contexts
        ).reshape(-1, n_contexts)
        if last_word == words[:1]:
            sums[:1] += last_sums
        elif last_word is not None:
            yield last_word, last_sums
        yield words[:-1], sums[:-1]
        last_word, last_sums = words[-1:], sums[-1:]
    if last_word is not None:
        yield last_word, last_sums
