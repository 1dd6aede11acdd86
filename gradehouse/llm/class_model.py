"""Language-model scoring with Brown class-based bigrams (Brown et al., 1992).

P(word | previous word) = P(word's class | previous word's class) * P(word | its class).

Counts are computed over the full training corpus. The vocabulary, with each word's count and class,
stays in a Spark table. Tasks receive a lexicon of the most frequent words and process those tokens
map-side, which also keeps hot keys out of the join that looks up rare words.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.llm.scratch import ScratchTable
from gradehouse.llm.tokens import (
    NUM_SUFFIX_BUCKETS,
    Tokens,
    in_slices,
    split_words,
    tokenize,
    word_suffix_buckets,
)
from gradehouse.llm.word_classes import cluster_words
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.staging import create_small_df

# Maximum length and minimum relative frequency for a word to be eligible for the lexicon.
_MAX_LEXICON_WORD_BYTES = 64
_MIN_LEXICON_SHARE = 2.5e-7

# Out-of-lexicon words, with the classes of their suffix buckets and in-lexicon neighbours.
_RARE_WORDS_FIELD = "rare array<struct<word string, pooled int, before int, after int>>"
_SCORE_SCHEMA = f"doc_id long, n_tokens long, n_known long, log_counts double, score double, {_RARE_WORDS_FIELD}"


class Lexicon(NamedTuple):
    """The most frequent words, with counts and classes indexed by token ID."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        vocabulary: ``(word, count, class)`` for every word seen in training.
        transitions: transition probabilities from each class (row) to the next (column).
        class_masses: per-class normalisers. A word's emission probability is its count plus
            ``smoothing``, divided by the mass of its class.
        n_tokens, n_types: total and distinct training token counts, including the end token.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    transitions: np.ndarray
    class_masses: np.ndarray
    smoothing: float
    n_tokens: int
    n_types: int


def train_class_model(
    documents: DataFrame,
    n_classes: int = 48,
    core_words: int = 1250,
    min_count: int = 5,
    lexicon_words: int = 200_000,
    smoothing: float = 0.5,
) -> ClassModel:
    """Train a class-based bigram model on the full text of every row.

    Null text is treated as empty, and rows are not deduplicated. Empty input produces a model that
    assigns equal probability to all tokens.

    Args:
        core_words: number of words used to fit the classes. Memory use is quadratic in this value.
        min_count: words below this count fall back to the class of their suffix bucket.
        lexicon_words: number of words sent to tasks. Affects performance only, not the scores.
        smoothing: pseudocount added to each word and to one unseen word per suffix bucket.
    """
    if not (0 < n_classes <= NUM_SUFFIX_BUCKETS and smoothing > 0):
        raise ValueError(
            f"there are 1 to {NUM_SUFFIX_BUCKETS} classes, and smoothing is positive"
        )
    texts = documents.select("text")
    n_texts = documents.count()
    vocabulary, special_classes = _build_vocabulary(
        texts, n_classes, core_words, min_count
    )
    type_counts, token_counts = np.zeros((2, n_classes), np.int64)
    for class_id, *totals in (
        vocabulary.groupBy("class").agg(F.count("*"), F.sum("count")).collect()
    ):
        type_counts[class_id], token_counts[class_id] = totals
    top_words = _collect_top_words(vocabulary, lexicon_words, int(token_counts.sum()))
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        counts=np.concatenate(
            [top_words["count"].to_numpy(), [0] * NUM_SUFFIX_BUCKETS, [n_texts]]
        ),
        classes=np.concatenate([top_words["class"].to_numpy(), special_classes]).astype(
            np.int32
        ),
    )

    class_bigrams = _count_class_bigrams(texts, vocabulary, lexicon, n_classes)
    outcome_counts = type_counts + np.bincount(special_classes, minlength=n_classes)
    masses = class_bigrams.sum(axis=0) + smoothing * outcome_counts
    smoothed = class_bigrams + n_classes * masses / masses.sum()
    return ClassModel(
        vocabulary,
        lexicon,
        transitions=smoothed / smoothed.sum(axis=1, keepdims=True),
        class_masses=masses,
        smoothing=smoothing,
        n_tokens=int(token_counts.sum()) + n_texts,
        n_types=int(type_counts.sum()) + (n_texts > 0),
    )


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score, perplexity)`` for each input row.

    ``score`` is the model's log10 probability of the full text, and ``unigram_score`` is an add-one
    unigram baseline. ``n_known`` counts the tokens seen in training. Null or empty text is scored
    as just the end token. Duplicate rows and rows with a null ID are each scored, and other columns
    are ignored.
    """
    # Empty classes have no incoming transitions, so filling them with 0 is safe.
    steps = np.ma.log10(np.ma.divide(model.transitions, model.class_masses)).filled(0)
    score_batches = partial(
        _score_by_lexicon, lexicon=model.lexicon, steps=steps, smoothing=model.smoothing
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    partial_scores = _materialize_with_row_ids(
        texts.mapInArrow(score_batches, _SCORE_SCHEMA)
    ).rows

    transition_scores = _array_literal(steps, "array<array<double>>")
    count = F.col("count")
    word_class = F.col("class")
    score_adjustment = (
        transition_scores[F.col("before")][word_class]
        + F.zeroifnull(transition_scores[word_class][F.col("after")])
        + F.log10(count / model.smoothing + 1)
    )
    adjustments = (
        _get_rare_tokens(partial_scores, model.vocabulary)
        .groupBy("row")
        .agg(
            F.count_if(count > 0).alias("more_known"),
            F.sum(F.log10(count + 1)).alias("more_log_counts"),
            F.sum(score_adjustment).alias("more_score"),
        )
    )
    n_tokens = F.col("n_tokens")
    score = F.col("score") + F.zeroifnull("more_score")
    log_counts = F.col("log_counts") + F.zeroifnull("more_log_counts")
    log_total = math.log10(model.n_tokens + model.n_types + 1)
    return even_join(
        partial_scores.drop("rare"), ScratchTable(adjustments).rows, "row", "left"
    ).select(
        "doc_id",
        n_tokens,
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _build_vocabulary(
    texts: DataFrame, n_classes: int, core_words: int, min_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vocabulary and the classes of the suffix buckets and the end token."""
    word_counts = texts.mapInArrow(_count_words, "word string, ending long, count long")
    word_counts = ScratchTable(
        word_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    (n_words,) = word_counts.rows.agg(F.zeroifnull(F.sum("count"))).first()
    core_vocab = _collect_top_words(word_counts.rows, core_words, n_words)[
        "word"
    ].combine_chunks()
    classes, assignments = cluster_words(texts, core_vocab, n_classes, min_count)
    core_assignments = create_small_df(
        texts.sparkSession,
        zip(core_vocab.to_pylist(), classes),
        assignments.schema.toDDL(),
    )
    assignments = ScratchTable(assignments.union(core_assignments))
    suffix_class = _array_literal(classes[len(core_vocab) :], "array<int>")[
        F.col("ending").cast("int")
    ]
    vocabulary = ScratchTable(
        even_join(word_counts.rows, assignments.rows, "word", "left").select(
            "word", "count", F.coalesce("class", suffix_class).alias("class")
        )
    )
    word_counts.discard()
    assignments.discard()
    return vocabulary.rows, classes[len(core_vocab) :]


def _collect_top_words(vocabulary: DataFrame, limit: int, n_words: int) -> pa.Table:
    return (
        vocabulary.where(F.col("count") >= _MIN_LEXICON_SHARE * n_words)
        .where(F.octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _count_class_bigrams(
    texts: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, n_classes: int
) -> np.ndarray:
    """Count class bigrams using the final word-to-class assignments."""
    count_batches = partial(_count_by_lexicon, lexicon=lexicon, n_classes=n_classes)
    partial_counts = _materialize_with_row_ids(
        texts.mapInArrow(count_batches, f"pairs array<long>, {_RARE_WORDS_FIELD}")
    )
    word_class = F.col("class")
    flat_indices = F.array(
        F.col("before") * n_classes + word_class,
        word_class * n_classes + F.col("after"),
    )
    rare_counts = _get_rare_tokens(partial_counts.rows, vocabulary).select(
        F.explode(flat_indices), F.lit(1)
    )
    all_counts = partial_counts.rows.select(
        F.posexplode("pairs").alias("cell", "count")
    ).union(rare_counts)
    class_bigrams = np.zeros((n_classes, n_classes))
    for flat_index, count in (
        all_counts.dropna().groupBy("cell").agg(F.sum("count")).collect()
    ):
        class_bigrams.flat[flat_index] = count
    partial_counts.discard()
    return class_bigrams


def _get_rare_tokens(partial_results: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(row, count, before, class, after)`` for each out-of-lexicon token.

    A transition between two such tokens is attributed to the second, so the first has a null
    ``after``.
    """
    rare_tokens = partial_results.select("row", F.posexplode("rare")).select(
        "row", "pos", "col.*"
    )
    enriched = lookup(
        rare_tokens, vocabulary, "word", "left", spread_by="row"
    ).withColumns(
        {"class": F.coalesce("class", "pooled"), "count": F.zeroifnull("count")}
    )
    prev_class = F.coalesce(
        "before", F.lag("class").over(Window.partitionBy("row").orderBy("pos"))
    )
    return enriched.select("row", "count", prev_class.alias("before"), "class", "after")


def _materialize_with_row_ids(df: DataFrame) -> ScratchTable:
    """Add row IDs and materialize the result so that task retries cannot change them."""
    return ScratchTable(df.withColumn("row", F.monotonically_increasing_id()))


def _array_literal(values: np.ndarray, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = (
            split_words(chunk["text"])[0].value_counts() for chunk in in_slices(batch)
        )
        value_counts = pa.concat_arrays(list(chunk_counts))
        encoded = value_counts.field("values").dictionary_encode()
        counts = np.bincount(encoded.indices, value_counts.field("counts")).astype(
            np.int64
        )
        words = encoded.dictionary
        yield pa.record_batch(
            {"word": words, "ending": word_suffix_buckets(words), "count": counts}
        )


def _classify_tokens(
    tokens: Tokens, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the token classes, a mask of in-lexicon bigrams, and the rare words of each text."""
    classes = lexicon.classes[tokens.units]
    rare_indices = tokens.outside
    is_rare = np.zeros(len(classes), bool)
    is_rare[rare_indices] = True
    neighbours = (
        pa.array(classes[rare_indices + shift], mask=is_rare[rare_indices + shift])
        for shift in (-1, 1)
    )
    rare_words = pa.StructArray.from_arrays(
        [tokens.outside_words, classes[rare_indices], *neighbours],
        ["word", "pooled", "before", "after"],
    )
    offsets = np.searchsorted(rare_indices, tokens.ends).astype(np.int32)
    return (
        classes,
        ~(is_rare[:-1] | is_rare[1:]),
        pa.ListArray.from_arrays(offsets, rare_words),
    )


def _count_by_lexicon(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, n_classes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chain.from_iterable(map(in_slices, filter(len, batches))):
        classes, in_lexicon, rare_words = _classify_tokens(
            tokenize(chunk["text"], lexicon.words), lexicon
        )
        class_bigrams = np.bincount(
            (classes[:-1] * n_classes + classes[1:])[in_lexicon]
        )
        padded_counts = pa.array(
            [class_bigrams, *[None] * (len(chunk) - 1)], pa.list_(pa.int64())
        )
        yield pa.record_batch({"pairs": padded_counts, "rare": rare_words})


def _score_by_lexicon(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    steps: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Score in-lexicon transitions and all emissions, treating rare words as unseen."""
    for chunk in chain.from_iterable(map(in_slices, filter(len, batches))):
        tokens = tokenize(chunk["text"], lexicon.words)
        classes, in_lexicon, rare_words = _classify_tokens(tokens, lexicon)
        counts = lexicon.counts[tokens.units[1:]]
        scores = (
            np.log10(counts + smoothing) + in_lexicon * steps[classes[:-1], classes[1:]]
        )
        sum_per_text = partial(np.add.reduceat, indices=tokens.ends[:-1])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.ends),
                "n_known": sum_per_text(np.sign(counts)),
                "log_counts": sum_per_text(np.log10(counts + 1)),
                "score": sum_per_text(scores),
                "rare": rare_words,
            }
        )
