"""Tests for the shared column expressions, compared with plain Python results."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from gradehouse.llm.columns import (
    ascii_lower,
    split_around_spans,
    merge_spans,
    prefix_sums,
    words,
)
from gradehouse.operators.staging import create_small_df
from tests.llm.brute_force import tokenize_lowercase


def test_tokenization_and_lowercasing_are_ascii_only(odd_documents):
    for text, tokens in odd_documents.select(
        "text", words(ascii_lower(F.col("text")))
    ).collect():
        assert [word.encode() for word in tokens] == tokenize_lowercase(text)


def test_prefix_sums_match_accumulate_for_varied_lengths(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(9) for _ in range(length)] for length in [*range(35), 1024, 1025]
    ]
    df = create_small_df(spark, zip(arrays), "numbers array<int>")
    for numbers, totals in df.select(
        "numbers", prefix_sums(F.col("numbers"))
    ).collect():
        assert totals == list(accumulate(numbers))


def test_merges_nested_and_adjacent_spans_and_splits_around_them(spark):
    spans = [
        {"start": start, "end": end} for start, end in [(7, 8), (1, 5), (2, 3), (5, 6)]
    ]
    df = create_small_df(
        spark, [(spans,), ([],)], "spans array<struct<start: int, end: int>>"
    )
    merged = merge_spans(F.col("spans"))
    assert df.select(
        merged, split_around_spans(F.lit("aébcdefgh"), merged)
    ).collect() == [
        ([(1, 6), (7, 8)], ["a", "f", "h"]),
        ([], ["aébcdefgh"]),
    ]
