"""Tests for cross-parsing (against substring search) and held-out language ID accuracy."""

import random

import pyarrow as pa
import pytest

from gradehouse.llm.batches import flatten_text_bytes
from gradehouse.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from gradehouse.llm.suffix_automata import CrossParser, suffix_automaton
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_IDS, EDGE_CASE_ROWS, documents, generate_text


def greedy_phrases(text, sample):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on languages with highly imbalanced sample sizes."""
    rows = [(doc_id, generate_text(doc_id, 300), "north") for doc_id in range(100, 200)]
    rows += [
        (1, generate_text(50, 150, "south"), "south"),
        (2, "kq", "tiny"),
        (3, "123", "digits"),
    ]
    return train_language_model(documents(spark, rows), language_bytes=20_000)


@pytest.mark.parametrize("count", [3, 60])
def test_phrase_counts_equal_greedy_longest_match_parse(count):
    rng = random.Random(8)
    samples = [
        bytes(rng.choices(alphabet, k=300)) for alphabet in (b"ab", b"abc\xff")
    ] + [b"a"]
    texts = [
        bytes(rng.choices(b"aabbcd\xff", k=rng.randrange(200))) for _ in range(count)
    ]
    texts += [b"", samples[0]]
    parser = CrossParser([suffix_automaton(sample) for sample in samples])
    expected = [[greedy_phrases(text, sample) for sample in samples] for text in texts]
    assert (
        parser.count_phrases(*flatten_text_bytes(pa.array(texts))).tolist() == expected
    )


def test_identifies_short_unseen_texts_despite_class_imbalance(spark, model):
    assert model.languages == ("north", "south", "tiny")
    assert len(model.automata[0]) < 3 * 20_000
    labels = ["north", "south"] * 50
    rows = [
        (i, generate_text(1000 + i, 8, lang).title(), "tiny")
        for i, lang in enumerate(labels)
    ]
    predictions = identify_languages(documents(spark, rows), model)
    assert_rows_equal(
        predictions.where("score > 0.5").select("doc_id", "lang_pred"),
        list(enumerate(labels)),
    )


def test_filter_uses_full_text_and_drops_unknown_scripts(spark, model):
    texts = [
        f"{generate_text(60, 2000)} {generate_text(61, 9000, 'south')}",
        generate_text(62, 50),
        "ничего не выучено",
    ]
    df = documents(spark, enumerate(texts))
    assert_rows_equal(filter_by_language(df, model).select("doc_id"), [(0,), (1,)])
    assert_rows_equal(filter_by_language(df, model, ["south"]).select("doc_id"), [(0,)])


def test_breaks_ties_alphabetically(spark):
    df = documents(
        spark, [(1, generate_text(63, 30), "b"), (2, generate_text(63, 30), "a")]
    )
    predictions = identify_languages(df, train_language_model(df)).drop("bits_per_byte")
    assert_rows_equal(predictions, [(1, "a", 0.5), (2, "a", 0.5)])


def test_handles_edge_case_documents(odd_documents):
    model = train_language_model(odd_documents)
    predictions = identify_languages(odd_documents, model).where(
        "score BETWEEN 0 AND 1"
    )
    expected = [
        (row[0], (row[2] or "north") if has_letter(row[1]) else "und")
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(predictions.select("doc_id", "lang_pred"), expected)
    filtered_df = filter_by_language(odd_documents, model).select("doc_id", "found")
    assert_rows_equal(
        filtered_df, [(doc_id, "mine") for doc_id, lang in expected if lang != "und"]
    )


def test_handles_empty_training_set_and_empty_input(odd_documents, no_documents, model):
    empty_model = train_language_model(no_documents)
    undetermined = [(doc_id, "und", 0.0, None) for doc_id in EDGE_CASE_IDS]
    assert_rows_equal(identify_languages(odd_documents, empty_model), undetermined)
    assert filter_by_language(odd_documents, empty_model).count() == sum(
        has_letter(r[1]) for r in EDGE_CASE_ROWS
    )
    assert identify_languages(no_documents, model).isEmpty()


def test_rejects_too_many_languages_for_byte_budget(odd_documents):
    with pytest.raises(ValueError, match="too little text"):
        train_language_model(odd_documents, total_bytes=1500)
