"""Test exchange clustering and class-based scoring against reference implementations."""

import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gradehouse.llm.class_model import (
    NUM_SUFFIX_BUCKETS,
    score_documents,
    train_class_model,
    word_suffix_buckets,
)
from gradehouse.llm.exchange import count_class_bigrams, exchange_classes
from tests.comparing import assert_rows_equal
from tests.conditions import NO_BROADCAST_CONF, configured
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_IDS, EDGE_CASE_TEXTS, documents

PARTS_OF_SPEECH = (
    ("the", "a", "my"),
    ("cat", "bees", "hen", "fox"),
    ("sees", "bites", "likes"),
)


def compute_log_likelihood(bigrams, classes, n_classes):
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    pair_counts = class_bigrams[class_bigrams > 0]
    class_counts = class_bigrams.sum(axis=1)[class_bigrams.sum(axis=1) > 0]
    return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(class_counts)


def get_token_classes(model, tokens):
    words = [token for token in tokens if token is not None]
    suffix_classes = model.lexicon.classes[
        len(model.lexicon.words) + word_suffix_buckets(pa.array(words))
    ]
    class_by_token = {
        word.encode(): class_id for word, _, class_id in model.vocabulary.collect()
    }
    class_by_token = (
        dict(zip(words, suffix_classes))
        | class_by_token
        | {None: model.lexicon.classes[-1]}
    )
    return {token: class_by_token[token] for token in tokens}


def test_exchange_clustering_converges_to_local_optimum():
    rng = np.random.default_rng(9)
    word_ids = rng.zipf(1.5, 3000) % 30
    bigrams = np.zeros((32, 32))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)
    classes = exchange_classes(bigrams, 4, tolerance=0)
    best_log_likelihood = compute_log_likelihood(bigrams, classes, 4)
    for word_id, target_class in product(range(32), range(4)):
        candidate_classes = np.where(np.arange(32) == word_id, target_class, classes)
        assert (
            compute_log_likelihood(bigrams, candidate_classes, 4)
            <= best_log_likelihood + 1e-6
        )


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(10)
    sentences = [" ".join(map(rng.choice, PARTS_OF_SPEECH * 3)) for _ in range(200)]
    model = train_class_model(
        documents(spark, enumerate(sentences)), n_classes=4, core_words=6
    )
    word_groups = ([word.encode() for word in group] for group in PARTS_OF_SPEECH)
    class_sets = [
        set(get_token_classes(model, group).values()) for group in word_groups
    ]
    assert list(map(len, class_sets)) == [1, 1, 1] and len(set.union(*class_sets)) == 3

    test_texts = [
        "My hen likes a fox sees",
        "hen my fox a sees likes",
        "zz yy xx ww vv uu",
    ]
    scored_df = score_documents(documents(spark, enumerate(test_texts)), model)
    fluent, scrambled, unknown = sorted(scored_df.collect())
    assert fluent.unigram_score == pytest.approx(scrambled.unigram_score)
    assert fluent.score > fluent.unigram_score > scrambled.score > unknown.score


def test_probabilities_sum_to_one_and_edge_case_scores_match_reference(
    spark, odd_documents
):
    training_texts = [
        text for doc_id, text in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS) if doc_id != 7
    ]
    train = partial(train_class_model, odd_documents.where("NOT doc_id <=> 7"), 6, 20)
    model = train(lexicon_words=50)
    counts = Counter(
        token
        for text in training_texts
        for token in [*brute_force.tokenize_lowercase(text), None]
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    sequences = [
        [None, *brute_force.tokenize_lowercase(text), None] for text in EDGE_CASE_TEXTS
    ]
    classes = get_token_classes(
        model, {token for sequence in sequences for token in sequence}
    )

    def compute_probability(prev_class, class_id, count):
        return (
            model.transitions[prev_class, class_id]
            * (count + 0.5)
            / model.class_masses[class_id]
        )

    outcomes = [(classes[token], count) for token, count in counts.items()]
    outcomes += [(class_id, 0) for class_id in model.lexicon.classes[50:-1]]
    for prev_class in range(6):
        assert sum(
            compute_probability(prev_class, *outcome) for outcome in outcomes
        ) == pytest.approx(1)

    def score_sequence(sequence):
        probabilities = (
            compute_probability(classes[a], classes[b], counts[b])
            for a, b in pairwise(sequence)
        )
        return math.fsum(map(math.log10, probabilities))

    unigram_rows = brute_force.unigram_scores(training_texts, EDGE_CASE_TEXTS)
    expected = [
        (doc_id, *row, score_sequence(sequence))
        for doc_id, row, sequence in zip(EDGE_CASE_IDS, unigram_rows, sequences)
    ]
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            score_documents(odd_documents, model).drop("perplexity"), expected
        )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert train(lexicon_words=10**6).transitions == pytest.approx(
            model.transitions
        )


def test_handles_empty_training_and_scoring_inputs(odd_documents, no_documents):
    model = train_class_model(no_documents)
    for row in score_documents(odd_documents, model).collect():
        assert (row.n_known, row.unigram_score) == (0, 0)
        assert row.perplexity == pytest.approx(NUM_SUFFIX_BUCKETS + 1)
    assert score_documents(no_documents, model).isEmpty()
