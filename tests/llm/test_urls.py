"""Tests for URL rule matching and the tree classifier's held-out accuracy. URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gradehouse.llm.queries import URL_RULES
from gradehouse.llm.urls import (
    Rule,
    filter_urls,
    extract_host,
    label_by_host_words,
    lexical_features,
    extract_path,
    train_url_classifier,
)
from gradehouse.operators.staging import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import generate_text, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
PAGE_SCHEMA = "page_id long, url string"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        domain, *segments = generate_text(
            rng.randrange(10**9), rng.randint(2, 4)
        ).split()
        random_hex = f"{rng.getrandbits(48):x}"
        suspicious_urls = [
            f"http://{random_hex}.example/{segments[0]}",
            f"http://{domain}.example/{segments[0]}?a=1&b=2&c=3&d={random_hex[:2]}",
            f"http://{domain}.invalid/{'/'.join(segments)}",
        ]
        benign_url = f"http://{domain}.example/{'/'.join(segments)}"
        blocked = rng.random() < 0.4
        yield rng.choice(suspicious_urls) if blocked else benign_url, blocked


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*generate_labelled_urls(1, 900), (None, True), ("http://a.example", None)]
    return train_url_classifier(
        with_conflicting_columns(create_small_df(spark, rows, LABELLED_URL_SCHEMA)), 600
    )


def test_classifies_unseen_urls_by_digits_parameters_and_suffix(spark, classifier):
    urls, labels = zip(*generate_labelled_urls(2, 300))
    verdicts = filter_urls(
        create_small_df(spark, enumerate(urls), PAGE_SCHEMA), classifier
    ).collect()
    assert (
        sum((row.verdict == "block") == labels[row.page_id] for row in verdicts)
        > 0.97 * 300
    )
    assert classifier.suffixes.agg(F.sum("suffix_urls")).first()[0] <= 600


def test_applies_longest_matching_rule_and_scores_edge_case_urls(spark, classifier):
    long_path = "/" + "x7" * 50_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://a.b.example.com/en/", "a.b.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://net/fr/\nx", "net", "/fr/\nx", "net/fr/"),
        ("http://example.com?to=http://b.net/es/", "example.com", "", None),
        ("x://É.example.com:80/", "É.example.com:80", "/", None),
        (f"://telecom{long_path}", "telecom", long_path, None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = create_small_df(spark, [(None, url) for url, *_ in cases], PAGE_SCHEMA)
    verdicts = filter_urls(
        with_conflicting_columns(pages), classifier, URL_RULES
    ).toArrow()
    assert_rows_equal(
        verdicts.select(["host", "path", "rule"]), [case[1:] for case in cases]
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in verdicts.to_pylist():
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == verdict_by_rule.get(row["rule"], model_verdict)
    assert filter_urls(pages.limit(0), classifier, URL_RULES).isEmpty()


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([("http://a.b", True)], "block")]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    classifier = train_url_classifier(
        create_small_df(spark, labels, LABELLED_URL_SCHEMA)
    )
    pages = create_small_df(
        spark, [(1, "http://a.example/"), (2, "http://a.test/")], PAGE_SCHEMA
    )
    verdicts = filter_urls(
        pages, classifier, [Rule("allow", "test"), Rule("block", "test")]
    )
    assert_rows_equal(
        verdicts.select("page_id", "verdict"), [(1, verdict), (2, "block")]
    )


def test_extracts_lexical_features_and_labels_by_host_words(spark):
    url = "https://best-casino7.example/a/b.html?x=1&y=2#top"
    features = lexical_features(F.col("url"), extract_host("url"), extract_path("url"))
    pages = create_small_df(
        spark, [(1, url), (2, "http://alphabet.example/casino")], PAGE_SCHEMA
    )
    row = pages.withColumns(features).first()
    assert (row.host_depth, row.path_depth, row.parameters, row.extension_length) == (
        2,
        2,
        2,
        4,
    )
    assert (row.digit_ratio, row.entropy) == pytest.approx(
        (3 / len(url), brute_force.entropy(url))
    )
    assert [row.blocked for row in label_by_host_words(pages).collect()] == [
        True,
        False,
    ]
