"""Tests for secret scanning against a plain Python reference. All credentials are fake."""

import random

import pytest
from pyspark.sql import functions as F

from gradehouse.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact,
    find_secret_spans,
)
from tests.llm import brute_force
from tests.llm.corpora import FAKE_TOKEN, documents

RANDOM_KEY = "q7ZxP2mK9vLb4RtW8yNc3HdF6sJg"


def collect_secret_spans(spark, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", find_secret_spans("text"))
        .collect()
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(rows)]


def shaped(spans):
    return [tuple(span) for span in spans if not span[0].startswith("entropy")]


def test_pattern_spans_match_regex_code_point_offsets(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "SECRET",
        "Api_Key",
        "apikey",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
    ]
    parts += ["😀", "é", "AKIA", "Z" * 11, "7", "abcdef12", "0" * 31, FAKE_TOKEN]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)]
    texts += ["token=secret: abcdefghij", f"é {'0' * 32}" * 3000]
    expected = list(map(brute_force.shaped_secrets, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert list(map(shaped, collect_secret_spans(spark, texts))) == expected


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(4), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: rng.randint(1, 66)], k=width + extra))
        for extra in range(80)
    ]
    max_entropy = max_window_entropy(F.col("text"), characters)
    for text, bits in (
        documents(spark, enumerate(texts)).select("text", max_entropy).collect()
    ):
        windows = (
            text[start : start + width] for start in range(len(text) - width + 1)
        )
        assert bits == pytest.approx(max(map(brute_force.entropy, windows)), abs=1e-7)

    keys = ("".join(rng.choices(characters.alphabet, k=width)) for _ in range(2000))
    assert (
        sum(brute_force.entropy(key) >= characters.min_bits for key in keys)
        > 0.95 * 2000
    )


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    assert collect_secret_spans(
        spark, [f"é {RANDOM_KEY}.", padded, FAKE_TOKEN[:26].upper()]
    ) == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 428)],
        [("entropy_hex", 0, 26), ("entropy_base64", 0, 26)],
    ]
    non_secrets = [
        "3f2b8c1e-9d4a-4e67-b50c-7a1d2e9f6c38",
        f"EXAMPLE{RANDOM_KEY}",
        "quickBrownFoxJumpsOverLazyDog",
        "docs/quick-brown_fox/v2/JUMPS_OVER",
        "thequickbrownfoxjumpsoverlazydogs",
        "3141592653589793238462643383",
        "aB3" * 30,
        "a-" * 20_000,
    ]
    assert collect_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_detects_key_at_any_offset_in_long_string(spark):
    padded = ["A" * offset + RANDOM_KEY[:16] + "A" * 300 for offset in range(235, 262)]
    blob = random.Random(5).randbytes(2_000_000).hex().upper()
    spans_per_doc = collect_secret_spans(
        spark, [*padded, blob, "aB3" * 10**6 + RANDOM_KEY]
    )
    assert all(spans[-1][:2] == ("entropy_base64", 0) for spans in spans_per_doc)


def test_scans_and_redacts_edge_case_documents(odd_documents, no_documents):
    spans_col = find_secret_spans("text")
    columns = "text", spans_col, redact(F.col("text"), spans_col, "<>")
    for text, spans, redacted in odd_documents.select(*columns).collect():
        assert shaped(spans) == brute_force.shaped_secrets(text)
        assert redacted == (text and text.replace(f"token={FAKE_TOKEN}", "<>"))
    assert no_documents.select(*columns).isEmpty()
