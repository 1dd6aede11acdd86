"""Tests for quality rules, profile-based ordering and short-circuiting. Texts are synthetic."""

import time

from gradehouse.llm.quality import (
    RULES,
    Rule,
    Text,
    apply_cascade,
    profile_rules,
    quality_report,
)
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import tokenize_lowercase
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def test_text_metrics_match_hand_computed_values():
    text = Text("é a b c d\n\n \n \né a b c d\né a b c d \n<x\u00a0y> 12 12".encode())
    assert (text.n_words, text.word_chars, text.n_symbols) == (18, 24, 2)
    assert (text.n_dup_lines, text.n_repeat_words, text.n_stutters) == (1, 15, 1)
    assert [Text(b"a " * count).n_repeat_words for count in (0, 4, 5, 6)] == [
        0,
        0,
        0,
        6,
    ]


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    clean = generate_text(70, 100)
    cases = {
        None: clean,
        "too_short": generate_text(71, 9),
        "repetitive": f"{clean} {clean[:150]}",
        "repeated_lines": clean + "\nmenu one\nhome" * 2,
        "stuttering": " ".join(f"{word} {word}" for word in clean.split()),
        "symbols": clean.replace(" ", "# ", 20),
        "few_letters": f"{clean} {' '.join(map(str, range(100, 160)))}",
        "shouting": clean.upper(),
        "word_length": " ".join(word * 4 for word in clean.split()),
    }
    df = documents(spark, enumerate(cases.values()))
    expected = [(doc_id, reason, reason is None) for doc_id, reason in enumerate(cases)]
    assert_rows_equal(apply_cascade(df, RULES), expected)
    assert_rows_equal(apply_cascade(df, RULES[::-1]), expected)


def test_rules_are_ranked_by_rejection_rate_per_cost(spark):
    def make_rule(name, delay_seconds, modulus):
        return Rule(
            name, lambda text: time.sleep(delay_seconds) or text.n_words % modulus == 0
        )

    rules = [
        make_rule("idle", 0, 1000),
        make_rule("slow", 0.04, 1),
        make_rule("lax", 0.002, 4),
        make_rule("strict", 0.001, 1),
    ]
    profiles = profile_rules(
        documents(spark, [(n, "a " * n) for n in range(1, 41)]), rules
    )
    assert [(profile.rule.name, profile.rejection) for profile in profiles] == [
        ("strict", 1),
        ("lax", 0.25),
        ("slow", 1),
        ("idle", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        RULES[0],
        Rule("long_words", lambda text: text.word_chars / text.n_words > 50),
    ]
    assert_rows_equal(
        apply_cascade(documents(spark, [(1, "")]), rules), [(1, "too_short", False)]
    )


def test_handles_edge_case_documents_and_empty_input(odd_documents, no_documents):
    sizes = [(row[0], len(tokenize_lowercase(row[1]))) for row in EDGE_CASE_ROWS]
    report = quality_report(odd_documents, measures=["n_words"]).drop("rejected_by")
    assert_rows_equal(
        report, [(doc_id, size, size >= 10 and doc_id != 6) for doc_id, size in sizes]
    )
    assert [profile.rule for profile in profile_rules(no_documents)] == list(RULES)
    assert quality_report(no_documents).isEmpty()
