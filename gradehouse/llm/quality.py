"""Quality filtering with a short-circuit cascade of rules.

A text is kept if no rule rejects it, and evaluation stops at the first rejection. For independent
rules, ordering by rejection rate per unit cost minimises the expected cost (Hellerstein and
Stonebraker, 1993), so both are measured on a sample first. Rule order affects performance, but not
which texts are kept.
"""

import operator
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from string import ascii_uppercase, digits, punctuation, whitespace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.columns import null_to_empty

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_PROFILE_SCHEMA = "rule long, texts long, rejected long, seconds double"
_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = (digits + punctuation).encode()
# Deleting whitespace and UTF-8 continuation bytes leaves one byte per code point of a word.
_NOT_WORD_STARTS = whitespace.encode() + bytes(range(0x80, 0xC0))


class Text:
    """UTF-8 text with lazily computed quality measures."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.words = data.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.data.translate(None, _NOT_WORD_STARTS))

    @cached_property
    def n_symbols(self) -> int:
        """Number of markup or decorative symbols."""
        return self._count_of(_SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        """Number of uppercase ASCII letters."""
        return self._count_of(ascii_uppercase.encode())

    @cached_property
    def n_letter_words(self) -> int:
        """Number of words containing a character other than digits and ASCII punctuation."""
        return len(self.data.translate(None, _NOT_LETTERS).split())

    @cached_property
    def n_stutters(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 5-gram, including its first occurrence."""
        shifted = [self.words[offset:] for offset in range(REPEAT_WINDOW)]
        counts = Counter(zip(*shifted))
        if len(counts) == len(shifted[-1]):
            return 0
        starts = [i for i, ngram in enumerate(zip(*shifted)) if counts[ngram] > 1]
        return REPEAT_WINDOW + sum(
            min(REPEAT_WINDOW, b - a) for a, b in pairwise(starts)
        )

    def _count_of(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))


class Rule(NamedTuple):
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[Text], bool]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and mean seconds per text, measured on a sample."""

    rule: Rule
    rejection: float
    seconds: float


RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repetitive",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
    Rule("repeated_lines", lambda text: 3 * text.n_dup_lines > len(text.lines)),
    Rule("stuttering", lambda text: 4 * text.n_stutters > text.n_words),
    Rule("symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule("few_letters", lambda text: 10 * text.n_letter_words < 7 * text.n_words),
    Rule("shouting", lambda text: 3 * text.n_capitals > text.word_chars),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 12 * text.n_words,
    ),
)


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` texts and rank by rejection rate per unit cost.

    Rules that reject nothing come last, cheapest first. Ties (e.g. on empty input) keep their order.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    stats_df = (
        _select_content(documents)
        .sample(fraction, seed)
        .mapInArrow(partial(_profile_batches, rules=rules), _PROFILE_SCHEMA)
        .groupBy("rule")
        .agg(*(F.sum(metric) / F.sum("texts") for metric in ("rejected", "seconds")))
    )
    rule_stats = {rule_index: stats for rule_index, *stats in stats_df.collect()}
    profiles = [
        RuleProfile(rule, *rule_stats.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda p: (-p.rejection / max(p.seconds, 1e-12), p.seconds)
    )


def apply_cascade(
    documents: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in order and return ``(doc_id, *measures, rejected_by, kept)`` for every row.

    ``rejected_by`` names the first rule that rejects the full text, or is null. ``measures`` lists
    the ``Text`` counts to report for all rows. Null text is treated as empty, and so is too short.
    Null ids and duplicate rows pass through, other columns are ignored, and empty input returns no
    rows.
    """
    fields = [
        "doc_id long",
        *(f"{name} long" for name in measures),
        "rejected_by string",
    ]
    evaluate_rules = partial(_judge, rules=rules, measures=measures)
    evaluated_df = _select_content(documents).mapInArrow(
        evaluate_rules, ", ".join(fields)
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def quality_report(
    documents: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Run ``apply_cascade`` with the rules ordered by ``profile_rules``.

    The order depends on timings, so ``rejected_by`` may vary between runs if several rules match.
    """
    ordered_rules = [profile.rule for profile in profile_rules(documents, rules)]
    return apply_cascade(documents, ordered_rules, measures)


def _select_content(documents: DataFrame) -> DataFrame:
    content = null_to_empty("text").cast("binary").alias("content")
    return documents.select(F.col("doc_id").cast("long"), content)


def _profile_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for rule_index, rule in enumerate(rules):
            rejected, seconds = 0, 0.0
            for content in batch["content"]:
                # Create a new Text per rule so that cached measures do not distort the timings.
                text = Text(content.as_py())
                start_time = time.perf_counter()
                rejected += rule.rejects(text)
                seconds += time.perf_counter() - start_time
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "rule": rule_index,
                        "texts": len(batch),
                        "rejected": rejected,
                        "seconds": seconds,
                    }
                ]
            )


def _judge(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule], measures: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reasons, counts = [], {name: [] for name in measures}
        for content in batch["content"]:
            text = Text(content.as_py())
            reasons.append(
                next((rule.name for rule in rules if rule.rejects(text)), None)
            )
            for name, values in counts.items():
                values.append(getattr(text, name))
        columns = {
            name: pa.array(values, pa.int64()) for name, values in counts.items()
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **columns,
                "rejected_by": pa.array(reasons, pa.string()),
            }
        )
