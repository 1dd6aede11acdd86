"""Secret detection with regex patterns and sliding-window entropy, using only built-in functions.

Candidates are long runs of one character class. A window slides over each candidate, updating its
character counts and entropy incrementally for the incoming and outgoing character. A candidate is a
secret if any window reaches its class's entropy threshold and no allow-list pattern matches it.

Each row is processed independently, so a scan needs no shuffle.
"""

import math
import re
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.columns import (
    split_around_spans,
    let,
    matches,
    merge_spans,
    null_to_empty,
    prefix_sums,
)


class SecretPattern(NamedTuple):
    """A regex whose match is a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An alphabet and its entropy threshold.

    A run of ``alphabet`` is a secret if any ``window`` consecutive characters have an entropy of at
    least ``min_bits`` per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Over 95% of uniformly random windows of each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=20, min_bits=3.75
    ),
)

# Known false positives: high-entropy candidates that are not secrets.
ALLOW_LIST = (
    # UUIDs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholders and sequential characters
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxx|abcdefgh|01234567",
    # Words, numbers, and identifiers or paths composed of them
    r"^[+/_-]*+(?:(?:[a-z]*+(?:[A-Z][a-z]{2,}+)*+\d*+|[A-Z]++\d*+)(?:[+/_-]++|$))++$",
)

# Fixed-point scale for entropy sums, to avoid floating-point drift on long candidates.
_UNITS_PER_BIT = 10**9

# Windows per chunk. Scanning a candidate stops at the first chunk with a high-entropy window.
_CHUNK_SIZE = 256


def find_secret_spans(
    text: Column | str,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as an array of ``(kind, start, end)`` spans.

    A span covers a whole match or candidate, with zero-based code point offsets and an exclusive
    end. Spans are ordered by start, then by kind as listed; different kinds may overlap. The
    allow-list applies only to entropy candidates, never to pattern matches. Null or empty text has
    no spans, and long text is never truncated.
    """

    def scan(full_text: Column) -> Column:
        span_arrays = [_find_pattern_spans(full_text, pattern) for pattern in patterns]
        span_arrays += [
            _find_entropy_spans(full_text, char_class, allow_list)
            for char_class in classes
        ]
        return F.sort_array(F.flatten(F.transform(F.array(*span_arrays), _with_rank)))

    kinds = F.lit([detector.kind for detector in (*patterns, *classes)])
    return F.transform(
        let(null_to_empty(text), scan),
        lambda hit: F.struct(
            kinds[hit["rank"]].alias("kind"),
            hit["start"].alias("start"),
            hit["end"].alias("end"),
        ),
    )


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Merge the spans and replace each merged span with ``marker``. Null text stays null."""
    parts = let(
        merge_spans(spans), lambda merged_spans: split_around_spans(text, merged_spans)
    )
    return F.when(text.isNotNull(), F.array_join(parts, marker))


def redact_documents(documents: DataFrame) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars``, if present, for the changed rows.

    Nulls, duplicate rows and other columns of any name are preserved. Empty input returns no rows.
    """
    row, clean_text = F.col("row"), F.col("clean")
    updated_row = row.withField("text", clean_text)
    if "n_chars" in documents.columns:
        length = F.length(clean_text).cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            F.when(clean_text != row["text"], length).otherwise(row["n_chars"]),
        )
    redacted = redact(F.col("text"), find_secret_spans("text")).alias("clean")
    packed_df = documents.select(F.struct("*").alias("row"), redacted)
    return packed_df.select(updated_row.alias("row")).select("row.*")


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over the candidate's windows, in bits per character.

    With counts c, a window of w characters has entropy log w - sum(c log c) / w. The window is
    initialized with padding symbols, which the first w steps evict. Returns null for a candidate
    shorter than the window.
    """
    width = char_class.window
    weights = [
        round(n * math.log2(n) * _UNITS_PER_BIT) if n else 0 for n in range(width + 1)
    ]
    deltas = F.lit([curr - prev for prev, curr in pairwise(weights)]).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        added = step["enters"]
        removed = step["leaves"]
        change = F.when(
            added != removed, deltas[counts[added]] - deltas[counts[removed] - 1]
        )
        total = acc["total"] + F.zeroifnull(change)
        new_counts = F.transform(
            counts,
            lambda n, i: n + (i == added).cast("int") - (i == removed).cast("int"),
        )
        return make_state(
            new_counts, total, F.least(acc["least"], F.when(step["full"], total))
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.zeroifnull(F.get(symbols, i - width)).alias("leaves"),
                (i >= width - 1).alias("full"),
            ),
        )

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, alphabet)
    )
    initial_counts = F.lit([width] + [0] * len(char_class.alphabet))
    initial_state = make_state(initial_counts, F.lit(weights[width]), F.lit(None))
    initial_state = initial_state.cast(
        "struct<counts: array<int>, total: bigint, least: bigint>"
    )
    min_total = F.aggregate(let(symbols, build_steps), initial_state, slide_window)[
        "least"
    ]
    return math.log2(width) - min_total / float(width * _UNITS_PER_BIT)


def _find_pattern_spans(text: Column, detector: SecretPattern) -> Column:
    def meets_min_length(hit: Column) -> Column:
        group = F.regexp_extract(hit["match"], detector.pattern, detector.group)
        return (
            F.length(group if detector.group else hit["match"]) >= detector.min_length
        )

    return F.filter(_locate_matches(text, detector.pattern), meets_min_length)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def has_high_entropy(chunk: Column) -> Column:
        return max_window_entropy(chunk, char_class) >= char_class.min_bits

    def is_secret(hit: Column) -> Column:
        not_allow_listed = F.lit(True)
        for pattern in allow_list:
            not_allow_listed &= ~hit["match"].rlike(pattern)
        chunk_pattern = f"(?s)(?=(.{{1,{_CHUNK_SIZE + char_class.window - 1}}})).{{1,{_CHUNK_SIZE}}}"
        chunks = F.array_distinct(matches(hit["match"], chunk_pattern, group=1))
        return not_allow_listed & F.exists(chunks, has_high_entropy)

    char_regex = f"[{re.escape(char_class.alphabet)}]"
    return F.filter(
        _locate_matches(text, f"(?<!{char_regex}){char_regex}{{{char_class.window},}}"),
        is_secret,
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return ``(match, start, end)`` for each match, using prefix sums of gap and match lengths."""

    def add_offsets(matched: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matched))
        strides = F.zip_with(
            gaps, matched, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matched) > 0, prefix_sums(strides)).otherwise(F.array())
        return F.zip_with(
            matched,
            ends,
            lambda match, end: F.struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(matches(text, pattern), add_offsets)


def _with_rank(hits: Column, rank: Column) -> Column:
    def to_sort_key(hit: Column) -> Column:
        return F.struct(
            hit["start"].alias("start"), rank.alias("rank"), hit["end"].alias("end")
        )

    return F.transform(hits, to_sort_key)
