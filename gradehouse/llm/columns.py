"""Column expressions on texts and on spans of text, made of built-in functions only."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The least distance between two different results of ``draw``.
DRAW_STEP = 2.0**-53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    is_ascii = F.length(text) == F.octet_length(text)
    by_table = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(by_table)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost matches of a pattern that do not overlap, or one group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space. A null text has none."""
    return matches(null_to_empty(text), WORD_PATTERN)


def document_key() -> Column:
    """What identifies a document in joins: its id and a hash of its text.

    Structs compare equal even where they hold nulls. So documents without an id, and different
    documents under one id, each keep their own result.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("version"))


def draw(seed: int, *values: Column | str) -> Column:
    """A number in [0, 1) that looks random but is the same in every run and every retried task."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) * DRAW_STEP


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array. Each pass doubles the reach, so n numbers take log n passes."""

    def widen(totals: Column, level: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals, lambda own, at: own + F.zeroifnull(F.get(totals, at - reach))
        )

    def scan(start: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(start), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), start, widen)

    return let(numbers.cast("array<int>"), scan)


def span(start: Column, end: Column) -> Column:
    """A stretch of text, counted from 0 and with its end excluded."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """The maximal runs that an array of spans covers, in order. Spans that touch are one run."""

    def runs(starts: Column, ends: Column) -> Column:
        # With both ends sorted on their own, a gap is a start beyond the end before it.
        opens = F.filter(
            starts, lambda start, at: (at == 0) | (start > F.get(ends, at - 1))
        )
        last = F.size(ends) - 1
        closes = F.filter(
            ends, lambda end, at: (at == last) | (F.get(starts, at + 1) > end)
        )
        return F.zip_with(opens, closes, span)

    bounds = let(
        spans, lambda each: span(F.sort_array(each["start"]), F.sort_array(each["end"]))
    )
    return let(bounds, lambda both: runs(both["start"], both["end"]))


def split_around_spans(content: Column, runs: Column) -> Column:
    """The parts of a string or binary value before, between and after ordered, disjoint runs."""
    starts = F.concat(F.array(F.lit(0)), runs["end"])
    ends = F.concat(runs["start"], F.array(F.length(content)))

    def parts(whole: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda at, end: F.substring(whole, at + 1, end - at)
        )

    return let(content, parts)
