"""Benchmark decontamination by spaced-seed hashing, in built-in functions only.

A mask such as ``1110111`` hashes the words under its ones and ignores the others, so a seed still
hits where a word was substituted (Ma, Tromp and Li, "PatternHunter", 2002). Seeds of documents are
joined with seeds of benchmark items, and the words around each hit are then compared one by one.

Words are runs of letters and digits in lower case, so case, punctuation and spacing do not matter.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.columns import document_key, matches
from gradehouse.llm.corpus import join_document_results, exclude_documents
from gradehouse.operators.joins import lookup
from gradehouse.operators.picking import prefilter_by_bitmap
from gradehouse.operators.staging import stage

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    The masks must be lossless: wherever the substitutions fall in a window, one mask fits inside it
    without a one on any of them. So the seeds miss no overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "111010011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has up to 32 words, and more words than substitutions"
            )
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] + mask[-1:] == "11"
            for mask in self.masks
        ):
            raise ValueError("a mask is made of ones and zeros, with a one at each end")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placements):
                raise ValueError(f"no mask survives substitutions at {changed}")

    @property
    def shortest_seed(self) -> int:
        """The fewest words that a mask spans."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """How many words before a seed a window that holds it can start."""
        return self.window - self.shortest_seed


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Where documents overlap the items ``(item_id, text)`` of a benchmark.

    Returns ``(document, item_id, first_word, end_word)``, one row per document key, item and
    alignment. Words count from 0 in the document, and ``end_word`` is excluded.

    An item too short to fill a window with equal words must occur whole. A null text, an empty one
    and one with fewer words than the shortest mask overlap nothing. Repeated rows count once.
    """
    rule = rule or OverlapRule()
    items = stage(
        _hash_spaced_seeds(
            benchmark.select("item_id", "text").distinct(), "item_id", rule
        )
    )
    items = items.withColumnsRenamed(
        {
            "position": "item_position",
            "context": "item_context",
            "n_words": "item_words",
        }
    )
    texts = documents.select(document_key().alias("document"), "text")
    # Nearly all seeds are in no item. A bitmap of bounded size discards those before any shuffle.
    seeds = _hash_spaced_seeds(texts, "document", rule).drop("n_words")
    likely = stage(prefilter_by_bitmap(seeds, items, "seed", "left_semi"))
    hits = lookup(likely, items, "seed", spread_by="document")
    return (
        _verify_seed_hits(hits, rule)
        .groupBy("document", "item_id", "alignment")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .drop("alignment")
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """``(doc_id, contaminated, n_items, longest_overlap)`` for every row, repeated ones included.

    ``longest_overlap`` is in words. Texts of any length are searched whole, and null or empty ones
    are clean. A row without an id is judged by its own text; items without one count as one item.
    Other columns are ignored. No documents give no rows, and no items leave all clean.
    """
    found = (
        find_overlaps(documents, benchmark, rule)
        .groupBy("document")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(F.col("end_word") - F.col("first_word")).alias("longest_overlap"),
        )
    )
    return join_document_results(documents, found).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("longest_overlap").cast("long").alias("longest_overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """The rows, with all their columns, that overlap no item. An empty benchmark drops nothing."""
    return exclude_documents(documents, find_overlaps(documents, benchmark, rule))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _hash_spaced_seeds(texts: DataFrame, key: str, rule: OverlapRule) -> DataFrame:
    """The hash of each mask at each position, with the words of every window that can hold it."""
    tokens = F.col("tokens")
    position = F.col("position")
    last_position = F.greatest(F.size(tokens) - rule.shortest_seed, F.lit(0))
    hashes = [
        F.when(
            position + len(mask) <= F.size(tokens),
            F.xxhash64(
                F.lit(number),
                *(tokens[position + offset] for offset in _mask_offsets(mask)),
            ),
        )
        for number, mask in enumerate(rule.masks)
    ]
    context = [
        F.get(tokens, position + offset) for offset in range(-rule.reach, rule.window)
    ]
    return (
        texts.select(key, matches(F.lower("text"), _TOKEN_PATTERN).alias("tokens"))
        .select(
            key,
            tokens,
            F.explode(F.sequence(F.lit(0), last_position)).alias("position"),
        )
        .select(key, tokens, position, F.explode(F.array(*hashes)).alias("seed"))
        .where(F.col("seed").isNotNull())
        .select(
            key,
            position,
            "seed",
            F.array(*context).alias("context"),
            F.size(tokens).alias("n_words"),
        )
    )


def _verify_seed_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """The hits that lie in a window with enough equal words, and how far those words extend."""
    flags = [
        F.when(F.col("context")[at] == F.col("item_context")[at], 1 << at)
        .otherwise(0)
        .cast("long")
        for at in range(rule.reach + rule.window)
    ]
    needed = F.least(F.col("item_words"), F.lit(rule.window - rule.substitutions))
    windows = F.lit([(2**rule.window - 1) << shift for shift in range(rule.reach + 1)])
    equal = F.col("equal")
    origin = F.col("position") - rule.reach
    in_each_window = F.transform(
        windows, lambda window: window.bitwiseAND(F.col("flags"))
    )
    return (
        hits.withColumn(
            "flags", reduce(lambda left, right: left.bitwiseOR(right), flags)
        )
        .withColumn("equal", F.explode(in_each_window))
        .where(F.bit_count(equal) >= needed)
        .select(
            "document",
            "item_id",
            (F.col("position") - F.col("item_position")).alias("alignment"),
            (origin + F.bit_count(equal.bitwiseAND(-equal) - 1)).alias("first_word"),
            (origin + F.length(F.bin(equal))).alias("end_word"),
        )
    )
