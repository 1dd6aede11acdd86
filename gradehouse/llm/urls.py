"""URL filters: allow and block rules first, then gradient-boosted trees on lexical features.

The model uses only a URL's structure and its host suffix's block statistics, never its words, so it
generalizes to hosts that are not on any list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.columns import ascii_lower, draw, let, null_to_empty
from gradehouse.operators.staging import stage

# Words that mark a host as gambling, adult, drug-selling, advertising, spam or piracy.
ABUSE_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popup", "tracker"),
    *("phishing", "spam", "torrent", "warez"),
)

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR_URLS = 20
_TRAINING_ROWS_PER_TASK = 20_000


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model and the suffix counts used in its features (at most one row per training URL).

    ``trees`` is None if all training labels were the same; every URL then scores ``block_rate``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to rows with a ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls_df.withColumn("block_score", F.lit(self.block_rate))
        scored = self.trees.transform(
            _with_features(urls_df, self.suffixes, self.block_rate)
        )
        return scored.select(
            *urls_df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without a ``://``, host and path are empty."""
    return F.regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return ``(url, blocked)`` for an unlabelled crawl, blocking hosts with a keyword token."""
    blocked = F.arrays_overlap(
        F.split(extract_host("url"), "[^a-z]+"), F.lit(list(keywords))
    )
    return pages.select("url", blocked.alias("blocked"))


def train_url_classifier(
    labelled: DataFrame,
    max_rows: int = 100_000,
    num_trees: int = 20,
    depth: int = 4,
    seed: int = 0,
) -> UrlClassifier:
    """Train a GBT classifier on ``(url, blocked)`` rows, dropping nulls and duplicates.

    Args:
        max_rows: the maximum size of the training sample, which is selected by URL hash.
    """
    valid_df = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    sample_key = draw(seed, "url")
    candidates = valid_df.where(
        sample_key < max_rows / max(valid_df.count(), 1)
    ).distinct()
    sample = stage(
        candidates.orderBy(sample_key, "label")
        .limit(max_rows)
        .select(*_url_columns(), "label")
    )
    suffix_counts = stage(
        sample.groupBy(_host_suffix().alias("suffix"))
        .agg(F.count("*").alias("suffix_urls"), F.sum("label").alias("suffix_blocked"))
        .coalesce(1)
    )
    num_rows, block_rate = sample.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    if block_rate in (0, 1):
        return UrlClassifier(None, suffix_counts, float(block_rate))
    features = stage(
        _with_features(sample, suffix_counts, block_rate).select("features", "label")
    )
    estimator = GBTClassifier(
        maxIter=num_trees,
        maxDepth=depth,
        stepSize=0.2,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = estimator.fit(features.repartition(1 + num_rows // _TRAINING_ROWS_PER_TASK))
    return UrlClassifier(model, suffix_counts, block_rate)


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_score)`` for each ``(page_id, url)`` row.

    The longest matching rule applies; ties go to the longer host, then to ``block``. If no rule
    matches, ``rule`` is null and the URL is blocked if its score exceeds the threshold. A null or
    malformed URL has an empty host and path and matches no rule. Such URLs, and very long ones, are
    scored normally. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    sorted_rules = sorted(rules, key=_precedence, reverse=True)
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    matched_rule = F.coalesce(*map(_decision_if_matches, sorted_rules), no_match)
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return classifier.score(pages.select("page_id", *_url_columns())).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], model_verdict).alias("verdict"),
        "block_score",
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's lexical feature columns, keyed by name."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_vowel_ratio": _match_ratio(host, "[aeiou]"),
        "host_hyphens": _count_matches(host, "-"),
        "escapes": _count_matches(url, "[%@]"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&;]+"),
        "suffix_length": F.length(F.substring_index(host, ".", -1)),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _url_columns() -> list[Column]:
    url = null_to_empty("url")
    return [
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ]


def _host_suffix() -> Column:
    """Extract the host's last label. The 63-character DNS limit keeps the suffix table small."""
    return F.regexp_extract("host", r"\.([^.:]{1,63})(?::\d*)?\z", 1)


def _with_features(
    urls_df: DataFrame, suffix_counts: DataFrame, block_rate: float
) -> DataFrame:
    url_count = F.zeroifnull("suffix_urls")
    blocked_count = F.zeroifnull("suffix_blocked")
    feature_columns = [
        *lexical_features(F.col("url"), F.col("host"), F.col("path")).values(),
        F.log1p(url_count),
        (blocked_count + _SUFFIX_PRIOR_URLS * block_rate)
        / (url_count + _SUFFIX_PRIOR_URLS),
    ]
    return (
        urls_df.withColumn("suffix", _host_suffix())
        .join(F.broadcast(suffix_counts), "suffix", "left")
        .withColumn(
            "features", array_to_vector(F.array(*feature_columns).cast("array<double>"))
        )
    )


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"


def _decision_if_matches(rule: Rule) -> Column:
    host = F.col("host")
    host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
    name = F.lit(rule.host + rule.path)
    verdict = F.lit(rule.verdict)
    decision = F.struct(name.alias("name"), verdict.alias("verdict"))
    return F.when(host_matches & F.col("path").startswith(rule.path), decision)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character, F.lit(""))) / F.length(
            text
        )
        return acc - let(probability, lambda p: p * F.log2(p))

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)
