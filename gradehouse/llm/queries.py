"""Queries that run each operator with production settings on a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.llm.class_model import score_documents, train_class_model
from gradehouse.llm.corpus import read_documents, read_table
from gradehouse.llm.decontamination import contamination_report
from gradehouse.llm.language import identify_languages, train_language_model
from gradehouse.llm.licenses import license_report
from gradehouse.llm.mixing import cycling_weights, mixture_report
from gradehouse.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, quality_report
from gradehouse.llm.repeats import remove_repeats
from gradehouse.llm.secret_scan import SECRET_PATTERNS, find_secret_spans
from gradehouse.llm.simhash import find_near_duplicate_groups
from gradehouse.llm.urls import (
    Rule,
    filter_urls,
    label_by_host_words,
    train_url_classifier,
)

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, up to two substitutions."""
    documents = read_documents(spark, folder)
    return contamination_report(documents, read_table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences that match each document's full text or one of its paragraphs or lines."""
    return license_report(read_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block pages by ``URL_RULES``, falling back to trees trained on abusive hostnames."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(
        pages, train_url_classifier(label_by_host_words(pages)), URL_RULES
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all spans."""
    secret_spans = F.col("found")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secret_spans, lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    documents = read_documents(spark, folder)
    return documents.select("doc_id", find_secret_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(secret_spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's four-word shingle SimHash and its group within Hamming distance 4."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return unigram and word-class log10 probabilities per document, holding out a seventh."""
    documents = read_documents(spark, folder)
    held_out = _in_fold(2, of=7)
    model = train_class_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures, a short-or-repetitive flag, and whether it is kept."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    report = quality_report(read_documents(spark, folder), measures=measures)
    return report.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampled word counts per document for a 150% corpus budget, capped at two epochs."""
    return mixture_report(
        read_documents(spark, folder), cycling_weights(SOURCE_WEIGHTS)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` falls in the given fold. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
