"""Tests for full-table queries on a sample corpus, against SQL, brute force or held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradehouse.llm import queries, queries_sql
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def corpus(sample_corpus):
    return (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")
        .to_pandas()
    )


def assert_matches_sql(result, corpus_dir, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(table, pq.read_table(f"{corpus_dir}/{table}.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    assert_rows_equal(
        result.select(*expected.column_names), collect_sorted_rows(expected)
    )


def in_fold(corpus, fold, of):
    return corpus.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % of == fold
    )


def to_sorted_pandas(df):
    return df.toPandas().sort_values("doc_id", ignore_index=True)


def test_benchmark_contamination(spark, sample_corpus, corpus):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = pq.read_table(f"{sample_corpus}/benchmark.parquet")["text"].to_pylist()
    items = list(map(normalize, items))
    contains_item = corpus.text.map(normalize).map(
        lambda text: any(item in text for item in items)
    )
    result = to_sorted_pandas(queries.benchmark_contamination(spark, sample_corpus))
    assert contains_item.any() and list(result.contaminated) == list(contains_item)


def test_document_licenses(spark, sample_corpus, corpus):
    has_license = corpus.text.str.contains(
        "licensed under|released under|rights reserved", case=False
    )
    result = to_sorted_pandas(queries.document_licenses(spark, sample_corpus))
    assert has_license.any() and list(result.license.notna()) == list(has_license)


def test_url_verdicts(spark, sample_corpus):
    verdicts = queries.url_verdicts(spark, sample_corpus)
    rule_verdicts = verdicts.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(rule_verdicts, sample_corpus, queries_sql.URL_RULE_VERDICTS_SQL)


def test_document_secrets(spark, sample_corpus, corpus):
    result = queries.document_secrets(spark, sample_corpus)
    assert_matches_sql(result, sample_corpus, queries_sql.SECRET_COUNTS_SQL)
    for text, row in zip(
        corpus.text, to_sorted_pandas(result).itertuples(), strict=True
    ):
        spans = [":".join(map(str, span)) for span in brute_force.shaped_secrets(text)]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_near_duplicates(spark, sample_corpus, corpus):
    fingerprints = list(map(brute_force.simhash, corpus.text))
    groups = corpus.doc_id[brute_force.hamming_components(fingerprints, 4)]
    expected = zip(corpus.doc_id, (f"{value:016x}" for value in fingerprints), groups)
    assert_rows_equal(queries.near_duplicates(spark, sample_corpus), list(expected))


def test_repeated_passages(spark, sample_corpus, corpus):
    sizes = [len(text.encode()) for text in corpus.text]
    dedup_results = brute_force.remove_repeated_runs(corpus.text, 200)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, (spans, deduped) in zip(corpus.doc_id, sizes, dedup_results)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_corpus), expected)


def test_document_languages(spark, sample_corpus, corpus):
    result = to_sorted_pandas(queries.document_languages(spark, sample_corpus))
    assert list(result.held_out) == list(in_fold(corpus, 1, of=3))
    assert (result.lang_pred == corpus.lang)[result.held_out].mean() > 0.97


def test_language_model_scores(spark, sample_corpus, corpus):
    result = to_sorted_pandas(queries.language_model_scores(spark, sample_corpus))
    held_out = in_fold(corpus, 2, of=7)
    n_tokens, n_known, scores = zip(
        *brute_force.unigram_scores(corpus.text[~held_out], corpus.text)
    )
    assert list(result.held_out) == list(held_out)
    assert (tuple(result.n_tokens), tuple(result.n_known)) == (n_tokens, n_known)
    assert set(result.train_tokens) == {result.n_tokens[~held_out].sum()}
    assert tuple(result.base_score) == pytest.approx(scores)
    assert result.score[held_out].sum() > result.base_score[held_out].sum()


def test_document_quality(spark, sample_corpus):
    result = queries.document_quality(spark, sample_corpus)
    assert_matches_sql(result, sample_corpus, queries_sql.QUALITY_MEASURES_SQL)
    labelled = to_sorted_pandas(result).merge(
        pq.read_table(f"{sample_corpus}/labels.parquet").to_pandas()
    )
    assert not labelled.kept[labelled.base_failed].any()
    assert (labelled.kept == (labelled.quality == 1))[
        ~labelled.base_failed
    ].mean() > 0.97


def test_source_mixture(spark, sample_corpus):
    result = queries.source_mixture(spark, sample_corpus)
    assert_matches_sql(result, sample_corpus, queries_sql.SOURCE_TARGETS_SQL)
