"""Five-stage pipeline from raw documents to a training mix. Each stage reads the previous output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages but
the last preserve their input columns, regardless of name. Texts are never truncated, rows with a
null id are evaluated on their own text, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from gradehouse.llm.corpus import read_documents, read_table
from gradehouse.llm.decontamination import drop_contaminated
from gradehouse.llm.language import filter_by_language, train_language_model
from gradehouse.llm.mixing import cycling_weights, mix
from gradehouse.llm.queries import SOURCE_WEIGHTS
from gradehouse.llm.secret_scan import redact_documents
from gradehouse.llm.simhash import drop_near_duplicates
from gradehouse.operators.staging import stage, temporary_staging
from gradehouse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the languages labelled in the ``lang`` column.

    Null texts and texts without letters are dropped. If there are no labels, all others are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest id, even if ids repeat."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``, keeping all rows and nulls."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight; ``epoch`` numbers the repetitions.

    A null source is treated as a separate source.
    """
    return mix(docs, cycling_weights(SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the training mix of a corpus as Parquet and clean up the staging data."""
    parser = ArgumentParser(description="Turn a corpus into a training mix.")
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    with temporary_staging():
        run(build_session("corpus pipeline"), options.corpus).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
