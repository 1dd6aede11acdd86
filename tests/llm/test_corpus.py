"""Tests that a corpus is read in parallel, with its rows unchanged, regardless of file layout."""

from gradehouse.llm.corpus import read_documents
from tests.comparing import assert_rows_equal, collect_sorted_rows


def test_repartitions_single_file_and_reads_multiple_files_in_place(
    spark, odd_documents, tmp_path, monkeypatch
):
    monkeypatch.setattr("gradehouse.llm.corpus._MIN_TASK_BYTES", 1000)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 3)
    for n_files, expected_files in ((1, 3), (2, 2)):
        odd_documents.repartition(n_files).write.parquet(
            f"{tmp_path}/{n_files}/documents.parquet"
        )
        documents = read_documents(spark, f"{tmp_path}/{n_files}")
        assert len(documents.inputFiles()) == expected_files
        assert_rows_equal(documents, collect_sorted_rows(odd_documents))
