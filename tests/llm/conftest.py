"""Shared corpus fixtures for the LLM operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, empty and very long texts, duplicate rows and IDs, and extra columns."""
    return corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpora.documents(spark, [])


@pytest.fixture(scope="session")
def sample_corpus(sample_folders):
    return str(sample_folders / "sf0.001")
