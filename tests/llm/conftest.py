"""Fixtures for the corpus tests."""

import pytest

from nightledger.llm.corpus import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def mixed_texts(sample_docs):
    """Edge-case texts followed by the sample texts. Each text's index is its document ID."""
    return [
        *EDGE_CASE_TEXTS,
        *(row.text for row in sample_docs.orderBy("doc_id").collect()),
    ]


@pytest.fixture(scope="session")
def mixed_docs(spark, mixed_texts):
    return documents(spark, mixed_texts)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
