"""Fixtures for the supplied corpus tables."""

import pyarrow.parquet as pq
import pytest

from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def corpus_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the supplied documents, keyed by `doc_id`."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
