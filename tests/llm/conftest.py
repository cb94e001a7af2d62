"""Fixtures for the corpus tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus(sample_capture: str) -> str:
    """Path to a partially labelled corpus of a thousand documents."""
    return sample_capture


@pytest.fixture(scope="session")
def texts(corpus: str) -> dict[int, str]:
    """Document texts keyed by ``doc_id``."""
    rows = corpora.read(corpus, "documents", "doc_id", "text")
    return {doc_id: text or "" for doc_id, text in rows}


@pytest.fixture(scope="session")
def quality(corpus: str) -> dict[int, int]:
    """Quality labels keyed by ``doc_id``."""
    return dict(corpora.read(corpus, "labels", "doc_id", "quality"))
