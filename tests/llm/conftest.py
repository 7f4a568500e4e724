"""Shared tokenizer vocabulary fixtures."""

import pytest

from tickpane.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tickpane.llm.support.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def word_vocabulary():
    """Path to the vocabulary of a tokenizer that ignores case and whitespace."""
    return vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_vocabulary():
    """Path to the token ranks of a lossless tokenizer."""
    return vocabulary_path(BYTE_VOCABULARY)
