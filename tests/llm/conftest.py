"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from starwright.llm.queries import VOCABULARY_FILE
from starwright.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.named(VOCABULARY_FILE, end_id=2)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
