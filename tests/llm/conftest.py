"""Shared fixtures for the corpus tests."""

from random import Random

import pytest

from starmart.llm.bpe import Vocabulary
from starmart.llm.queries import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture
def random() -> Random:
    return Random(1)
