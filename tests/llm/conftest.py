"""Fixtures for the corpus operators."""

import pytest
from hypothesis import settings

from tagloom.llm.vocabulary import load_vocabulary

# Disable deadlines because Spark competes for CPU, and derandomize for reproducible runs.
settings.register_profile("corpus", deadline=None, derandomize=True, database=None)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
