import os
from pathlib import Path

import pytest

from slotcast.llm.queries import read_corpus_table


@pytest.fixture(scope="session")
def corpus_tables() -> str:
    """Return the path to the smallest supplied corpus with enough labels for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_tables):
    return read_corpus_table(spark, corpus_tables, "documents")
