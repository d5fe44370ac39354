"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest
import tiktoken

from tallyhouse.llm.tokens.bpe import Vocabulary, load_vocabulary
from tallyhouse.llm.tokens.pieces import SPLIT_PATTERN


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    """The directory of a sample corpus with 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """The default vocabulary."""
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """A tiktoken reference encoder with the same merge ranks as `vocabulary`."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
