"""Fixtures for the sample corpus and the public tokenizer vocabulary."""

import os

import pytest
import tiktoken

from folioflow.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies.")
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    """Return a reference function that encodes text to token IDs using tiktoken."""
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.split_pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary
