"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carelake.llm.tokenization import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ids_of(tokenizer_file):
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample document texts, indexed by their zero-based ``doc_id``."""
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()
