"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hazelake.llm.tokenizer import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def corpus_dir(datasets):
    """Return the path of the smallest dataset that contains every document type."""
    return f"{datasets}/sf0.01"


@pytest.fixture(scope="session")
def texts(corpus_dir):
    """Return a mapping from document ID to text, sorted by ID."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_folder):
    """Return a reference function that encodes a full text to token IDs with `tokenizers`."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
