"""Fixtures for the tokenizer and the sample corpus."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shiftgauge.llm.queries import default_encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return default_encoder(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def sample(small) -> list[tuple[int, str]]:
    table = pq.read_table(f"{small}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
