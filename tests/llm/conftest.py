"""Tokenizer fixtures, backed by the files in ``TOKENIZER_DIR``."""

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.queries import BYTE_BPE, END_ID, PIECE_BPE
from tillhouse.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file(BYTE_BPE)


@pytest.fixture(scope="session")
def piece_bpe():
    return tokenizer_file(PIECE_BPE)


@pytest.fixture(scope="session")
def encode(byte_bpe):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
