import pytest

from ladinglab.llm.tables import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    tokenizer_path,
)


@pytest.fixture(scope="session")
def byte_level_path():
    return tokenizer_path(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def word_level_path():
    return tokenizer_path(WORD_LEVEL_TOKENIZER)
