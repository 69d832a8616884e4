import pytest
from tokenizers import Tokenizer

from oncostage.llm.queries import TOKENIZER
from oncostage.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
