import pytest
import tiktoken

from tablewright.llm.byte_bpe import SPLIT_PATTERN, load_tokenizer, read_ranks


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_encode():
    """Return tiktoken's encode function for the same vocabulary, as a reference implementation."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
    return encoding.encode_ordinary
