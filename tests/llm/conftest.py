import pytest
import tiktoken

from deskspark.llm.bpe import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library_encode(tokenizer):
    """Return a reference tiktoken encoder that uses the same merge ranks as ``tokenizer``."""
    return tiktoken.Encoding(
        "same",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary
