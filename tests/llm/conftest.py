"""Fixtures for the BPE tokenizer and an independent reference implementation (tiktoken)."""

import pytest
import tiktoken

from tillhouse.llm.bpe import SPLIT_PATTERN, BpeTokenizer


@pytest.fixture(scope="session")
def codec():
    return BpeTokenizer.from_ranks()


@pytest.fixture(scope="session")
def expected_ids(codec):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
