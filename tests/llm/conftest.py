import base64
import os
from pathlib import Path

import pytest
import tiktoken

from lotwise.llm.bpe import SPLIT_PATTERN
from lotwise.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def rank_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="session")
def library_ids(rank_file):
    """Return a reference encoder that converts text to token IDs using tiktoken."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark)
