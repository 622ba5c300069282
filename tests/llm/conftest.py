import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from briefsmith.llm.vocabulary import Vocabulary


def _load_reference_tokenizer(filename):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return _load_reference_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return _load_reference_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_vocabulary(spark):
    return Vocabulary(spark, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary(spark):
    return Vocabulary(spark, "word_bpe_49k.json")
