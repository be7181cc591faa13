import os

import pytest
from tokenizers import Tokenizer

from stressledger.llm.bpe import BytePairTokenizer
from stressledger.llm.jobs import VOCABULARY_FILE


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> BytePairTokenizer:
    return BytePairTokenizer(vocabulary)


@pytest.fixture(scope="session")
def library_tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)
