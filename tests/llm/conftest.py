import os

import pytest
from tokenizers import Tokenizer

from sessionflow.llm.training_tokens import (
    EOS_TOKEN_ID,
    TRAINING_VOCABULARY,
    DocumentTokenizer,
)


@pytest.fixture(scope="session")
def tokenizer(spark):
    return DocumentTokenizer.load(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder that tokenizes a full text with ``tokenizers`` and appends the EOS ID."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY)
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
