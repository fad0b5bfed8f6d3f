import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """The folder of tokenizer files, which TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]
